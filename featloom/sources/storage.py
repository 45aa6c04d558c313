"""Access to small metadata files stored alongside tables, through the session's Hadoop file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


class Storage:
    """Lists directories and reads and creates small text files on any file system that Spark can access."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists."""
        file_system, path = self._resolve(location)
        return file_system.exists(path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory."""
        file_system, path = self._resolve(directory)
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def read_text(self, file_path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        file_system, path = self._resolve(file_path)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fails if the target already exists."""
        file_system, temp_path = self._resolve(f"{directory}/.{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        _, target_path = self._resolve(f"{directory}/{name}")
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has created {directory}/{name}")

    def fingerprint(self, locations: Iterable[str]) -> str:
        """Return a digest of the paths, sizes and modification times of all files under ``locations``."""
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(list(locations))
        )
        digests = xxhash64("path", "length", "modificationTime")
        return files.agg(concat_ws("-", count("*"), F.hex(bit_xor(digests)))).first()[0]

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI, so that it resolves to the same location outside the JVM."""
        file_system, path = self._resolve(location)
        return file_system.makeQualified(path).toString()

    def create_folder(self, directory: str) -> str:
        """Create a directory if it does not exist and return its fully qualified URI."""
        file_system, path = self._resolve(directory)
        file_system.mkdirs(path)
        return self.qualified(directory)

    def create_temporary_folder(self, parent_dir: str) -> str:
        """Create a uniquely named subdirectory and mark only that subdirectory for deletion on application exit."""
        temp_dir = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
        file_system, path = self._resolve(temp_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return temp_dir

    @contextmanager
    def scratch_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete only that subdirectory when the block exits."""
        temp_dir = self.create_temporary_folder(parent_dir)
        try:
            yield temp_dir
        finally:
            file_system, path = self._resolve(temp_dir)
            file_system.delete(path, True)

    def _resolve(self, location: str):
        path = self._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self._configuration), path
