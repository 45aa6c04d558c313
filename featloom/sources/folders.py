"""List, write and copy directories of many small files on the executors.

Spark's ``binaryFile`` source is read-only, and it skips empty files and names that begin with a dot or an
underscore. A dataset manifest must include those files, so these functions use Arrow's file systems.
Writes are idempotent, so failed tasks can be retried safely.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split, substring_index, try_element_at

from featloom.session import materialize, parallelism, create_small_dataframe
from featloom.sources.storage import Storage

ENTRY_SCHEMA = "file_path STRING, n_bytes BIGINT, is_folder BOOLEAN"
ENTRIES_PER_BATCH = 10_000


def parent_folder(path: Column) -> Column:
    """Return the name of a file's parent directory, which is its class label in a labelled dataset."""
    return try_element_at(split(path, "/"), lit(-2))


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def get_file_sizes(manifest: DataFrame, root: str) -> DataFrame:
    """Return each distinct ``file_path`` in a manifest, relative to ``root``, with its size in ``n_bytes``.

    Fails if a file is missing. On any file system, tasks look up paths in parallel, in batches of bounded size,
    without listing directories.
    """
    uri = Storage(manifest.sparkSession).qualified(root)

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_file_system(uri)
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        while path_batch := list(islice(paths, ENTRIES_PER_BATCH)):
            file_infos = file_system.get_file_info(
                [_resolve_under_base(base, path) for path in path_batch]
            )
            if missing := [info.path for info in file_infos if not info.is_file]:
                raise FileNotFoundError(
                    f"the manifest names {missing[0]!r}, which is not a file"
                )
            yield pa.record_batch(
                {"file_path": path_batch, "n_bytes": [info.size for info in file_infos]}
            )

    paths_df = (
        manifest.select("file_path")
        .repartition(parallelism(manifest.sparkSession), "file_path")
        .distinct()
    )
    return materialize(
        paths_df.mapInArrow(stat_files, "file_path STRING, n_bytes BIGINT")
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list directories in parallel, returning each ``file_path`` (relative to ``root``) and ``n_bytes``.

    On a mounted file system, one task streams a directory's names in batches of bounded size, and size lookups are
    distributed across all tasks. Object store listings include sizes, but Arrow returns each directory's all at once.
    If the paths are already known, ``get_file_sizes`` avoids both bottlenecks.
    """
    uri = Storage(spark).qualified(root)
    schema = pa.struct(
        {"file_path": pa.string(), "n_bytes": pa.int64(), "is_folder": pa.bool_()}
    )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories = (
            name for batch in batches for name in batch["file_path"].to_pylist()
        )
        entries = (
            entry
            for directory in directories
            for entry in iter_folder_entries(uri, directory)
        )
        while entry_batch := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(entry_batch, schema))

    def add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_file_system(uri)
        for batch in batches:
            if batch["n_bytes"].null_count:
                file_infos = file_system.get_file_info(
                    [f"{base}/{path}" for path in batch["file_path"].to_pylist()]
                )
                batch = batch.set_column(
                    1, "n_bytes", pa.array([info.size or 0 for info in file_infos])
                )
            yield batch

    levels = []
    pending_dirs = create_small_dataframe(spark, [("",)], "file_path STRING")
    num_pending = 1
    while num_pending:
        listing = pending_dirs.repartition(
            min(num_pending, parallelism(spark))
        ).mapInArrow(list_directories, ENTRY_SCHEMA)
        levels.append(
            materialize(
                listing.repartition(parallelism(spark)).mapInArrow(
                    add_sizes, ENTRY_SCHEMA
                )
            )
        )
        pending_dirs = levels[-1].filter("is_folder")
        num_pending = pending_dirs.count()
    return reduce(DataFrame.union, levels).filter(~col("is_folder")).drop("is_folder")


def iter_folder_entries(
    root_uri: str, directory: str
) -> Iterator[tuple[str, int | None, bool]]:
    """Yield each entry's root-relative path, its size (``None`` if not in the listing) and a directory flag."""
    file_system, base = resolve_file_system(root_uri)
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(posixpath.join(base, directory)) as entries:
            yield from (
                (posixpath.join(directory, entry.name), None, entry.is_dir())
                for entry in entries
            )
    else:
        for entry in file_system.get_file_info(
            fs.FileSelector(posixpath.join(base, directory))
        ):
            yield posixpath.join(
                directory, entry.base_name
            ), entry.size or 0, entry.type == fs.FileType.Directory


def write_files(files: DataFrame, path: str, content: str, root: str) -> None:
    """Write each row's binary column ``content`` to its relative ``path`` under ``root``."""
    uri = Storage(files.sparkSession).create_folder(root)
    files.select(path, content).foreachPartition(
        lambda rows: _write_file_contents(uri, rows)
    )


def copy_files(manifest: DataFrame, source_root: str, target_root: str) -> None:
    """Copy each ``file_path`` under ``source_root`` to its ``target_path`` under ``target_root``."""
    storage = Storage(manifest.sparkSession)
    source_uri = storage.qualified(source_root)
    target_uri = storage.create_folder(target_root)

    def read_source_files(
        rows: Iterable[tuple[str, str]],
    ) -> Iterator[tuple[str, bytes]]:
        file_system, base = resolve_file_system(source_uri)
        for source, target in rows:
            with file_system.open_input_file(_resolve_under_base(base, source)) as file:
                yield target, file.read()

    paths_df = manifest.select("file_path", "target_path").repartition(
        parallelism(manifest.sparkSession), "file_path"
    )
    paths_df.foreachPartition(
        lambda rows: _write_file_contents(target_uri, read_source_files(rows))
    )


def _write_file_contents(uri: str, files: Iterable[tuple[str, bytes]]) -> None:
    file_system, base = resolve_file_system(uri)
    created_dirs = set()
    for relative_path, content in files:
        path = _resolve_under_base(base, relative_path)
        if (parent_dir := posixpath.dirname(path)) not in created_dirs:
            file_system.create_dir(parent_dir)
            created_dirs.add(parent_dir)
        with file_system.open_output_stream(path, compression=None) as file:
            file.write(content)


def _resolve_under_base(base: str, relative_path: str) -> str:
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path!r} leads out of its folder")
    return f"{base}/{relative_path}"


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI that Spark has fully qualified."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
