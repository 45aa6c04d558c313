"""Versioned outputs, updated by committing a new version instead of overwriting in place.

Spark writes the data to a new directory, and a numbered commit record in ``_versions`` then makes it current.
A job that fails mid-write commits nothing, readers never see a partial write, and earlier versions stay
available for rollback. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from featloom.sources.storage import Storage

WHOLE_TABLE_PART = "all"
PARTS_PER_MERGE = 4


@dataclass(frozen=True)
class Version:
    """A commit record: the directory of each part, the table schema and writer metadata (``notes``)."""

    number: int
    parts: Mapping[str, str]
    schema: str | None
    notes: Mapping[str, object]


class VersionedFolder:
    """A versioned directory of arbitrary files, such as a saved model or a CSV export."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._storage = Storage(spark)
        self._registry = f"{root}/_versions"

    def latest(self) -> int:
        """Return the current version number, or 0 if nothing has been committed.

        Version numbers are contiguous, so a binary search avoids listing a stream's long commit history.
        """

        def is_missing(version_number: int) -> bool:
            return not self._storage.exists(
                f"{self._registry}/{_version_file_name(version_number)}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def version(self, version_number: int | None = None) -> Version:
        """Return a version's commit record. Defaults to the current version."""
        latest = self.latest()
        version_number = latest if version_number is None else version_number
        if not 1 <= version_number <= latest:
            raise LookupError(
                f"{self.root} has {latest} versions, and none is number {version_number}"
            )
        return self._record(version_number)

    def history(self) -> list[Version]:
        """Return all commit records, oldest first."""
        return [
            self._record(version_number)
            for version_number in range(1, self.latest() + 1)
        ]

    def notes(self) -> Mapping[str, object]:
        """Return the current version's metadata, or an empty mapping if nothing has been committed."""
        return self.version().notes if self.latest() else {}

    def path(self, version_number: int | None = None) -> str:
        """Return the directory of a version written as a full snapshot. Defaults to the current version."""
        return f"{self.root}/{self.version(version_number).parts[WHOLE_TABLE_PART]}"

    def publish(self, write_fn: Callable[[str], object], **notes: object) -> str:
        """Write a new directory with ``write_fn``, commit it as the current version and return its path."""
        staged_dir = self._stage(write_fn)
        self._commit({WHOLE_TABLE_PART: staged_dir}, None, notes)
        return f"{self.root}/{staged_dir}"

    def record(self, **notes: object) -> Version:
        """Commit a metadata-only version, for example to store a few coefficients."""
        return self._commit({}, None, notes)

    def roll_back(self, version_number: int) -> Version:
        """Restore an earlier version as a new commit, without copying any data."""
        target = self.version(version_number)
        return self._commit(
            target.parts,
            target.schema,
            {**target.notes, "restored_from": version_number},
        )

    def _stage(self, write_fn: Callable[[str], object]) -> str:
        staged_dir = f"data-{uuid.uuid4().hex}"
        write_fn(f"{self.root}/{staged_dir}")
        return staged_dir

    def _commit(
        self, parts: Mapping[str, str], schema: str | None, notes: Mapping[str, object]
    ) -> Version:
        version = Version(self.latest() + 1, parts, schema, notes)
        record = json.dumps(asdict(version), default=str)
        self._storage.create_text(
            self._registry, _version_file_name(version.number), record
        )
        return version

    def _record(self, number: int) -> Version:
        return Version(
            **json.loads(
                self._storage.read_text(
                    f"{self._registry}/{_version_file_name(number)}"
                )
            )
        )


class VersionedTable(VersionedFolder):
    """A versioned Parquet table that supports full overwrites, partition overwrites and appends."""

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: object
    ) -> DataFrame:
        """Replace the whole table and return a DataFrame that reads the new version."""
        staged_dir = self._stage(df.write.partitionBy(*partition_by).parquet)
        return self._scan(
            self._commit({WHOLE_TABLE_PART: staged_dir}, _schema_ddl(df), notes)
        )

    def replace_parts(
        self, df: DataFrame, partition_col: str, **notes: object
    ) -> Version:
        """Atomically replace the partitions present in ``df``, leaving the other partitions' files untouched.

        Each part is one partition of ``partition_col``, which must be an integer or date column.
        """
        staged_dir = self._stage(
            df.withColumn("part", col(partition_col)).write.partitionBy("part").parquet
        )
        part_dirs = [
            name
            for name in self._storage.names(f"{self.root}/{staged_dir}")
            if name.startswith("part=")
        ]
        parts = dict(self.version().parts) if self.latest() else {}
        parts.update(
            {name.removeprefix("part="): f"{staged_dir}/{name}" for name in part_dirs}
        )
        return self._commit(parts, _schema_ddl(df), notes)

    def append_batch(
        self,
        df: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a micro-batch as a new part, skipping batches that are already committed.

        Whenever ``PARTS_PER_MERGE`` parts cover the same number of batches, they are compacted into one, applying
        ``compact`` if given. Both the part count and write amplification grow logarithmically with the batch count.
        """
        notes = self.notes()
        if batch_id <= notes.get("batch", -1):
            return
        parts = list(self.version().parts.items()) if notes else []
        n_batches = carry = notes.get("batches", 0) + 1
        n_retained = len(parts)
        while carry % PARTS_PER_MERGE == 0:
            carry, n_retained = (
                carry // PARTS_PER_MERGE,
                n_retained - PARTS_PER_MERGE + 1,
            )
        if parts_to_compact := [name for name, _ in parts[n_retained:]]:
            df = df.unionByName(self.read(parts=parts_to_compact))
            df = compact(df) if compact else df.hint("rebalance")
        updated_parts = dict(
            [*parts[:n_retained], (str(batch_id), self._stage(df.write.parquet))]
        )
        self._commit(
            updated_parts, _schema_ddl(df), {"batch": batch_id, "batches": n_batches}
        )

    def read(
        self, version_number: int | None = None, parts: Sequence[object] | None = None
    ) -> DataFrame:
        """Read a version, optionally restricted to the given parts. Defaults to the current version."""
        return self._scan(self.version(version_number), parts)

    def read_as(self, schema: str) -> DataFrame:
        """Read the current version with ``schema``, or return an empty DataFrame if nothing has been committed."""
        return self._scan(
            Version(0, self.version().parts if self.latest() else {}, schema, {})
        )

    def _scan(
        self, version: Version, parts: Sequence[object] | None = None
    ) -> DataFrame:
        selected_parts = (
            version.parts if parts is None else {str(part) for part in parts}
        )
        paths = [
            f"{self.root}/{part_dir}"
            for part, part_dir in version.parts.items()
            if part in selected_parts
        ]
        schema = StructType.fromDDL(version.schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
