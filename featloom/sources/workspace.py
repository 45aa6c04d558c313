"""Working directory for a job's tables, models, exports and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from featloom.session import temporary_dir
from featloom.sources.versions import VersionedFolder, VersionedTable

logger = logging.getLogger("featloom")


class Workspace:
    """A job's outputs. Rerunning a job in the same workspace replaces them or resumes from them."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Use ``root``, or else a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
        self.spark = spark
        self.root = root or temporary_dir(spark)

    def table(self, name: str) -> VersionedTable:
        """Return the versioned Parquet table with the given name."""
        return VersionedTable(self.spark, f"{self.root}/tables/{name}")

    def model(self, name: str) -> VersionedFolder:
        """Return the versioned directory for the named model."""
        return VersionedFolder(self.spark, f"{self.root}/models/{name}")

    def export(self, name: str) -> VersionedFolder:
        """Return the versioned directory for the named export to external tools."""
        return VersionedFolder(self.spark, f"{self.root}/exports/{name}")

    def stream(self, name: str) -> str:
        """Return the stable path of a streaming source, checkpoint or sink."""
        return f"{self.root}/streams/{name}"

    def report(
        self, name: str, summary: DataFrame | Sequence[Mapping[str, object]]
    ) -> None:
        """Log and save a small summary, such as one row of metrics per split."""
        rows = (
            [row.asDict() for row in summary.collect()]
            if isinstance(summary, DataFrame)
            else list(summary)
        )
        logger.info("%s: %s", name, json.dumps(rows, default=str))
        self._reports(name).record(rows=rows)

    def read_report(self, name: str) -> list[dict]:
        """Return the rows of the named report's latest version."""
        return self._reports(name).version().notes["rows"]

    def _reports(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/reports/{name}")
