"""Flat token files: little-endian ids, a separator after each document, and no index."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    concat,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from featloom.llm.expressions import integer_divide
from featloom.llm.tokenizer import shared_encoder
from featloom.session import parallelism, materialize_as_parquet
from featloom.sources.folders import file_name, resolve_file_system
from featloom.sources.storage import Storage

END_OF_TEXT = 50_256
BLOCKS_PER_RUN = 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    separator: int = END_OF_TEXT,
    token_bytes: int = 2,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize all rows into one file per task, in a new folder. Return each row's ``doc_id``, ``file``, ``ordinal``.

    Null and empty texts produce only a separator, and rows are not deduplicated. Special token strings are encoded
    as ordinary text; a text that still yields the separator raises an error. Each file is written to a temporary path
    and renamed on completion, so readers never see partial output from a failed task.
    """
    uri = Storage(docs.sparkSession).create_folder(folder)
    get_encoder = shared_encoder(docs.sparkSession, vocabulary, special_tokens=False)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, base_path = resolve_file_system(uri)
        name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.draft"
        rows_written = 0
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                for _, ids, offsets in get_encoder().encode(batch["text"], separator):
                    if np.count_nonzero(ids == separator) != len(offsets) - 1:
                        raise ValueError(
                            f"the separator {separator} is also the id of a token within a text"
                        )
                    file.write(
                        ids.astype(f"<u{token_bytes}", casting="safe", copy=False).view(
                            np.uint8
                        )
                    )
                ordinals = np.arange(
                    rows_written, rows_written := rows_written + len(batch)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": [name] * len(batch),
                        "ordinal": ordinals,
                    }
                )
        fs.move(temp_path, f"{base_path}/{name}")

    texts = docs.select(col("doc_id").cast("long"), "text")
    return materialize_as_parquet(
        texts.mapInArrow(write_partition, "doc_id BIGINT, file STRING, ordinal BIGINT")
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int = END_OF_TEXT,
    token_bytes: int = 2,
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return ``file``, ``ordinal``, ``start``, ``n_tokens`` and ``closed`` per document in a folder of token files.

    ``ordinal`` and ``start`` are the zero-based document index and token offset within the file. ``n_tokens`` excludes
    the separator, so it is 0 for an empty document. Tokens after a file's last separator form a document with
    ``closed`` set to false. Empty files have no documents; a file truncated mid-token raises an error.

    Files are read in independent blocks, and each block is searched for separators with one vectorized comparison.
    A prefix scan over two values per block then gives the ordinal and start offset of each block's first document.
    Neither a file nor a document has to fit in a single task.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    block_bytes = block_tokens * token_bytes
    block_indices = sequence(
        lit(0).cast("long"), integer_divide(col("length") - 1, block_bytes)
    )
    blocks = files.filter("length > 0").withColumn("block", explode(block_indices))

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["length"] % token_bytes:
                raise ValueError(
                    f"{row['path']} does not hold whole tokens of {token_bytes} bytes"
                )
            fs, path = resolve_file_system(row["path"])
            with fs.open_input_file(path) as file:
                ids = np.frombuffer(
                    file.read_at(block_bytes, row["block"] * block_bytes),
                    f"<u{token_bytes}",
                )
            ends = np.flatnonzero(ids == separator) + row["block"] * block_tokens
            file_tokens = row["length"] // token_bytes
            if (
                row["block"] * block_tokens + len(ids) == file_tokens
                and ids[-1] != separator
            ):
                ends = np.append(ends, file_tokens)
            yield pa.record_batch(
                {
                    "path": [row["path"]],
                    "block": [row["block"]],
                    "tokens": [file_tokens],
                    "ends": [ends],
                }
            )

    doc_ends = blocks.repartition(parallelism(spark), "path", "block").mapInArrow(
        find_document_ends,
        "path STRING, block BIGINT, tokens BIGINT, ends ARRAY<BIGINT>",
    )
    summary_columns = {"documents": size("ends"), "resume": array_max("ends") + 1}
    doc_ends = materialize_as_parquet(
        doc_ends.filter(size("ends") > 0).withColumns(summary_columns)
    )

    starts = concat(array("first_start"), transform("ends", lambda end: end + 1))
    spans = arrays_zip(
        F.slice(starts, 1, size("ends")).alias("start"), col("ends").alias("end")
    )
    with_offsets = doc_ends.join(_prefix_scan(doc_ends), ["path", "block"])
    return with_offsets.select(
        "path", "tokens", "first_ordinal", posexplode(spans).alias("place", "span")
    ).select(
        file_name(col("path")).alias("file"),
        (col("first_ordinal") + col("place")).alias("ordinal"),
        "span.start",
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (col("span.end") < col("tokens")).alias("closed"),
    )


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute each block's ``first_ordinal`` and ``first_start`` with a two-level scan, within and across runs."""

    def exclusive_scan(
        df: DataFrame, keys: list[str], order_by: str, suffix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_docs = F.sum("documents").over(window)
        next_start = F.max("resume").over(window)
        scanned = df.select(
            *keys,
            order_by,
            n_docs.alias(f"documents{suffix}"),
            next_start.alias(f"resume{suffix}"),
        )
        return scanned.fillna(0)

    blocks = blocks.withColumn("run", integer_divide("block", BLOCKS_PER_RUN))
    runs = blocks.groupBy("path", "run").agg(
        F.sum("documents").alias("documents"), F.max("resume").alias("resume")
    )
    joined = exclusive_scan(blocks, ["path", "run"], "block", "_within").join(
        exclusive_scan(runs, ["path"], "run", ""), ["path", "run"]
    )
    ordinal = col("documents") + col("documents_within")
    start = greatest("resume", "resume_within")
    return joined.select(
        "path", "block", ordinal.alias("first_ordinal"), start.alias("first_start")
    )
