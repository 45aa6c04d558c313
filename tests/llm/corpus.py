"""Small test corpora. All words, names, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from featloom.llm.documents import SCHEMA
from featloom.session import create_small_dataframe
from featloom.sources.tables import table_path

SYLLABLES = {
    "aa": "ka lo mi nu pe ta ri so wa he".split(),
    "bb": "sch ung ver keit ber tz ö ein ach lich".split(),
    "cc": "ра но ми ст ов ка ли де жу пы".split(),
}
# Words common to all languages, so their language can only be identified from context.
SHARED_WORDS = ("ok", "taxi", "x")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row rank count size spans fingerprint component_id node digest document take kept host draw words cuts is_first "
    "seed start length ids score language token _salt _hot"
).split()


def generate_words(seed: int, n_words: int, lang: str = "aa") -> list[str]:
    """Generate random words in the given synthetic language."""
    rng = random.Random(f"{seed} {lang}")

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return [
        rng.choice(SHARED_WORDS) if rng.random() < 0.1 else make_word()
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate a string of space-separated random words in the given synthetic language."""
    return " ".join(generate_words(seed, n_words, lang))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    """Build one row of the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    return [
        *[
            document(
                doc_id, generate_text(doc_id, 60 + 7 * doc_id), source=f"s{doc_id % 3}"
            )
            for doc_id in range(1, 9)
        ],
        document(-(2**63), generate_text(90, 70)),
        document(2**63 - 1, generate_text(91, 70, "bb"), "bb"),
        document(10, None),
        document(11, ""),
        document(12, " \t\n\x0b\x0c\r "),
        document(13, "One"),
        document(14, "12 34 ### !!", None),
        document(
            15,
            "ÉCOLE école 😀 z\u0085y \x00 İ\n\nsame line\nsame line\n \n \n",
            source=None,
        ),
        document(16, generate_text(16, 70_000)),
        document(17, "ha " * 3000 + "9" * 20_000),
        document(18, generate_text(1, 67)),
        *[document(19, generate_text(19, 80, "cc"), "cc", None)] * 3,
        document(20, generate_text(20, 90)),
        document(20, generate_text(21, 90), None),
        document(None, generate_text(22, 90)),
        (None, None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows."""
    return create_small_dataframe(spark, rows, SCHEMA).repartition(n_partitions)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_documents_table(
    spark: SparkSession, data_dir: Path, rows: Iterable[Sequence]
) -> str:
    """Write rows as the ``documents`` table in ``data_dir`` and return the directory path."""
    pq.write_table(
        create_small_dataframe(spark, rows, SCHEMA).toArrow(),
        table_path(str(data_dir), "documents"),
    )
    return str(data_dir)


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def check_passthrough_and_count_rows(docs: DataFrame) -> Counter:
    """Assert that the extra columns passed through unchanged, then return ``row_counts`` of the document columns."""
    assert docs.columns[5:] == CONFLICTING_COLUMNS
    rows = docs.collect()
    assert all(list(row[5:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(tuple(row[:5]) for row in rows)
