"""Rules that fail single documents, and verdicts on the hosts that publish many such. Nothing here leaves the JVM."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
)

from featloom.llm.expressions import WORD, let, text_or_empty, split_words
from featloom.operators.joins import salted_join
from featloom.session import materialize_as_parquet

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3
# The prior is worth at least and at most so many documents.
LEAST_STRENGTH, GREATEST_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """When a document fails, and when its host does.

    A document is ``short`` with fewer than ``min_words`` words, ``repetitive`` with over ``max_repeat_percent`` of
    them in repeated windows, and ``cluttered`` with over ``max_symbol_percent`` symbols per hundred words (the limit
    of Rae et al., 2021). A host fails if its estimated share of such documents exceeds ``max_host_failure_rate``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Whether the columns of ``text_statistics`` break each rule."""
        words = col("n_words")
        return {
            "short": words < self.min_words,
            "repetitive": 100 * col("n_repeat_words") > self.max_repeat_percent * words,
            "cluttered": 100 * col("n_symbols") > self.max_symbol_percent * words,
        }


class BetaPrior(NamedTuple):
    """How failure rates are spread over hosts: their ``mean``, and how many documents that knowledge is worth."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """A host's posterior mean rate: near the prior's for few documents, near its own for many."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def text_statistics(text: Column) -> Column:
    """A text's ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A duplicate line has a word and equals an earlier line. A repeated word lies in a window of three words that
    the text has more than once, the first time included.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                lines, lambda worded: size(worded) - size(array_distinct(worded))
            ),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(split_words(text), statistics)


def extract_domain(url: Column) -> Column:
    """A URL's host in lower case, without a leading ``www.`` or ``m.``; null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to all hosts' ``failures`` and ``documents`` by the method of moments.

    The variance between hosts is what remains of the observed one after the binomial noise is taken out.
    """
    failures = col("failures").cast("double")
    documents = col("documents").cast("double")
    sums = [
        F.sum(value)
        for value in (
            failures,
            documents,
            failures * failures / documents,
            documents * documents,
        )
    ]
    count, failed, total, squares, squared_sizes = hosts.agg(
        F.count("*"), *sums
    ).first()
    mean = failed / total if count else 0.0
    if count < 2 or not 0 < mean < 1 or total == count:
        return BetaPrior(mean, GREATEST_STRENGTH)
    excess = (squares - total * mean * mean) / (mean * (1 - mean)) - (count - 1)
    correlation = max(
        excess / (total - squared_sizes / total - (count - 1)),
        1 / (GREATEST_STRENGTH + 1),
    )
    return BetaPrior(mean, max(1 / correlation - 1, LEAST_STRENGTH))


def assess_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each row's ``doc_id``, its ``text_statistics``, whether it is ``kept``, and why.

    A document is kept unless it fails a rule or its host fails. ``failed_rules`` names its failures, joined by commas,
    and ``base_failed`` says that it is short or repetitive. ``host`` is a column, such as ``domain_of`` a URL. The
    ``host_failure_rate`` is shrunk towards that of all hosts, so a few bad documents do not condemn a small host.
    Texts are read once and never shuffled, and a host with most of the documents is spread over many tasks.

    Null and empty texts have no words and fail. Rows without a host are assessed alone, with a null rate. Repeated
    rows and rows without an id count and are returned like any other. A value exactly at its limit passes.
    """
    host = col(host) if isinstance(host, str) else host
    rows = docs.select(
        "doc_id", host.alias("host"), inline(array(text_statistics(text_or_empty())))
    )
    failures = rules.failures()
    names = concat_ws(
        ",", *[when(is_broken, name) for name, is_broken in failures.items()]
    )
    rows = materialize_as_parquet(
        rows.withColumns(
            {
                "base_failed": failures["short"] | failures["repetitive"],
                "failed_rules": names,
            }
        )
    )

    failed = col("failed_rules") != ""
    counts = count_if(failed).alias("failures"), F.count("*").alias("documents")
    hosts = materialize_as_parquet(
        rows.filter(col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    rate = (
        fit_beta_prior(hosts)
        .shrink(col("failures"), col("documents"))
        .alias("host_failure_rate")
    )
    assessed = salted_join(rows, hosts.select("host", rate), "host", "doc_id", "left")
    host_failed = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    kept = (~failed & ~host_failed).alias("kept")
    return assessed.select(
        *rows.drop("host").columns, kept, "host", "host_failure_rate"
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side, so a long text costs ``n log n``."""

    def window(place: Column) -> Column:
        content = concat_ws(
            " ", *[words[place + shift] for shift in range(WINDOW_WORDS)]
        )
        return struct(content.alias("content"), place.alias("place"))

    def repeated(ordered: Column) -> Column:
        def has_twin(own: Column, i: Column) -> Column:
            return (own.content == get(ordered, i - 1).content) | (
                own.content == get(ordered, i + 1).content
            )

        return F.filter(ordered, has_twin).place

    windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), window)
    places = let(sort_array(windows), repeated)
    covered = transform(places, lambda place: sequence(place, place + WINDOW_WORDS - 1))
    return size(array_distinct(flatten(covered)))
