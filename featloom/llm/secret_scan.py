"""Credentials in text, found by their form or by being indistinguishable from random. Nothing here leaves the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from featloom.llm.documents import with_text
from featloom.llm.expressions import let, redact, prefix_scan, text_or_empty
from featloom.llm.randomness_tests import combined_p_value, infer_encoding

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
# Words and numbers are no candidates: a key has a letter beside a digit, or a capital after a small letter.
MIXED_CHAR_CLASSES = "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"
KINDS = (*PATTERN_KINDS, RANDOM)
# P-values are rounded up to 2 ** (-level / LEVELS_PER_HALVING), so that their histogram has a fixed size.
LEVELS_PER_HALVING = 4
MAX_LEVEL = 200


@dataclass(frozen=True)
class SecretScanner:
    """Finds secrets. ``cutoffs`` has, by encoding and length class, the level from which a string is too orderly.

    A string of any other family is a single test at the level ``false_discovery_rate``.
    """

    cutoffs: Mapping[str, int]
    false_discovery_rate: float

    @classmethod
    def fit(cls, docs: DataFrame, false_discovery_rate: float = 0.01) -> SecretScanner:
        """Set the cutoffs from the p-values of all distinct candidates in all texts.

        Short strings say less than long ones, so each encoding and length class is a family of its own. In each,
        the Benjamini-Hochberg procedure dismisses the strings that are not random, with about
        ``false_discovery_rate`` of them dismissed wrongly. Random strings have even p-values, so their number
        shows in how many lie above one half. The cutoff tightens further if what is left outnumbers them by more
        than that rate. Only one number per family is collected.
        """
        tokens = docs.select(
            explode(regexp_extract_all("text", lit(CANDIDATE), 0)).alias("token")
        )
        graded = (
            tokens.filter(col("token").rlike(MIXED_CHAR_CLASSES))
            .distinct()
            .select(inline(array(_score_token(col("token")))))
        )
        histogram = graded.dropna().groupBy("family", "level").count()

        family = Window.partitionBy("family")
        level, count = col("level"), col("count")
        from_here = F.sum(count).over(family.orderBy(level.desc()))
        size = F.sum(count).over(family)
        is_orderly = level >= _p_value_to_cutoff_level(
            false_discovery_rate * from_here / size
        )
        typical = F.sum(when(level < LEVELS_PER_HALVING, count).otherwise(0)).over(
            family
        )
        most_random = 2 * (typical + 1 + 2 * sqrt(typical + 1))
        is_diluted = (1 - false_discovery_rate) * F.sum(count).over(
            family.orderBy(level)
        ) > most_random
        marked = histogram.withColumns(
            {"orderly": when(is_orderly, from_here), "diluted": when(is_diluted, level)}
        )
        dismissal = _p_value_to_cutoff_level(
            false_discovery_rate * coalesce(F.max("orderly"), lit(1)) / F.sum(count)
        )
        cutoffs = marked.groupBy("family").agg(least(dismissal, F.min("diluted")))
        return cls(dict(cutoffs.collect()), false_discovery_rate)

    def spans(self, text: Column) -> Column:
        """The secrets' ``start``, ``kind`` and ``end``, in code points from 0, ends excluded, by start and kind.

        ``assign``, ``access`` and ``hex`` are known by their form. ``random`` marks any other run of 20 or more
        key characters that passes the tests of randomness.
        """

        def is_long_enough(match: Column) -> Column:
            return length(regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS

        def without_covered(ordered: Column, reach: Column) -> Column:
            return F.filter(
                ordered, lambda span, i: (span.kind != RANDOM) | (span.end > reach[i])
            )

        def merge(ordered: Column) -> Column:
            ends = transform(
                ordered, lambda span: when(span.kind != RANDOM, span.end).otherwise(0)
            )
            return let(
                prefix_scan(ends, greatest),
                lambda reach: without_covered(ordered, reach),
            )

        found = concat(
            _find_match_spans(text, "assign", ASSIGNMENT, is_long_enough),
            _find_match_spans(text, "access", ACCESS_KEY),
            _find_match_spans(text, "hex", HEX_KEY),
            _find_match_spans(text, RANDOM, CANDIDATE, self._looks_random),
        )
        return transform(
            let(sort_array(found), merge), lambda span: span.dropFields("rank")
        )

    def _looks_random(self, token: Column) -> Column:
        families = array(*map(lit, self.cutoffs)).cast("ARRAY<STRING>")
        cutoffs = map_from_arrays(
            families, array(*map(lit, self.cutoffs.values())).cast("ARRAY<INT>")
        )

        def passes(grade: Column) -> Column:
            single_test = _p_value_to_cutoff_level(lit(self.false_discovery_rate))
            return grade.level < coalesce(
                try_element_at(cutoffs, grade.family), single_test
            )

        return token.rlike(MIXED_CHAR_CLASSES) & coalesce(
            let(_score_token(token), passes), lit(False)
        )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Each row's ``doc_id`` and the ``spans`` of its secrets. Texts are read twice and never shuffled.

    Null and empty texts have no spans. Every row is returned, also repeated ones and those without an id; copies
    of a string count once towards the cutoffs.
    """
    return docs.select(
        "doc_id",
        SecretScanner.fit(docs, false_discovery_rate)
        .spans(text_or_empty())
        .alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """All rows, with ``marker`` in place of every secret. Null texts and texts without secrets stay as they are."""
    spans = SecretScanner.fit(docs, false_discovery_rate).spans(text_or_empty())
    return with_text(docs, redact(col("text"), spans, marker))


def _p_value_to_cutoff_level(p_value: Column) -> Column:
    """The first level whose strings all have at most that p-value."""
    return ceil(-LEVELS_PER_HALVING * log2(p_value))


def _score_token(token: Column) -> Column:
    """A token's ``family`` and the ``level`` of its p-value; null if it fits no encoding."""

    def grade(encoding: Column) -> Column:
        length_class = floor(2 * log2(length(token)))
        surprise = floor(-LEVELS_PER_HALVING * log2(combined_p_value(token, encoding)))
        level = greatest(least(surprise, lit(MAX_LEVEL)), lit(0)).cast("int")
        family = concat_ws("/", encoding, length_class)
        return when(
            encoding.isNotNull(), struct(family.alias("family"), level.alias("level"))
        )

    return let(infer_encoding(token), grade)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] = lambda match: lit(True),
) -> Column:
    """The spans of a pattern's accepted matches. Their places follow from the lengths of what lies between."""

    def locate(found: Column) -> Column:
        steps = zip_with(
            split(text, pattern), found.chars, lambda gap, chars: length(gap) + chars
        )
        spans = zip_with(
            found, prefix_scan(steps, lambda total, step: total + step), describe
        )
        return when(
            array_contains(found.accepted, True), array_compact(spans)
        ).otherwise(array())

    def describe(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match.chars,
            "rank": lit(KINDS.index(kind)),
            "kind": lit(kind),
            "end": end,
        }
        return when(
            match.accepted,
            struct(*[value.alias(name) for name, value in fields.items()]),
        )

    def assess(match: Column) -> Column:
        return struct(length(match).alias("chars"), accept(match).alias("accepted"))

    return let(transform(regexp_extract_all(text, lit(pattern), 0), assess), locate)
