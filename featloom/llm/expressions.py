"""Column expressions over words, arrays and spans. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    substr,
    substring,
    transform,
    when,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Integer division that stays exact beyond the 53 bits of a double."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima in ``n log n`` steps by doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def build_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(build_levels(array), array, scan_step))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of overlapping spans in the text with ``marker``. Spans must be sorted by ``start``."""

    def replace_spans(bound_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = substring(text, max_ends[i] + 1, span.start - max_ends[i])
            return when(span.start >= max_ends[i], concat(preceding_text, lit(marker)))

        trailing_text = substr(text, element_at(max_ends, -1) + 1)
        return concat(
            array_join(transform(bound_spans, build_segment), ""), trailing_text
        )

    def apply_redactions(bound_spans: Column) -> Column:
        max_ends = array_prepend(prefix_scan(bound_spans.end, greatest), 0)
        return when(
            size(bound_spans) > 0,
            let(max_ends, lambda ends: replace_spans(bound_spans, ends)),
        ).otherwise(text)

    return let(spans, apply_redactions)
