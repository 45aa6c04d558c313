"""Tokenisers and other string expressions. Texts may be strings or UTF-8 bytes; null yields no tokens."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

# ASCII punctuation except the apostrophe. Java matches listed characters many times faster than ranges.
PUNCTUATION = re.escape(string.punctuation.replace("'", ""))
# Unicode whitespace, including no-break spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"
# Common English function words, dropped unless the caller passes another list.
STOP_WORDS = ("a", "and", "are", "at", "for", "has", "is", "on")
# Prefixes that identify user handles and URLs.
LINK_PREFIXES = ("@", "http://", "https://", "www.")
# Suffixes removed by stemming, in priority order.
SUFFIXES = ("ing", "ers", "ed", "er", "es", "s")
MIN_STEM_LENGTH = 3


def words(text: Column) -> Column:
    """Lowercase the text and split on spaces, tabs, line feeds and punctuation other than apostrophes."""
    return _tokenize(_lower_or_empty(text), rf" \t\n{PUNCTUATION}")


def pieces(text: Column) -> Column:
    """Lowercase the text and split on whitespace, keeping punctuation."""
    return _tokenize(_lower_or_empty(text), WHITE_SPACE)


def remove_stop_words(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Remove stop words from lowercase tokens, preserving order and duplicates."""
    return F.filter(
        tokens, lambda token: ~token.isin([word.lower() for word in stop_words])
    )


def stem(word: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """Strip the first matching suffix that leaves a stem of at least three characters."""
    stems = []
    for suffix in suffixes:
        stem_len = length(word) - len(suffix)
        stems.append(
            when(
                word.endswith(suffix) & (stem_len >= MIN_STEM_LENGTH),
                word.substr(lit(1), stem_len),
            )
        )
    return coalesce(*stems, word)


def extract_stems(
    text: Column,
    stop_words: Sequence[str] = STOP_WORDS,
    suffixes: Sequence[str] = SUFFIXES,
) -> Column:
    """Return the stems of a social-media text after removing handles, URLs, punctuation and stop words."""
    prefixes = "|".join(re.escape(prefix) for prefix in LINK_PREFIXES)
    clean_text = regexp_replace(
        _lower_or_empty(text),
        rf"(?<![^{WHITE_SPACE}])(?:{prefixes})[^{WHITE_SPACE}]*",
        "",
    )
    tokens = remove_stop_words(
        _tokenize(clean_text, WHITE_SPACE + PUNCTUATION), stop_words
    )
    return transform(tokens, lambda word: stem(word, suffixes))


def first_word(name: Column, strip_chars: str = "") -> Column:
    """Return a name up to its first space, with any leading ``strip_chars`` removed."""
    return ltrim(substring_index(name, " ", 1), lit(strip_chars))


def name_field(name: Column, index: int, separator: str = "-") -> Column:
    """Return the trimmed field at zero-based ``index`` of a delimited name, or the first field if out of range."""
    fields = split(name, re.escape(separator))
    return trim(coalesce(get(fields, index), get(fields, 0)))


def _lower_or_empty(text: Column) -> Column:
    return lower(coalesce(text.cast("string"), lit("")))


def _tokenize(text: Column, separators: str) -> Column:
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)
