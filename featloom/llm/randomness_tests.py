"""Column expressions that test whether a string was sampled uniformly from its encoding's alphabet."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    cbrt,
    coalesce,
    create_map,
    exp,
    length,
    lit,
    position,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from featloom.functions.arrays import array_sum
from featloom.llm.expressions import let

# Alphabets used to encode keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
CHARACTER_CLASSES = (digits, ascii_lowercase, ascii_uppercase, "+/-_")


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all of the token's characters, or null if none does."""
    return coalesce(
        *[
            when(translate(token, alphabet, "") == "", name)
            for name, alphabet in ALPHABETS.items()
        ]
    )


def p_values(token: Column, encoding: Column) -> Column:
    """Return a struct of p-values from four randomness tests, given the token's length and encoding.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over the alphabet's symbols and over character classes
    (digits, lowercase, uppercase, punctuation). ``runs`` counts transitions between the two halves of the alphabet,
    and ``serial`` measures lag-1 autocorrelation. The token must have at least two characters.
    """
    alphabet = create_map(
        *[lit(value) for entry in ALPHABETS.items() for value in entry]
    )[encoding]

    def run_tests(symbols: Column, codes: Column) -> Column:
        n_symbols = length(symbols)
        n_pairs = size(codes) - 1
        mean = (n_symbols - 1) / 2
        variance = (n_symbols * n_symbols - 1) / 12
        products = zip_with(
            F.slice(codes, 1, n_pairs),
            F.slice(codes, 2, n_pairs),
            lambda left, right: (left - mean) * (right - mean),
        )
        n_transitions = size(F.filter(products, lambda product: product < 0))
        return struct(
            _symbol_uniformity(codes, n_symbols).alias("symbols"),
            _class_uniformity(token, symbols).alias("classes"),
            (2 * normal_tail(F.abs(2 * n_transitions - n_pairs) / sqrt(n_pairs))).alias(
                "runs"
            ),
            (
                2 * normal_tail(F.abs(array_sum(products)) / variance / sqrt(n_pairs))
            ).alias("serial"),
        )

    def encode_and_test(symbols: Column) -> Column:
        codes = transform(
            split(token, ""), lambda character: position(character, symbols) - 1
        )
        return let(codes, lambda bound_codes: run_tests(symbols, bound_codes))

    return let(alphabet, encode_and_test)


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the four p-values with the Simes method, which allows for positively correlated tests."""
    sorted_p = let(
        p_values(token, encoding),
        lambda p: sort_array(array(p.symbols, p.classes, p.runs, p.serial)),
    )
    return array_min(transform(sorted_p, lambda p, rank: p * 4 / (rank + 1)))


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` (Abramowitz and Stegun, 26.2.17)."""
    coefficients = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)

    def compute_tail(value: Column) -> Column:
        t_expr = 1 / (1 + 0.2316419 * F.abs(value))
        polynomial = let(
            t_expr,
            lambda t: reduce(
                lambda acc, coef: (acc + coef) * t, coefficients, lit(0.0)
            ),
        )
        upper_tail = 0.3989422804014327 * exp(-value * value / 2) * polynomial
        return F.abs((value < 0).cast("int") - upper_tail)

    return let(z, compute_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transformation."""

    def compute_tail(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))

    return let(degrees_of_freedom, compute_tail)


def _symbol_uniformity(codes: Column, n_symbols: Column) -> Column:
    def squared_count(code: Column) -> Column:
        return F.pow(size(codes) - size(array_remove(codes, code)), 2)

    sum_of_squares = array_sum(transform(array_distinct(codes), squared_count))
    return chi_squared_tail(
        sum_of_squares * n_symbols / size(codes) - size(codes), n_symbols - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    def class_proportions(text: Column) -> Column:
        return array(
            *[
                1 - length(translate(text, chars, "")) / length(text)
                for chars in CHARACTER_CLASSES
            ]
        )

    def compute_p_value(terms: Column) -> Column:
        return chi_squared_tail(length(token) * array_sum(terms), size(terms) - 1)

    terms = zip_with(
        class_proportions(token),
        class_proportions(alphabet),
        lambda observed, expected: try_divide(F.pow(observed - expected, 2), expected),
    )
    return let(array_compact(terms), compute_p_value)
