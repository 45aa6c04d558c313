"""Detect and redact PII in text using regex patterns, validators and context-based scoring."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from featloom.llm.batches import apply_text_kernel
from featloom.llm.documents import with_text
from featloom.llm.expressions import redact

SPANS_SCHEMA = (
    "ARRAY<STRUCT<start INT, end INT, kind STRING, score DOUBLE, certain BOOLEAN>>"
)
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release isbn sku order invoice serial tracking".split()
)
# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
LETTERS = re.compile(r"[^\W\d_]+")
DIGIT_OR_SIGN = re.compile(rb"[0-9@]")


def passes_luhn(number: str) -> bool:
    """Validate a payment card number with the Luhn (mod 10) checksum."""
    digits = _digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN checksum: with the first four characters moved to the end, its value mod 97 must be 1."""
    normalized = account.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
        == 1
    )


def passes_routing_check(number: str) -> bool:
    """Validate a US ABA routing number: the digit sum with repeating weights 3, 7, 1 must be divisible by 10."""
    return (
        sum(digit * weight for digit, weight in zip(_digits(number), cycle((3, 7, 1))))
        % 10
        == 0
    )


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card(number: str) -> bool:
    return 14 <= len(_digits(number)) <= 19 and passes_luhn(number)


def _is_ipv4(address: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in address.split(".")
    )


def _is_ipv6(address: str) -> bool:
    try:
        return ipaddress.IPv6Address(address) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_issued_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _iban_pattern() -> str:
    """Build the IBAN regex. Spaces are allowed only for countries with a known IBAN length."""
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    return (
        rf"\b(?:{'|'.join(country_patterns)}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})\b"
    )


@dataclass(frozen=True)
class Recognizer:
    """A regex-based recognizer for one PII format.

    Matches of ``pattern`` are leftmost and non-overlapping; those that fail ``is_valid`` are dropped. The base
    ``score`` is raised by a nearby ``context`` word and lowered by a nearby negative context word. If ``certain``
    is set, matches are reported regardless of score. Texts without the substring ``sign`` are skipped.

    A pattern may end in an optional group named ``rest``; matches where that group is missing are discarded. This
    lets the regex consume a long non-matching run once instead of retrying from every character in it.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[str], bool] = bool
    certain: bool = False
    sign: str = ""

    def scored_spans(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, score)`` for each validated match."""
        for match in re.finditer(self.pattern, text) if self.sign in text else ():
            if match.groupdict().get("rest", True) and self.is_valid(match[0]):
                start, end = match.span()
                context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
                nearby_words = set(LETTERS.findall(context_text.lower()))
                context_score = bool(nearby_words & set(self.context.split())) - bool(
                    nearby_words & NEGATIVE_CONTEXT_WORDS
                )
                yield start, end, round(
                    min(max(self.score + CONTEXT_WEIGHT * context_score, 0.0), 1.0), 6
                )


CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta"
)
PHONE_CONTEXT_WORDS = (
    "phone telephone tel call mobile cell fax telefon téléphone teléfono"
)
IP_CONTEXT_WORDS = "ip address host client server login"
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        0.7,
        "email mail contact write courriel correo",
        certain=True,
        sign="@",
    ),
    Recognizer(
        "ip",
        r"[0-9][0-9]*(?P<rest>(?:\.[0-9]+){3})?",
        0.6,
        IP_CONTEXT_WORDS,
        _is_ipv4,
        certain=True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])+", 0.7, CARD_CONTEXT_WORDS, _is_card, certain=True
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        PHONE_CONTEXT_WORDS,
        lambda number: 10 <= len(_digits(number)) <= 15,
        True,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        "iban account bank transfer konto compte cuenta",
        passes_mod_97,
    ),
    Recognizer(
        "card",
        r"\b[2-6](?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4}){3})\b",
        0.6,
        CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"(?:\+1 ?)?\([2-9][0-9]{2}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        0.5,
        PHONE_CONTEXT_WORDS,
        sign="(",
    ),
    Recognizer(
        "phone",
        r"\b[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer("phone", r"\b0[1-9](?:[ ./-]?[0-9]){7,10}\b", 0.3, PHONE_CONTEXT_WORDS),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        "ssn social security",
        _is_issued_ssn,
        sign="-",
    ),
    Recognizer(
        "routing", r"\b[0-9]{9}\b", 0.3, "routing aba bank wire", passes_routing_check
    ),
    Recognizer(
        "ip",
        r"\b[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}\b",
        0.6,
        IP_CONTEXT_WORDS,
        _is_ipv6,
        sign=":",
    ),
)
CERTAIN_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
)


def detect_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of PII spans ``(start, end, kind, score, certain)``, ordered by start and then by recognizer.

    Offsets are zero-based, end-exclusive and measured in code points. Spans marked ``certain`` may overlap. All
    others must reach ``min_score`` and not be fully covered by spans from earlier recognizers. Every span contains
    a digit or ``@``.
    """

    def detect_spans(content: bytes) -> list[tuple]:
        if not DIGIT_OR_SIGN.search(content):
            return []
        decoded = content.decode(errors="replace")
        spans, is_covered = [], bytearray(len(decoded))
        for recognizer in recognizers:
            for start, end, score in recognizer.scored_spans(decoded):
                if recognizer.certain or (
                    score >= min_score and not all(is_covered[start:end])
                ):
                    is_covered[start:end] = b"\1" * (end - start)
                    spans.append(
                        (start, end, recognizer.kind, score, recognizer.certain)
                    )
        return sorted(spans, key=lambda span: span[0])

    return apply_text_kernel(text, detect_spans, SPANS_SCHEMA)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` from ``detect_pii_spans``, in one pass and without a shuffle.

    Null and empty texts have no spans. Runtime is linear in text length for any input. All rows are returned,
    including duplicates and rows with a null id.
    """
    return docs.select(
        "doc_id", detect_pii_spans(col("text"), min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, placeholder: str = "[PERSONAL]", min_score: float = 0.5
) -> DataFrame:
    """Return all rows with detected PII replaced by ``placeholder``. Nulls and texts without PII are unchanged."""
    return with_text(
        docs, redact(col("text"), detect_pii_spans(col("text"), min_score), placeholder)
    )
