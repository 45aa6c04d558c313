"""Test PII detection against reference regular expressions. All addresses and numbers here are synthetic."""

import hashlib
import random
import re
from collections import Counter

from featloom.llm.personal_data import (
    find_personal_data,
    passes_luhn,
    passes_mod_97,
    redact_personal_data,
)
from featloom.llm.queries import personal_data_report
from tests.llm.corpus import (
    write_documents_table,
    document,
    create_documents_df,
    make_edge_case_documents,
    check_passthrough_and_count_rows,
)

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def digits(text):
    return len(re.findall("[0-9]", text))


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= digits(value) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 10 <= digits(value) <= 15),
}


def expected_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[2] == kind for span in spans) for kind in RULES]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_checksums_detect_single_digit_errors():
    for is_valid, number in (
        (passes_luhn, CARD),
        (passes_luhn, "79927398713"),
        (passes_mod_97, IBAN),
    ):
        for position in (match.start() for match in re.finditer("[0-9]", number)):
            valid_digits = [
                digit
                for digit in "0123456789"
                if is_valid(number[:position] + digit + number[position + 1 :])
            ]
            assert valid_digits == [number[position]]


def test_context_independent_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"@@..  -+(1a😀٣",
        "a@b",
        ".test",
        "10.0.",
        "0255",
        "256",
        "+1 555 0100",
        "555",
        CARD,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)]
    rows = [
        *make_edge_case_documents(),
        *[document(100 + n, text) for n, text in enumerate(texts)],
    ]
    report = personal_data_report(
        spark, write_documents_table(spark, tmp_path, rows)
    ).collect()
    assert Counter(row[:6] for row in report) == Counter(
        expected_report(*row[:2]) for row in rows
    )
    assert all(sum(row[i] for row in report) > 10 for i in range(1, 5))


def test_ambiguous_spans_depend_on_validators_and_context(spark):
    cases = {
        f"to {IBAN} NOW": ["iban"],
        f"to {IBAN.replace('82', '83')}": [],
        "my SSN is 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "routing 123456780": ["routing"],
        "routing 123456789": [],
        "call 212-555-0100": ["phone"],
        "invoice (212) 555-0100": [],
        "from 2001:db8::1 today": ["ip"],
        f"+1 (212) 555-0100 {CARD.replace(' ', '')}": ["phone", "card"],
        f"card {CARD}": ["card"],
        f"some {CARD}": ["card"],
        f"serial {CARD}": ["card"],
    }
    actual = [
        row.spans
        for row in find_personal_data(create_documents_df(spark, cases))
        .orderBy("doc_id")
        .collect()
    ]
    assert [[span.kind for span in spans] for spans in actual] == list(cases.values())
    assert [spans[0].score for spans in actual[-3:]] == [1.0, 0.7, 0.4]


def test_long_non_matching_runs_are_scanned_in_linear_time(spark):
    texts = [
        "a" * 1_000_000 + " @",
        "7" * 1_000_000 + ".1.1",
        "1" * 5000 + ".1.1.1",
        "+1" + "(" * 1_000_000,
    ]
    assert [
        row.spans
        for row in find_personal_data(create_documents_df(spark, texts)).collect()
    ] == [[]] * 4


def test_redaction(spark, odd_docs):
    docs = create_documents_df(spark, [f"é 10.0.0.1@mail.test pays {CARD}"])
    assert tuple(redact_personal_data(docs, "#").first()) == document(0, "é # pays #")
    assert check_passthrough_and_count_rows(redact_personal_data(odd_docs)) == Counter(
        make_edge_case_documents()
    )


def test_empty_table(spark, empty_table):
    assert personal_data_report(spark, empty_table).collect() == []
