"""Test PII span detection against Python regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from chattermap.llm import queries
from chattermap.llm.personal_data import CORE_RECOGNIZERS, find_personal_data, redact
from tests.llm.examples import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_edge_case_documents_df,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_query_plan


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def core_spans(text: str) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts: list[str], *options) -> list[list]:
    spans_df = find_personal_data(create_documents_df(spark, texts), *options).select(
        "doc_id", "spans"
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def test_spans_match_reference_on_random_near_misses(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()%_1a😀é\n٣",
        "a@b.example",
        "1.2.3.4",
        "255.0000.256.1",
        "0010.0.0.255",
    ]
    fragments += [
        "4111111111111111",
        "4111-1111 1111-1111",
        "4222222222222",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    texts += ["a@b.example_c@d.example", "9" * 30 + ".1.1.1"]
    actual = collect_pii_spans(spark, texts, CORE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(core_spans, texts)
    )


def test_validates_extended_pii_types_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 6, 28, 1.0)],
        "IBAN: DE89370400440532013001": [],
        "SSN 123-45-6789": [("ssn", 4, 15, 0.6)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "a sample SSN is 123-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "(555) 010-0199 is my phone": [("local_phone", 0, 14, 0.6)],
        "hotel 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 5, 22, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
    }
    assert [
        list(map(tuple, spans)) for spans in collect_pii_spans(spark, list(cases))
    ] == [*cases.values()]


def test_context_applies_across_adjacent_matches_only_within_window(spark):
    cases = {
        "phone: 555-123-4567 or 555-234-5678": [7, 23],
        "555-123-4567 or 555-234-5678 by phone": [0, 16],
        "SSN " + "123-45-6789 " * 5: [4, 16, 28, 40],
        "123-45-6789 " * 5 + "SSN": [12, 24, 36, 48],
        "SSN 666-45-6789, 123-45-6789": [17],
        "sample 123-45-6789, SSN 234-56-7890": [],
    }
    actual = collect_pii_spans(spark, list(cases))
    assert [[span.start for span in spans] for spans in actual] == [*cases.values()]


def test_redaction_handles_overlapping_spans(spark):
    cases = {
        "😀 1.2.3.4, a@b.example.": "😀 [ip], [email].",
        "x1.2.3.4@b.example +4222222222222": "[email] [phone]",
        "nothing": "nothing",
        None: None,
    }
    redacted_df = redact(find_personal_data(create_documents_df(spark, cases)))
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_handles_long_repetitive_texts_and_many_spans(spark):
    n = 200_000
    texts = [
        "1" * n,
        "1 " * n,
        "a" * n + "@",
        "a@b" + ".c" * n,
        "+1" + "(" * n,
        "A1" * n,
    ]
    *long_text_spans, ip_spans = collect_pii_spans(
        spark, [*texts, "é 1.2.3.4, " * 20_000]
    )
    expected = [[], [], [], [("email", 0, 3 + 2 * n)], [], []]
    assert [[span[:3] for span in spans] for spans in long_text_spans] == expected
    assert [span.start for span in ip_spans] == list(range(2, 11 * 20_000, 11))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark)
    result_df = find_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "spans"),
        [(row[0], []) for row in EDGE_CASE_DOCUMENTS],
    )
    assert collect_pii_spans(spark, []) == []


def test_spans_query_matches_reference_without_python_udfs_or_shuffles(
    spark, small_data
):
    expected = []
    for doc_id, text in read_table_rows(small_data, "documents", "doc_id", "text"):
        spans = core_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PII_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = queries.personal_data_spans(spark, small_data)
    assert_rows_equal(result_df, expected)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result_df))
