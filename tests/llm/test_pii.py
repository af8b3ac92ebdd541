"""Personal data. All addresses and numbers here are made up for the test."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs, pii
from tests.support import assert_same_rows

CARD_NUMBER = "4111111111111111"


def is_luhn_valid(digits: str) -> bool:
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def reference_base_spans(text: str) -> list[tuple]:
    """Return the expected base spans using unoptimized, backtracking regexes."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(text: str) -> list[pii.Span]:
    return dict(pii.scan_texts(pa.array([text]))).get(0, [])


FRAGMENTS = [
    *"a@.-_+( )0😀",
    "255",
    "256",
    "1.2",
    "007",
    "b.c",
    "x@y.z",
    CARD_NUMBER,
    "+1 555 010 9999",
]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in scan_spans(text) if span.base] == reference_base_spans(
        text
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay to GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("DE89370400440532013000.", [("iban", "DE89370400440532013000")]),
        ("DE88370400440532013000", []),
        ("card 4111111111111112", []),
        ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
        ("row 123-45-6789", []),
        ("SSN 000-45-6789", []),
        ("call 030 5550 1234", [("phone", "030 5550 1234")]),
        ("sizes 030 5550 1234", []),
        ("from 2001:db8::7 at 12:30:45", [("ip", "2001:db8::7")]),
        (f"192.0.2.1 {CARD_NUMBER}", [("ip", "192.0.2.1"), ("card", CARD_NUMBER)]),
        ("On 2024-01-15 we sold 1,250 units of version 3.2 for 19.99.", []),
    ],
)
def test_matches_are_validated_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in scan_spans(text)
    ] == expected


def test_context_adjusts_score_but_base_spans_ignore_min_score():
    scores = [
        scan_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == [0.5, 0.7, 0.95]
    assert list(pii.scan_texts(pa.array(["version 192.0.2.1"]), min_score=0.99))


def test_long_repetitive_input_avoids_catastrophic_backtracking():
    segments = [
        "a" * 10**6,
        "@",
        "7" * 10**6 + ".1.1.1",
        "x",
        "1 " * 10**5,
        "x",
        "a." * 10**5,
    ]
    assert [
        span.kind for span in scan_spans(" ".join([*segments, "a@example.com"]))
    ] == ["email"]


def test_redaction_merges_overlapping_spans_and_preserves_text_without_pii(documents):
    redactions = {
        f"😀 a@example.com, {CARD_NUMBER}!": "😀 <EMAIL>, <CARD>!",
        "a@192.0.2.1 b": "<EMAIL> b",
    }
    texts = [None, "", "clean", "clean", *redactions]
    actual_df = documents(texts).select("text", pii.redact_pii("text"))
    assert_same_rows(actual_df, [(text, redactions.get(text, text)) for text in texts])


def test_pii_report_matches_reference_on_sample_corpus(spark, small_data, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = reference_base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.personal_data_report(spark, small_data), expected)
