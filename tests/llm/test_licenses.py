"""Patience alignment and license scans. The notices here are made up for the test."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.alignment import align_words, find_longest_increasing_subsequence
from tablewright.llm.license_texts import TEMPLATES, Template
from tablewright.llm.licenses import LicenseScanner, scan_licenses
from tests.support import assert_same_rows, collect_by_key

SCANNER = LicenseScanner()
FILLER = "the work is under the public view of this version and all " * 40


def increases(values) -> bool:
    return all(a < b for a, b in pairwise(values))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=9, unique=True))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    subsequence = find_longest_increasing_subsequence(list(enumerate(values)))
    lengths = (
        n
        for n in range(len(values) + 1)
        if any(map(increases, combinations(values, n)))
    )
    assert len(subsequence) == max(lengths) and all(map(increases, zip(*subsequence)))


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align_words(left, right)
    assert all(left[i] == right[j] for i, j in pairs) and all(
        map(increases, zip(*pairs))
    )
    assert len(align_words(left, left)) == len(left)


def test_repeated_words_are_aligned_within_gaps_around_anchors():
    pairs = align_words("q the r cat s the t".split(), "u the v cat w the x".split())
    assert pairs == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license(documents):
    texts = [f"{FILLER}😀 {template.text} {FILLER}" for template in TEMPLATES]
    actual = collect_by_key(scan_licenses(documents(texts)), "doc_id")
    for doc_id, template in enumerate(TEMPLATES):
        (notice,) = actual[doc_id].notices
        assert (notice.license, notice.coverage) == (template.license, 1)
        assert texts[doc_id][notice.start : notice.end] == template.text.rstrip(".")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("# LICENSED under the\n# MIT licence", ["MIT"]),
        ("Licensed by Example Ltd under the Apache License, version 2", ["Apache-2.0"]),
        ("Released under the MIT License. " * 3, ["MIT"] * 3),
        (
            "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.",
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
        ),
        (
            "Die License ist mit the Apache helicopter released, all rights and seats reserved.",
            [],
        ),
        ("This work is licensed under the GNU General Public License, version 9.", []),
    ],
)
def test_detects_reworded_and_repeated_notices_without_false_positives(text, expected):
    assert [match.license for match in SCANNER.find(text)] == expected


def test_coverage_is_fraction_of_template_words_matched():
    words = [f"word{i}" for i in range(100)]
    scanner = LicenseScanner([Template("Own", "word50", " ".join(words))])
    (match,) = scanner.find(" ".join([*words[:20], "an insertion", *words[30:95]]))
    assert match.coverage == 0.85
    assert not scanner.find(" ".join(words[:70])) and not scanner.find(
        " ".join(words[::-1])
    )


def test_scan_handles_null_empty_duplicate_and_long_documents(table):
    long_text = FILLER * 500 + "All rights reserved."
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, long_text, "x")]
    actual_df = scan_licenses(
        table("doc_id long, text string, license string", rows)
    ).drop("notices")
    unmatched_rows = [(doc_id, None, 0.0, 0) for doc_id in (1, 1, None)]
    assert_same_rows(
        actual_df, [*unmatched_rows, (2, "LicenseRef-All-Rights-Reserved", 1.0, 1)]
    )


def test_detects_notices_in_sample_corpus(spark, small_data, sample_texts):
    actual = collect_by_key(jobs.document_licenses(spark, small_data), "doc_id")
    assert any(row.license for row in actual.values())
    for doc_id, text in sample_texts.items():
        expected_licenses = {
            template.license for template in TEMPLATES if template.text in text
        }
        assert {
            notice.license for notice in actual[doc_id].notices
        } == expected_licenses
