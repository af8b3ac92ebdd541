"""Detect license notices in texts by aligning them with templates.

Word comparison ignores case and punctuation. Few words are unique in a long text, so each template
is aligned only with the windows around the bigrams that it shares with the text.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablewright.llm.alignment import Pair, align_words
from tablewright.llm.license_texts import TEMPLATES, Template

_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*(?![^\W_])|[^\W_]+")

# Maximum number of consecutive extra words allowed in a notice, such as a name and an address.
_MAX_INSERTED_WORDS = 12

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class Match(NamedTuple):
    """A detected notice, with the fraction of template words aligned and its code point span."""

    license: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``(doc_id, license, coverage, n_notices, notices)`` for each ``(doc_id, text)`` row.

    ``notices`` lists each ``Match`` in text order. Overlaps are resolved in favour of the match
    with more aligned words, then the shorter template, then the earlier one. ``license`` and
    ``coverage`` come from the first notice with the highest coverage. They are null and 0 if there
    are no notices, as for a null or empty text. Rows are scanned independently regardless of id,
    other columns are ignored, and empty input produces an empty result.
    """
    scanner = LicenseScanner(templates, min_coverage)

    @F.arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def find_notices(texts: pa.Array) -> pa.Array:
        hits = pc.match_substring_regex(
            texts, scanner.cue, ignore_case=True
        ).to_pylist()
        matches = [
            scanner.find(texts[row].as_py()) if hit else []
            for row, hit in enumerate(hits)
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    best = "get(notices, int(array_position(notices.coverage, array_max(notices.coverage))) - 1)"
    return docs.select("doc_id", find_notices("text").alias("notices")).selectExpr(
        "doc_id",
        f"{best}.license AS license",
        "coalesce(array_max(notices.coverage), 0) AS coverage",
        "size(notices) AS n_notices",
        "notices",
    )


class LicenseScanner:
    """Executor-side notice scanner. Texts that fail the ``cue`` prefilter regex have no notices."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, min_coverage: float = 0.75
    ):
        self._wordings = [_IndexedTemplate(template) for template in templates]
        self._min_coverage = min_coverage
        keywords = {re.escape(template.cue) for template in self._wordings}
        keyword_pattern = "|".join(sorted(keywords)).replace("licens", "licen[cs]")
        self.cue = f"(?:^|[^a-z])(?:{keyword_pattern})(?:$|[^a-z])"

    def find(self, text: str) -> list[Match]:
        """Return the non-overlapping notices in a text, sorted by start offset."""
        word_matches = list(_WORD_PATTERN.finditer(text))
        words = [_normalize_word(match[0]) for match in word_matches]
        vocabulary = set(words)
        candidates = [
            (template, pairs)
            for template in self._wordings
            if template.key <= vocabulary
            for pairs in template.alignments(words)
            if template.coverage(pairs) >= self._min_coverage
        ]
        candidates.sort(
            key=lambda candidate: (-len(candidate[1]), len(candidate[0].words))
        )
        matches, covered_indices = [], set()
        for template, pairs in candidates:
            first, last = pairs[0][0], pairs[-1][0]
            if covered_indices.isdisjoint(range(first, last + 1)):
                covered_indices.update(range(first, last + 1))
                span = word_matches[first].start(), word_matches[last].end()
                matches.append(Match(template.license, template.coverage(pairs), *span))
        return sorted(matches, key=lambda match: match.start)


class _IndexedTemplate:
    """A tokenized template, with a position index of the bigrams that occur exactly once in it."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        self.key = {
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.key)
        }
        if len(self.words) < 2 or not self.key or not self.key <= set(self.words):
            raise ValueError(
                f"{template.license} needs two words and a key taken from its text"
            )
        self.cue = max(self.key, key=lambda word: (word.isalpha(), len(word), word))
        bigrams = list(pairwise(self.words))
        counts = Counter(bigrams)
        self._seeds = {
            bigram: pos for pos, bigram in enumerate(bigrams) if counts[bigram] == 1
        }

    def coverage(self, pairs: list[Pair]) -> float:
        return len(pairs) / len(self.words)

    def alignments(self, words: list[str]) -> Iterator[list[Pair]]:
        """Yield the alignment for each candidate window, if it includes every word in ``key``."""
        for seeds in self._runs_of_seeds(words):
            (text_first, template_first), (text_last, template_last) = (
                seeds[0],
                seeds[-1],
            )
            n_before = template_first
            n_after = len(self.words) - template_last - 2
            start = max(text_first - 2 * n_before, 0)
            pairs = align_words(words[start : text_last + 2 + 2 * n_after], self.words)
            if self.key <= {self.words[template_pos] for _, template_pos in pairs}:
                yield [
                    (start + window_pos, template_pos)
                    for window_pos, template_pos in pairs
                ]

    def _runs_of_seeds(self, words: list[str]) -> Iterator[list[Pair]]:
        """Group nearby seed bigrams into runs. A repeated bigram starts the next notice."""
        run, seen = [], set()
        for pos, bigram in enumerate(pairwise(words)):
            if bigram in self._seeds:
                if run and (
                    bigram in seen or pos - run[-1][0] > _MAX_INSERTED_WORDS + 2
                ):
                    yield run
                    run, seen = [], set()
                run.append((pos, self._seeds[bigram]))
                seen.add(bigram)
        if run:
            yield run


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")
