"""Extract the main text of web pages as their maximum-scoring subsequence.

Words score positive and tags negative, and one linear scan finds the contiguous region with the
highest sum (Pasternack and Roth, 2009). If p is the fraction of a feature's occurrences that fall
in the content of labelled pages, a word has weight -log(1 - p) and a tag log(p). Weights of tags
that separate containers and menus are scaled by a factor fitted to minimize errors.

Elements marked up as boilerplate are removed before the scan, so an ad in the middle of an article
neither appears in the text nor splits it. Features have separate weights for each zone: inside an
``article`` element, outside the article's container, and on pages that mark neither.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import html_tokens
from tablewright.llm.html_tokens import (
    INSIDE,
    LINK_WORD,
    OUTSIDE,
    UNMARKED,
    WORD,
    Token,
    tokenize,
)
from tablewright.llm.staging import materialize

_SEPARATOR_TAGS = (html_tokens.BOX_TAG, html_tokens.LINK_TAG)
_MAX_PROBABILITY = 0.999

# Candidate weight multipliers for separator tags; ties go to the first.
_TAG_FACTORS = (4, 2, 8, 1)

# Prior content probabilities, and the pseudocount used to weight them.
_ZONE_PRIORS = {INSIDE: _MAX_PROBABILITY, OUTSIDE: 1 - _MAX_PROBABILITY}
_FEATURE_PRIORS = {LINK_WORD: 0.1} | dict.fromkeys(_SEPARATOR_TAGS, 0.05)
_PROSE_PRIOR = 0.95
_PRIOR_COUNT = 20


@dataclass(frozen=True)
class ContentModel:
    """Observed content and non-content counts for each zone and feature, excluding the priors."""

    counts: Mapping[tuple[str, str, bool], int] = field(default_factory=dict)
    tag_factor: float = 8
    _weights: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def weight(self, zone: str, feature: str) -> float:
        """Return the score of one occurrence: positive for words, negative for tags."""
        if (zone, feature) not in self._weights:
            prior = _ZONE_PRIORS.get(zone, _FEATURE_PRIORS.get(feature, _PROSE_PRIOR))
            n_content, n_other = (
                self.counts.get((zone, feature, label), 0) for label in (True, False)
            )
            prob = (n_content + prior * _PRIOR_COUNT) / (
                n_content + n_other + _PRIOR_COUNT
            )
            prob = min(max(prob, 1 - _MAX_PROBABILITY), _MAX_PROBABILITY)
            factor = self.tag_factor if feature in _SEPARATOR_TAGS else 1
            is_word = feature in (WORD, LINK_WORD)
            self._weights[zone, feature] = (
                -log(1 - prob) if is_word else factor * log(prob)
            )
        return self._weights[zone, feature]

    def region(self, tokens: list[Token]) -> slice:
        """Return the slice of contiguous tokens with the highest total score."""
        return find_max_subarray(
            sum(
                n * self.weight(token.zone, feature)
                for feature, n in token.counts.items()
            )
            for token in tokens
        )

    def main_text(self, html: str) -> str:
        """Return the text blocks in the page's highest-scoring region, joined by single spaces."""
        tokens = [token for token in tokenize(html) if not token.furniture]
        return " ".join(
            token.text for token in tokens[self.region(tokens)] if token.text
        )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice of the first maximum-sum subarray, empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def extract_text(pages: DataFrame, model: ContentModel = ContentModel()) -> DataFrame:
    """Replace ``html`` with the main ``text`` and its length in code points, ``n_chars``.

    Pages that are null, empty or have no content produce an empty text. Rows are processed
    independently, other columns pass through, and existing ``text`` or ``n_chars`` columns are
    overwritten. Empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def extract_main_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (model.main_text(html.as_py() or "") for html in htmls), pa.string()
        )

    extracted_df = pages.withColumn("text", extract_main_text("html")).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def fit_content_model(
    pages: DataFrame, label_col: str | None = None, max_pages: int = 4_000
) -> ContentModel:
    """Fit the weights on at most ``max_pages`` pages, sampled by a hash of their ``html``.

    ``label_col`` names a column with the ground-truth main text. Unlabelled pages are labelled from
    their ``article`` element, or skipped if they have none. The weights and tag factor for pages
    without semantic markup are fitted on the same sample with that markup ignored.
    """
    ground_truth = F.col(label_col) if label_col else F.lit(None).cast("string")
    input_df = pages.select("html", ground_truth.alias("truth")).filter(
        "html IS NOT NULL"
    )
    candidates_df = input_df.filter(
        F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < max_pages
    )
    candidates_df = (
        candidates_df.distinct().orderBy(F.xxhash64("html"), "truth").limit(max_pages)
    )
    sample_df = materialize(
        candidates_df.repartition(pages.sparkSession.sparkContext.defaultParallelism)
    )

    counts = _aggregate_page_counts(
        sample_df, _count_features, "zone string, feature string, label boolean"
    )
    models = [ContentModel(counts, factor) for factor in _TAG_FACTORS]

    def count_misclassified_words(
        tokens: list[Token], labels: list[bool]
    ) -> Iterator[tuple[tuple, int]]:
        unmarked_tokens = [token._replace(zone=UNMARKED) for token in tokens]
        word_counts = [
            token.counts.get(WORD, 0) + token.counts.get(LINK_WORD, 0)
            for token in tokens
        ]
        for model in models:
            predicted_range = range(len(tokens))[model.region(unmarked_tokens)]
            error_counts = (
                n
                for i, n in enumerate(word_counts)
                if (i in predicted_range) != labels[i]
            )
            yield (model.tag_factor,), sum(error_counts)

    errors = _aggregate_page_counts(
        sample_df, count_misclassified_words, "tag_factor long"
    )
    return (
        min(models, key=lambda model: errors[(model.tag_factor,)])
        if errors
        else ContentModel()
    )


def _label_tokens(tokens: list[Token], ground_truth: str | None) -> list[bool] | None:
    """Label main text blocks and the tags between them as content; return None if there is none."""
    if ground_truth is None:
        in_main_text = [token.zone == INSIDE for token in tokens]
    else:
        padded_truth = f" {ground_truth} "
        in_main_text = [f" {token.text} " in padded_truth for token in tokens]
    is_content_text = [
        bool(t.text) and flag and not t.furniture
        for t, flag in zip(tokens, in_main_text)
    ]
    content_indices = [i for i, flag in enumerate(is_content_text) if flag]
    if not content_indices:
        return None
    return [
        is_content_text[i]
        or not token.text
        and not token.furniture
        and content_indices[0] < i < content_indices[-1]
        for i, token in enumerate(tokens)
    ]


def _count_features(
    tokens: list[Token], labels: list[bool]
) -> Iterator[tuple[tuple, int]]:
    for token, is_content in zip(tokens, labels):
        for zone in {UNMARKED, UNMARKED if token.furniture else token.zone}:
            for feature, count in token.counts.items():
                yield (zone, feature, is_content), count


def _aggregate_page_counts(
    sample_df: DataFrame,
    count_fn: Callable[[list[Token], list[bool]], Iterator[tuple[tuple, int]]],
    key_schema: str,
) -> dict[tuple, int]:
    """Apply ``count_fn`` to each labelled page and sum the counts by key."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = Counter()
        for batch in batches:
            for html, ground_truth in zip(batch["html"], batch["truth"]):
                tokens = tokenize(html.as_py())
                if labels := _label_tokens(tokens, ground_truth.as_py()):
                    for key, count in count_fn(tokens, labels):
                        sums[key] += count
        if sums:
            yield pa.record_batch(
                [*map(list, zip(*sums)), list(sums.values())], [*key_cols, "n"]
            )

    key_cols = [column.split()[0] for column in key_schema.split(",")]
    totals_df = (
        sample_df.mapInArrow(compute_partial_sums, f"{key_schema}, n long")
        .groupBy(key_cols)
        .sum("n")
    )
    return {tuple(key): total for *key, total in totals_df.collect()}
