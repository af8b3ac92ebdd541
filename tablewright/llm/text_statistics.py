"""Text statistics for quality filtering in any language with space-separated words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.expressions import let

STATISTIC_NAMES = (
    "n_words",
    "characters_per_word",
    "short_word_share",
    "distinct_word_share",
    "words_per_line",
    "distinct_line_share",
    "stops_per_word",
    "capital_share",
    "digit_share",
    "symbol_share",
)

# Window size for counting distinct words. Over a whole text, the distinct-word ratio decreases
# with length, which would make long prose look repetitive.
_WINDOW_WORDS = 100


def compute_text_statistics(text: Column | str) -> Column:
    """Return ``STATISTIC_NAMES`` for the full text as a struct of doubles; all 0 if null or empty."""
    text = F.coalesce(text, F.lit(""))
    n_chars = F.length(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def build_statistics(words: Column, lines: Column) -> Column:
        n_words = F.size(words)
        n_distinct = F.aggregate(
            F.sequence(F.lit(1), n_words + 1, F.lit(_WINDOW_WORDS)),
            F.lit(0),
            lambda acc, start: acc
            + F.size(F.array_distinct(F.slice(words, start, _WINDOW_WORDS))),
        )
        stats = {
            "n_words": n_words.cast("double"),
            "characters_per_word": safe_divide(n_chars, n_words),
            "short_word_share": safe_divide(
                F.size(F.filter(words, lambda w: F.length(w) <= 3)), n_words
            ),
            "distinct_word_share": safe_divide(n_distinct, n_words),
            "words_per_line": safe_divide(n_words, F.size(lines)),
            "distinct_line_share": safe_divide(
                F.size(F.array_distinct(lines)), F.size(lines)
            ),
            "stops_per_word": safe_divide(count_matches(r"[.!?]"), n_words),
            "capital_share": safe_divide(count_matches(r"\p{Lu}"), n_chars),
            "digit_share": safe_divide(count_matches(r"[0-9]"), n_chars),
            "symbol_share": safe_divide(
                count_matches(r"[^\p{L}\s.,\p{N}\p{M}'-]"), n_chars
            ),
        }
        return F.struct(*(stats[name].alias(name) for name in STATISTIC_NAMES))

    words, lines = (
        F.array_remove(F.split(text, delimiter), "") for delimiter in (r"\s", "\n")
    )
    return let(
        words, lambda words: let(lines, lambda lines: build_statistics(words, lines))
    )
