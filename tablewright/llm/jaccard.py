"""Exact Jaccard self-join on word n-grams, using prefix filtering.

The filters follow PPJoin+ (Xiao, Wang, Lin and Yu, 2008). Shingles are sorted rarest first. Two
sets can only reach the threshold if their prefixes share a shingle, so candidates come from a join
on prefixes. The length and positional filters run in that join, and each remaining pair is
verified once with the suffix filter and an exact overlap count.

The input requires ``doc_id`` and ``text``; other columns do not affect matching. Each row is a
separate document, even if its id is null or duplicated. A null or wordless text matches nothing,
and empty input gives an empty result. Identical shingle sets are deduplicated before the join. The
input is scanned more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.shingles import fingerprint_shingle_sets, find_shared_shingles
from tablewright.llm.staging import materialize

_SETS_PER_BLOCK = 128
_SUFFIX_PARTITIONS = 32
_PARTNERS_PER_SALT = 256

# Enumerate all candidates once there are at most this many per prefix posting.
_FEW_CANDIDATES_THRESHOLD = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """The minimum Jaccard similarity for two documents to match, and the shingle width in words."""

    threshold: float = 0.75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the width be at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, count: Column, total: Column) -> Column:
        """Return whether ``count / total`` is at least the threshold."""
        numerator, denominator = self.ratio
        return count.cast("long") * denominator >= total * numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns."""
    representative_keys = (
        _assign_duplicate_groups(docs, similarity)
        .filter("row_key = first_row_key")
        .select("row_key")
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie_break"))
    tie_breaker = F.to_json(F.struct("*").dropFields("text"))
    return (
        docs.select(
            _row_key(), tie_breaker.alias("tie_break"), F.struct("*").alias("row")
        )
        .withColumn("copy_number", row_number)
        .filter("copy_number = 1")
        .join(representative_keys.distinct(), "row_key", "left_semi")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns ``(left_id, right_id, jaccard)`` between representatives (each set's smallest id) and
    ``(doc_id, representative_id)``. The pair count is quadratic in the size of a near-duplicate
    group; use ``find_near_duplicate_groups`` when only the groups matter.
    """
    rows, sets = _prepare_shingle_sets(docs, similarity)
    postings = _build_prefix_postings(sets, similarity)
    verified_pairs = _verify(
        materialize(_find_all_candidates(postings, similarity)), sets, similarity
    )
    ids = sets.select("set_id", "first.doc_id")
    pairs = verified_pairs.join(ids.toDF("a", "a_id"), "a").join(
        ids.toDF("b", "b_id"), "b"
    )
    members = rows.join(_deduplicate_sets(rows).drop("size"), "fingerprint", "left")
    return (
        pairs.selectExpr(
            "least(a_id, b_id) left_id", "greatest(a_id, b_id) right_id", "jaccard"
        ),
        members.selectExpr(
            "doc_id", "coalesce(first.doc_id, doc_id) AS representative_id"
        ),
    )


def _row_key() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's id, key and set size, with the id and key of its group's representative."""
    rows, sets = _prepare_shingle_sets(docs, similarity)
    labelled_sets = _with_component(
        sets.drop("tokens"), _find_set_components(sets, similarity)
    )
    # Spark only splits the skewed join for a very large group if the other side is materialized.
    component_heads = materialize(
        labelled_sets.groupBy("component").agg(F.min("first").alias("head"))
    )
    representatives = _deduplicate_sets(rows).join(
        labelled_sets.join(component_heads, "component").select("fingerprint", "head"),
        "fingerprint",
        "left",
    )
    representatives = materialize(
        representatives.select(
            "fingerprint", F.coalesce("head", "first").alias("first")
        )
    )
    return rows.join(representatives, "fingerprint", "left").withColumns(
        {
            "component_id": F.coalesce("first.doc_id", "doc_id"),
            "first_row_key": F.coalesce("first.row_key", "row_key"),
        }
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    )
    non_empty_rows = rows.filter("n_shingles > 0").withColumnRenamed(
        "n_shingles", "size"
    )
    return non_empty_rows.groupBy("fingerprint", "size").agg(
        representative.alias("first")
    )


def _prepare_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and the distinct sets that may match, with tokens rarest first.

    Shingles unique to one set sort first and match nothing, so they only count towards its size.
    Sets whose prefix has only unique shingles are pruned, which removes most of a typical corpus.
    """
    rows = materialize(
        fingerprint_shingle_sets(
            docs.select("doc_id", _row_key(), "text"), similarity.width
        )
    )
    total_shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    candidate_sets = materialize(
        find_shared_shingles(docs, similarity.width, total_shingles)
        .join(_deduplicate_sets(rows), "fingerprint")
        .filter(similarity.reached(F.size("shingles"), F.col("size")))
        .withColumn("min_hash", F.array_min("shingles"))
    )
    # Similar sets tend to share their minimum hash. Assigning ids in that order puts them in the
    # same blocks, which keeps the number of tiles (block pairs) to verify small.
    indexed_sets = materialize(
        candidate_sets.repartitionByRange("min_hash", "fingerprint")
        .sortWithinPartitions("min_hash", "fingerprint")
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    set_metadata = indexed_sets.select("set_id", "fingerprint", "size", "first")
    return rows, materialize(
        set_metadata.join(_sort_tokens_by_frequency(indexed_sets), "set_id")
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set as sorted ``tokens``: hashes whose top byte is their log-scaled frequency."""
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    log_frequency = F.least(F.floor(3 * F.log2(F.count("*"))), F.lit(127))
    frequencies = materialize(
        postings.groupBy("shingle").agg(log_frequency.alias("rarity"))
    )
    token = F.shiftleft("rarity", 56).bitwiseOR(F.shiftrightunsigned("shingle", 8))
    tokens = F.sort_array(F.collect_list(token)).alias("tokens")
    return postings.join(frequencies, "shingle").groupBy("set_id").agg(tokens)


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one posting per prefix token; ``rest`` counts the set's tokens from that one onward.

    Each set starts in its own ``component``.
    """
    numerator, denominator = similarity.ratio
    min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    prefix = f"slice(tokens, 1, greatest(size(tokens) - {min_overlap} + 1, 0))"
    return (
        sets.selectExpr(
            "set_id", "size", "size(tokens) AS n_tokens", f"{prefix} AS prefix"
        )
        .selectExpr(
            "set_id", "size", "n_tokens", "posexplode(prefix) AS (position, token)"
        )
        .selectExpr(
            "token",
            "set_id",
            "size",
            "n_tokens - position AS rest",
            "set_id AS component",
        )
    )


def _with_component(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_sets = sets.join(labels.toDF("set_id", "component"), "set_id", "left")
    return labelled_sets.withColumn("component", F.coalesce("component", "set_id"))


def _find_set_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find the connected components of the sets, skipping pairs already known to be connected.

    While there are many candidates, each set is compared with only one central candidate, which
    connects a near-duplicate group in linear work. Once a round fails to halve the candidate count,
    all remaining cross-component candidates are verified, so no connection is missed.
    """
    checked_pairs = labels = sets.sparkSession.createDataFrame([], "a long, b long")
    postings = _build_prefix_postings(sets, similarity)
    exhaustive_threshold = None
    prev_n_matches = float("inf")
    while True:
        token_stats = _summarise_postings(postings)
        n_postings, n_matches = token_stats.agg(F.sum("n"), F.sum("matches")).first()
        if not n_matches:
            return labels
        cross_component_postings = postings.join(
            token_stats.filter("matches > 0").select("token", "other"), "token"
        )
        postings = materialize(
            cross_component_postings.filter(_passes_candidate_filters(similarity)).drop(
                "other"
            )
        )

        exhaustive_threshold = (
            exhaustive_threshold or _FEW_CANDIDATES_THRESHOLD * n_postings
        )
        exhaustive = n_matches <= exhaustive_threshold or n_matches > prev_n_matches / 2
        find_candidates = (
            _find_all_candidates if exhaustive else _find_central_candidates
        )
        pairs = materialize(
            find_candidates(postings, similarity).join(
                checked_pairs, ["a", "b"], "left_anti"
            )
        )
        if not pairs.isEmpty():
            edges = _verify(pairs, sets, similarity).select("a", "b")
            labels = connected_components(labels.union(edges))
        if exhaustive:
            return labels
        postings = _with_component(postings.drop("component"), labels)
        checked_pairs = checked_pairs.union(pairs)
        prev_n_matches = n_matches


def _summarise_postings(postings: DataFrame) -> DataFrame:
    """Return each token's posting count ``n``, cross-component ``matches`` and ``other`` bounds."""
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("n"), _build_bounds_struct()
    )
    matches = "if(count(*) > 1, greatest((pow(sum(n), 2) - sum(pow(n, 2))) / 2, 1), 0) AS matches"
    bounds = _build_bounds_struct("other.least", "other.most", "other.rest")
    return materialize(
        component_stats.groupBy("token").agg(
            F.sum("n").alias("n"), F.expr(matches), bounds
        )
    )


def _build_bounds_struct(
    min_size_col: str = "size", max_size_col: str = "size", remaining_col: str = "rest"
) -> Column:
    bounds = f"min({min_size_col}) AS least, max({max_size_col}) AS most, max({remaining_col}) AS rest"
    return F.expr(f"struct({bounds}) AS other")


def _passes_candidate_filters(similarity: SimilarityConfig) -> Column:
    """Return whether a posting passes the length and positional filters against ``other``.

    ``other`` summarises postings of the same token, with set sizes from ``least`` to ``most`` and
    at most ``rest`` tokens remaining. A similar pair always passes at its first common token,
    where there is no earlier overlap to account for.
    """
    size = F.col("size")
    min_size = F.col("other.least")
    max_size = F.col("other.most")
    max_overlap = F.least("rest", "other.rest")
    passes_length_filter = similarity.reached(size, min_size) & similarity.reached(
        max_size, size
    )
    return passes_length_filter & similarity.reached(
        max_overlap, size + min_size - max_overlap
    )


def _posting_as_bounds() -> Column:
    """Build the ``other`` struct for one posting; it sorts by the token's position in its set."""
    return F.expr(
        "struct(size - rest AS position, set_id, component, size AS least, size AS most, rest)"
    )


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    id_cols = ("set_id", "other.set_id")
    return matches.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    ).distinct()


def _find_central_candidates(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with the most central candidate (fewest rarer tokens) in another component."""
    centres = materialize(
        postings.groupBy("token").agg(F.min(_posting_as_bounds()).alias("other"))
    )
    matches = postings.join(centres, "token").filter("component != other.component")
    matches_by_set = matches.filter(_passes_candidate_filters(similarity)).groupBy(
        "set_id"
    )
    return _deduplicate_pairs(matches_by_set.agg(F.min("other").alias("other")))


def _find_all_candidates(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the prefix join across components. Pairs within a component are never enumerated."""
    target = F.col("component").alias("target")
    component_bounds = postings.groupBy("token", target).agg(_build_bounds_struct())
    members = postings.select("token", target, _posting_as_bounds().alias("other"))
    probes = _salted_join(postings, materialize(component_bounds), ["token"]).filter(
        "component < target"
    )
    probes = probes.filter(_passes_candidate_filters(similarity)).drop("other")
    matches = _salted_join(probes, members, ["token", "target"])
    return _deduplicate_pairs(matches.filter(_passes_candidate_filters(similarity)))


def _salted_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner join with hot keys salted, so a task emits at most a few hundred rows per input row.

    Spark splits a join by input size, so one task would produce every pair for a frequent token.
    Instead, right rows are hashed into salt buckets and left rows are replicated to each bucket.
    """
    n_salts = F.ceil(F.count("*") / _PARTNERS_PER_SALT).alias("salts")
    hot_keys = materialize(right.groupBy(join_keys).agg(n_salts).filter("salts > 1"))
    if hot_keys.isEmpty():
        return left.join(right, join_keys)

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return (
            rows.join(hot_keys, join_keys, "left")
            .withColumn("salt", F.expr(salt_expr))
            .drop("salts")
        )

    replicated_left = add_salt(left, "explode(sequence(0, coalesce(salts, 1) - 1))")
    salted_right = add_salt(
        right, f"pmod(xxhash64({', '.join(right.columns)}), coalesce(salts, 1))"
    )
    # Use a sort-merge join: a broadcast would leave all replicas of a left row in one task.
    return replicated_left.join(salted_right.hint("merge"), [*join_keys, "salt"]).drop(
        "salt"
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(a, b, jaccard)`` for the pairs that meet the threshold.

    Each set is shuffled once per tile (block pair) rather than once per candidate pair.
    """
    numerator, denominator = similarity.ratio
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})

    def iter_similar_pairs(candidates: pa.Table, members: pa.Table) -> Iterator[dict]:
        set_ids = members["set_id"].to_pylist()
        sizes = dict(zip(set_ids, members["size"].to_pylist()))
        tokens = {
            set_id: row.values.to_numpy()
            for set_id, row in zip(set_ids, members["tokens"])
        }
        for a, b in zip(candidates["a"].to_pylist(), candidates["b"].to_pylist()):
            total_size = sizes[a] + sizes[b]
            min_overlap = -(-numerator * total_size // (numerator + denominator))
            if compute_suffix_bound(tokens[a], tokens[b]) >= min_overlap:
                overlap = len(np.intersect1d(tokens[a], tokens[b], assume_unique=True))
                if overlap >= min_overlap:
                    yield {"a": a, "b": b, "jaccard": overlap / (total_size - overlap)}

    def verify_tile(candidates: pa.Table, members: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(iter_similar_pairs(candidates, members)), schema
        )

    block_exprs = [f"{side} DIV {_SETS_PER_BLOCK} AS {side}_block" for side in "ab"]
    members = pairs.selectExpr(
        *block_exprs, "explode(array(a, b)) AS set_id"
    ).distinct()
    members = members.join(sets.select("set_id", "size", "tokens"), "set_id")
    tiles = pairs.selectExpr(*block_exprs, "a", "b").groupBy("a_block", "b_block")
    tiles = tiles.cogroup(members.groupBy("a_block", "b_block"))
    return tiles.applyInArrow(verify_tile, "a long, b long, jaccard double")


def compute_suffix_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    Both are partitioned at the same pivot tokens. The overlap of two corresponding partitions is
    at most the size of the smaller one.
    """
    left_offsets = np.arange(0, len(left), 1 + len(left) // _SUFFIX_PARTITIONS)
    right_offsets = np.searchsorted(right, left[left_offsets])
    return np.minimum(
        np.diff(left_offsets, append=len(left)),
        np.diff(right_offsets, append=len(right)),
    ).sum()
