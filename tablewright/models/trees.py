"""Regression trees, random forests and gradient-boosted trees, trained with MLlib.

All models are fitted on the rows whose features and label are finite. Features produced by
``CategoryIndexer`` are treated as unordered categories, with cardinality limited by ``MAX_BINS``.

MLlib scans its input once per tree level, or 100 times with the default boosting settings. Rows
that fall in the same bin for every feature are indistinguishable to a tree, and under squared loss
only their count and mean label matter. They are therefore pre-aggregated into one weighted row,
which yields the same trees from an input of bounded size. Only the random forest needs the
individual rows, for bootstrap sampling.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.features import binning
from tablewright.features.categories import get_vocabulary_size
from tablewright.features.encoding import build_nominal_metadata
from tablewright.features.vectors import MAX_CATEGORIES
from tablewright.functions.literals import number, quote
from tablewright.functions.numeric import all_finite, as_double
from tablewright.functions.statistics import build_agg_columns
from tablewright.operators.sampling import SEED
from tablewright.sources import scratch

MAX_DEPTH = 5
BINS = 32
N_TREES = 20
STEP = 0.1

# MLlib creates at most one bin per distinct feature value. This limit gives each category its own
# bin and makes MLlib find a binned feature's values from all aggregated rows instead of a sample.
MAX_BINS = 2**15

# The minimum weight fraction prevents nodes made up only of zero-weight rows that pad small inputs.
_WEIGHTED_FIT_PARAMS = {
    "labelCol": "_label",
    "weightCol": "_weight",
    "minWeightFractionPerNode": 1e-15,
}

# Every pass scans all partitions, so avoid very small or very large ones.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 1_000_000
_DEFAULT_PARTITIONS = 64


class TreeModel(Model):
    """Fitted tree or ensemble. Predicts null unless all features are finite.

    ``regressor`` is the underlying MLlib model. It receives bin indices for features with ``edges``
    and category indices for features encoded by ``indexer``. It predicts the label minus the
    ``origin`` offset.
    """

    def __init__(
        self,
        features: Sequence[str],
        edges: binning.BinEdges,
        indexer: VectorIndexerModel | None = None,
        regressor: Model | None = None,
        origin: float = 0.0,
    ):
        super().__init__()
        self.features = list(features)
        self.edges = edges
        self.indexer = indexer
        self.regressor = regressor
        self.origin = origin

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column that ``regressor`` expects."""
        binned_df = binning.with_bin_numbers(df, self.edges)
        assembled_df = _with_feature_vector(
            binned_df, _input_columns(self.features, self.edges)
        )
        return (
            assembled_df
            if self.indexer is None
            else self.indexer.transform(assembled_df)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.regressor is None:
            return dataset.selectExpr("*", "double(NULL) AS prediction")
        return self.regressor.transform(self.with_inputs(dataset)).selectExpr(
            *map(quote, dataset.columns),
            f"if({all_finite(self.features)}, prediction + {number(self.origin)}, NULL) prediction",
        )


def fit_tree(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    find_categories: bool = True,
) -> TreeModel:
    """Fit a single regression tree using variance reduction.

    Features with at most four distinct values are treated as unordered categories. Pass
    ``find_categories=False`` to skip detection if an indexer has already marked them.
    """
    aggregated_df, edges = _aggregate_by_bins(
        train, features, label, keep_values=MAX_CATEGORIES
    )
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=MAX_BINS, seed=seed, **_WEIGHTED_FIT_PARAMS
    )
    return _fit(
        estimator,
        aggregated_df,
        aggregated_df.count(),
        features,
        edges,
        find_categories,
    )


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    find_categories: bool = True,
) -> TreeModel:
    """Fit a random forest on bootstrap samples, considering a third of the features per split.

    Categorical features are handled as in ``fit_tree``.
    """
    complete_df = _select_complete_rows(train, features, label)
    estimator = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=BINS,
        seed=seed,
        **_WEIGHTED_FIT_PARAMS,
    )
    edges = {}
    if _required_max_bins(complete_df, features) > BINS:
        # maxBins applies to all features, so pre-bin the numeric ones before raising it.
        edges = _find_bin_edges(complete_df, features, keep_values=MAX_CATEGORIES)
        estimator.setMaxBins(MAX_BINS)
    # With very few rows a bootstrap sample can be empty, and its tree then predicts zero. Offset
    # the labels by the point in their range closest to zero to keep that prediction in range.
    origin_expr = "greatest(least(max(_label), 0D), min(_label))"
    n_rows, origin = complete_df.selectExpr("count(*)", origin_expr).first()
    binned_df = binning.with_bin_numbers(complete_df, edges).selectExpr(
        *map(quote, _input_columns(features, edges)),
        f"_label - {number(origin)} AS _label",
    )
    checkpointed_df = _checkpoint_in_deterministic_order(binned_df, n_rows)
    model = _fit(estimator, checkpointed_df, n_rows, features, edges, find_categories)
    return TreeModel(features, edges, model.indexer, model.regressor, origin)


def fit_boosted(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int = N_TREES,
    step: float = STEP,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> TreeModel:
    """Fit gradient-boosted trees on squared loss. The first has weight 1, the rest ``step``."""
    aggregated_df, edges = _aggregate_by_bins(train, features, label, keep_values=1)
    estimator = GBTRegressor(
        maxIter=n_trees,
        stepSize=step,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        seed=seed,
        **_WEIGHTED_FIT_PARAMS,
    )
    return _fit(
        estimator,
        aggregated_df,
        aggregated_df.count(),
        features,
        edges,
        find_categories=False,
    )


def _select_complete_rows(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    complete_df = df.filter(all_finite([*features, label]))
    return complete_df.selectExpr(
        *map(quote, features), f"{as_double(label)} AS _label"
    )


def _aggregate_by_bins(
    train: DataFrame, features: Sequence[str], label: str, keep_values: int
) -> tuple[DataFrame, binning.BinEdges]:
    """Return one weighted row per combination of feature bins, along with the bin edges.

    Features with at most ``keep_values`` distinct values are left unbinned.
    """
    complete_df = _select_complete_rows(train, features, label)
    edges = _find_bin_edges(complete_df, features, keep_values)
    aggregated_df = (
        binning.with_bin_numbers(complete_df, edges)
        .groupBy(*map(quote, _input_columns(features, edges)))
        .agg(*build_agg_columns({"_label": "avg(_label)", "_weight": "count(*)"}))
    )
    return scratch.stage(aggregated_df), edges


def _find_bin_edges(
    df: DataFrame, features: Sequence[str], keep_values: int
) -> binning.BinEdges:
    numeric_features = [name for name in features if not _count_categories(df, name)]
    return binning.compute_bin_edges(df, numeric_features, BINS, keep_values)


def _fit(
    estimator: DecisionTreeRegressor | RandomForestRegressor | GBTRegressor,
    df: DataFrame,
    n_rows: int,
    features: Sequence[str],
    edges: binning.BinEdges,
    find_categories: bool = True,
) -> TreeModel:
    if not n_rows:
        return TreeModel(features, edges)
    columns = _input_columns(features, edges)
    assembled_df = _with_feature_vector(
        _pad_with_zero_weight_rows(df, _required_max_bins(df, columns) // n_rows),
        columns,
    )
    if not find_categories:
        return TreeModel(
            features,
            edges,
            regressor=estimator.setFeaturesCol("_vector").fit(assembled_df),
        )
    indexer = VectorIndexer(
        inputCol="_vector",
        outputCol="_indexed",
        maxCategories=MAX_CATEGORIES,
        handleInvalid="keep",
    ).fit(assembled_df)
    regressor = estimator.setFeaturesCol("_indexed").fit(
        indexer.transform(assembled_df)
    )
    return TreeModel(features, edges, indexer, regressor)


def _pad_with_zero_weight_rows(df: DataFrame, n_copies: int) -> DataFrame:
    """Append zero-weight copies, since MLlib needs at least as many rows as bins or categories."""
    padding_df = df.withColumn("_weight", F.explode(F.array_repeat(F.lit(0), n_copies)))
    return df.union(padding_df) if n_copies else df


def _checkpoint_in_deterministic_order(df: DataFrame, n_rows: int) -> DataFrame:
    """Checkpoint rows with weight 1, partitioned and sorted deterministically by value.

    MLlib draws bootstrap samples by row position, so positions must not depend on the input
    partitioning, the cluster size or the recomputation of a lost partition. Heavily duplicated rows
    are spread across partitions in chunks to avoid skew.
    """
    columns = [quote(name) for name in df.columns]
    chunk_size = _MIN_PARTITION_ROWS
    n_partitions = max(
        1,
        min(_DEFAULT_PARTITIONS, math.ceil(n_rows / chunk_size)),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )
    return scratch.checkpoint(
        df.groupBy(*columns)
        .agg(F.expr("count(*) AS _copies"))
        .selectExpr("*", f"explode(sequence(0, _copies - 1, {chunk_size})) AS _first")
        .repartition(n_partitions, *columns, "_first")
        .sortWithinPartitions(*columns)
        .selectExpr(*columns, f"int(least(_copies - _first, {chunk_size})) AS _copies")
        .selectExpr(*columns, "explode(array_repeat(1, _copies)) AS _weight")
    )


def _input_columns(features: Sequence[str], edges: binning.BinEdges) -> list[str]:
    return [
        binning.get_bin_column_name(name) if name in edges else name
        for name in features
    ]


def _count_categories(df: DataFrame, column: str) -> int | None:
    """Return the category count, including unseen and null, or None for a non-indexed column."""
    vocab_size = get_vocabulary_size(df, column)
    if vocab_size is not None and vocab_size + 2 > MAX_BINS:
        raise ValueError(
            f"{column} has {vocab_size} categories; a tree can split only {MAX_BINS - 2}"
        )
    return None if vocab_size is None else vocab_size + 2


def _required_max_bins(df: DataFrame, columns: Sequence[str]) -> int:
    return max(BINS, *(_count_categories(df, name) or 0 for name in columns))


def _with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into ``_vector``, with nominal metadata on the categorical slots."""
    slots = {}
    for i, name in enumerate(columns):
        n_categories = _count_categories(df, name)
        metadata = build_nominal_metadata(n_categories) if n_categories else {}
        slots[f"_slot_{i}"] = F.expr(as_double(name)).alias(
            f"_slot_{i}", metadata=metadata
        )
    assembler = VectorAssembler(
        inputCols=list(slots), outputCol="_vector", handleInvalid="keep"
    )
    return assembler.transform(df.select("*", *slots.values())).drop(*slots)
