"""Assemble dense feature vectors from numeric columns.

Vectors are stored as arrays of doubles, which any SQL engine can read. Convert them for MLlib with
``pyspark.ml.functions.array_to_vector``.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.features.categories import build_vocabulary_metadata
from tablewright.functions.literals import array, number, quote
from tablewright.functions.numeric import (
    all_elements_finite,
    all_finite,
    as_double,
    double_array,
    finite_or_null,
    is_finite,
)

MAX_CATEGORIES = 4

_CARDINALITY_SAMPLE_ROWS = 50

# Metadata key of an indexed vector column: the category count of each slot, or 0 if continuous.
_SLOT_CARDINALITY_KEY = "slot_categories"


def assemble_labelled(
    df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep`` columns, ``features`` and ``label`` where features and label are finite."""
    return df.filter(all_finite([*features, label])).selectExpr(
        *map(quote, keep),
        f"{double_array(features)} AS features",
        f"{as_double(label)} AS label",
    )


def assemble_unlabelled(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and ``features`` for rows whose features are all finite."""
    vector = F.expr(double_array(features)).alias(
        "features", metadata=build_vector_size_metadata(len(features))
    )
    return df.filter(all_finite(features)).select(*map(quote, keep), vector)


def assemble_labelled_by_last_column(
    df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``assemble_labelled`` to the columns not in ``keep``, using the last as the label."""
    *features, label = (name for name in df.columns if name not in keep)
    return assemble_labelled(df, features, label, keep)


def assemble_imputed(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    fill_value: float = 0,
) -> DataFrame:
    """Assemble ``features``, imputing missing values as ``fill_value`` (count in ``n_filled``)."""
    # Higher-order functions are interpreted per element, so skip them for complete rows.
    imputed = f"transform(_values, x -> coalesce({finite_or_null('x')}, {number(fill_value)}))"
    n_missing = f"size(_values) - size(filter(_values, x -> {is_finite('x')}))"
    return (
        df.selectExpr(*map(quote, keep), f"{double_array(features)} AS _values")
        .selectExpr("*", f"{all_elements_finite('_values')} AS _complete")
        .selectExpr(
            *map(quote, keep),
            f"if(_complete, _values, {imputed}) AS features",
            f"if(_complete, 0, {n_missing}) AS n_filled",
        )
    )


def build_vector_size_metadata(n_slots: int) -> dict:
    """Build column metadata that records the vector size, so it is known without reading a row."""
    return {"ml_attr": {"num_attrs": n_slots}}


def convert_features_to_arrays(df: DataFrame) -> DataFrame:
    """Convert the MLlib vectors in ``features`` to arrays, preserving the column metadata."""
    metadata = df.schema["features"].metadata
    converted_df = df.withColumn("features", vector_to_array("features"))
    return converted_df.withMetadata("features", metadata)


def get_slot_names(df: DataFrame, vector_col: str) -> list[str]:
    """Return a name for each slot (at least one) of a fixed-length array or MLlib vector column."""
    n_slots = df.schema[vector_col].metadata.get("ml_attr", {}).get("num_attrs")
    if n_slots is None and (first_row := df.select(quote(vector_col)).dropna().first()):
        n_slots = len(first_row[0])
    return [f"_{vector_col}_{slot}" for slot in range(n_slots or 1)]


def with_slot_columns(
    df: DataFrame, vector_col: str, names: Sequence[str]
) -> DataFrame:
    """Add a column for each slot, marked as categorical if ``SlotIndexer`` indexed it."""
    field = df.schema[vector_col]
    values = F.col(quote(vector_col))
    values = (
        vector_to_array(values) if isinstance(field.dataType, VectorUDT) else values
    )
    cardinalities = field.metadata.get(_SLOT_CARDINALITY_KEY) or [0] * len(names)
    slot_cols = (
        F.get(values, slot).alias(
            name, metadata=build_vocabulary_metadata(size) if size else {}
        )
        for slot, (name, size) in enumerate(zip(names, cardinalities))
    )
    return df.select("*", *slot_cols)


class SlotIndexer(Estimator):
    """Indexes the slots of ``features`` that have at most ``max_categories`` distinct values.

    Zero comes first if present, followed by the other values in ascending order. The fitted model
    adds ``indexed_features`` to any DataFrame, mapping unseen values to the next unused index.
    """

    def __init__(self, max_categories: int = MAX_CATEGORIES):
        super().__init__()
        self.max_categories = max_categories

    def _fit(self, dataset: DataFrame) -> "SlotIndexerModel":
        names = get_slot_names(dataset, "features")
        slots_df = with_slot_columns(dataset, "features", names)
        complete_df = slots_df.filter(all_elements_finite(double_array(names)))
        return SlotIndexerModel(
            names, _find_low_cardinality_values(complete_df, names, self.max_categories)
        )


class SlotIndexerModel(Model):
    """Applies the category indices learned by ``SlotIndexer``; missing values stay missing."""

    def __init__(self, names: Sequence[str], categories: Mapping[str, Sequence[float]]):
        super().__init__()
        self.names = list(names)
        self.categories = categories

    @property
    def sizes(self) -> list[int]:
        """The number of categories in each slot, or 0 for a continuous slot."""
        return [len(self.categories.get(name, ())) for name in self.names]

    @property
    def categorical_slots(self) -> list[int]:
        """The positions of the categorical slots, in ascending order."""
        return [slot for slot, size in enumerate(self.sizes) if size]

    @property
    def holds_unseen(self) -> str:
        """A SQL predicate that is true if ``indexed_features`` contains an unseen category."""
        predicates = (
            f"indexed_features[{i}] = {self.sizes[i]}" for i in self.categorical_slots
        )
        return f"({' OR '.join(predicates) or 'false'})"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = F.expr(_build_indexed_array(self.names, self.categories))
        metadata = build_vector_size_metadata(len(self.names)) | {
            _SLOT_CARDINALITY_KEY: self.sizes
        }
        return with_slot_columns(dataset, "features", self.names).select(
            *map(quote, dataset.columns),
            vector.alias("indexed_features", metadata=metadata),
        )


def index_categorical_slots(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Drop incomplete rows and index the slots with at most ``max_categories`` distinct values.

    Works like fitting and applying ``SlotIndexer``, but on separate columns to allow column
    pruning. Returns the ``keep`` columns, ``indexed_features`` and the ``categorical_slots`` list.
    """
    complete_df = df.filter(all_elements_finite(double_array(features)))
    categories = _find_low_cardinality_values(complete_df, features, max_categories)
    slots = array(str(slot) for slot, name in enumerate(features) if name in categories)
    return complete_df.selectExpr(
        *map(quote, keep),
        f"{_build_indexed_array(features, categories)} AS indexed_features",
        f"CAST({slots} AS array<int>) AS categorical_slots",
    )


def _build_indexed_array(
    columns: Sequence[str], categories: Mapping[str, Sequence[float]]
) -> str:
    def build_index_expr(name: str) -> str:
        value = as_double(name)
        vocabulary = categories.get(name)
        if not vocabulary:
            return value
        cases = " ".join(
            f"WHEN {value} = {number(category)} THEN {i}D"
            for i, category in enumerate(vocabulary)
        )
        return f"CASE {cases} WHEN {is_finite(value)} THEN {len(vocabulary)}D END"

    return array(map(build_index_expr, columns))


def _find_low_cardinality_values(
    df: DataFrame, columns: Sequence[str], max_categories: int
) -> dict[str, list[float]]:
    """Return the distinct values, in index order, of columns with at most ``max_categories``.

    A column that exceeds the limit in the first rows also exceeds it overall, so only the
    remaining candidates need a full scan.
    """
    sample_rows = (
        row[0]
        for row in df.selectExpr(double_array(columns)).take(_CARDINALITY_SAMPLE_ROWS)
    )
    candidate_cols = [
        name
        for name, values in zip(columns, zip(*sample_rows))
        if len(set(values)) <= max_categories
    ]
    if not candidate_cols:
        return {}
    # Adding zero normalizes -0.0 to 0.0; otherwise it would be a separate category.
    vector = array_to_vector(
        F.expr(array(f"{as_double(name)} + 0D" for name in candidate_cols))
    )
    candidates_df = df.select(
        vector.alias("vector", metadata=build_vector_size_metadata(len(candidate_cols)))
    )
    indexer = VectorIndexer(
        inputCol="vector", outputCol="indexed", maxCategories=max_categories
    )
    category_maps = indexer.fit(candidates_df).categoryMaps
    return {
        candidate_cols[i]: sorted(mapping, key=mapping.get)
        for i, mapping in category_maps.items()
    }
