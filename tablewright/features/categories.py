"""Index categorical columns by descending frequency.

MLlib's ``StringIndexer`` merges all distinct values in one task and breaks ties by UTF-16 code
unit. This indexer counts with a grouped aggregation, breaks ties by code point as Spark SQL does,
and collects vocabularies to the driver only if they are small.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quote
from tablewright.operators.columnwise import stack
from tablewright.operators.joins import join
from tablewright.operators.ordering import number_rows
from tablewright.settings import MAX_LOCAL_ROWS
from tablewright.sources import local, scratch

_MAX_LOCAL_CATEGORY_BYTES = 256
_VOCABULARY_SIZE_KEY = "n_categories"


class Vocabulary(NamedTuple):
    """A lookup table from ``_category`` to ``_index``, with its row count."""

    table: DataFrame
    size: int


def indexed_name(column: str) -> str:
    """Return the name of the category index column for ``column``."""
    return f"{column}_indexed"


def get_vocabulary_size(df: DataFrame, indexed_column: str) -> int | None:
    """Return the vocabulary size from the column metadata, or None if the column is not indexed."""
    return df.schema[indexed_column].metadata.get(_VOCABULARY_SIZE_KEY)


def build_vocabulary_metadata(size: int) -> dict:
    """Build the column metadata that ``get_vocabulary_size`` reads."""
    return {_VOCABULARY_SIZE_KEY: size}


class CategoryIndexer(Estimator):
    """Learns the indices 0 to k - 1 for the k distinct values of each column.

    Values are compared exactly, as strings. The fitted model adds ``<column>_indexed``, where
    values unseen during fitting map to k. Nulls stay null, or map to k + 1 with ``index_nulls``.
    """

    def __init__(self, columns: Sequence[str], index_nulls: bool = False):
        super().__init__()
        self.columns = list(columns)
        self.index_nulls = index_nulls

    def _fit(self, dataset: DataFrame) -> "CategoryIndexerModel":
        vocabularies = []
        if self.columns:
            values_df = stack(
                dataset, [f"string({quote(name)})" for name in self.columns]
            )
            counts_df = (
                values_df.filter("value IS NOT NULL")
                .groupBy("position", "value")
                .count()
            )
            positions = range(len(self.columns))
            vocabularies = _build_local_vocabularies(
                counts_df, positions
            ) or _build_distributed_vocabularies(counts_df, positions)
        return CategoryIndexerModel(
            dict(zip(self.columns, vocabularies)), self.index_nulls
        )


class CategoryIndexerModel(Model):
    """Applies the vocabularies learned by ``CategoryIndexer``."""

    def __init__(self, vocabularies: Mapping[str, Vocabulary], index_nulls: bool):
        super().__init__()
        self.vocabularies = vocabularies
        self.index_nulls = index_nulls

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for column, (lookup_df, size) in self.vocabularies.items():
            null_index = size + 1 if self.index_nulls else "NULL"
            index = F.expr(
                f"if(_category IS NULL, {null_index}, coalesce(_index, {size}))"
            )
            keyed_df = dataset.selectExpr("*", f"string({quote(column)}) AS _category")
            dataset = (
                join(keyed_df, lookup_df, "_category", "left")
                .select(
                    "*",
                    index.alias(
                        indexed_name(column), metadata=build_vocabulary_metadata(size)
                    ),
                )
                .drop("_category", "_index")
            )
        return dataset


def _build_local_vocabularies(
    counts_df: DataFrame, positions: range
) -> list[Vocabulary] | None:
    """Build vocabularies on the driver, or return None if categories are too many or too long."""
    spark = counts_df.sparkSession
    bounded_value = (
        f"if(octet_length(value) <= {_MAX_LOCAL_CATEGORY_BYTES}, value, NULL) AS value"
    )
    try:
        rows = local.collect_as_tuples(
            counts_df.selectExpr("position", "-count AS rarity", bounded_value),
            MAX_LOCAL_ROWS.get(spark),
        )
    except local.TooManyRowsError:
        return None
    if any(value is None for _, _, value in rows):
        return None
    ranked_values = [[] for _ in positions]
    for position, _, value in sorted(rows):
        ranked_values[position].append(value)
    schema = "_index int, _category string"
    return [
        Vocabulary(local.from_rows(spark, enumerate(v), schema), len(v))
        for v in ranked_values
    ]


def _build_distributed_vocabularies(
    counts_df: DataFrame, positions: range
) -> list[Vocabulary]:
    counts_df = scratch.stage(counts_df)
    vocabularies = []
    for position in positions:
        column_counts_df = counts_df.filter(f"position = {position}")
        ranked_df = number_rows(
            column_counts_df, [F.desc("count"), "value"], "rank", start=0
        )
        lookup_df = scratch.stage(
            ranked_df.selectExpr("int(rank) AS _index", "value AS _category")
        )
        vocabularies.append(Vocabulary(lookup_df, lookup_df.count()))
    return vocabularies
