"""One-hot encode categories and assemble them with continuous columns into sparse vectors.

MLlib's encoder and assembler describe every slot in the schema, which then grows with the number of
categories. These stages compute the slots from the indices and record only how many there are.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.features.categories import (
    CategoryIndexer,
    indexed_name,
    get_vocabulary_size,
)
from tablewright.features.vectors import build_vector_size_metadata
from tablewright.functions.literals import array, quote, struct
from tablewright.functions.numeric import as_double, is_finite


def get_encoded_column_name(column: str) -> str:
    """The name of the column that holds the one-hot vectors of ``column``."""
    return f"{indexed_name(column)}_encoded"


def build_nominal_metadata(n_values: int) -> dict:
    """Column metadata that tells MLlib the values are the category numbers below ``n_values``."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


class OneHotCategoryEncoder(Transformer):
    """Adds ``<column>_indexed_encoded`` for columns that went through ``CategoryIndexer``.

    k categories become k - 1 slots with ``drop_last``, else k. Categories without a slot, unseen
    and null ones included, are all zeros. The width is known from the indexer, so no data is read.
    """

    def __init__(self, columns: Sequence[str], drop_last: bool = True):
        super().__init__()
        self.columns = list(columns)
        self.drop_last = drop_last

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for column in self.columns:
            dataset = _with_feature_vector(
                dataset, get_encoded_column_name(column), [column], [], self.drop_last
            )
        return dataset


class OneHotFeatureAssembler(Transformer):
    """Adds ``features``: the slots of ``IndicatorEncoder`` for each category, then the numbers."""

    def __init__(self, categorical: Sequence[str], continuous: Sequence[str]):
        super().__init__()
        self.categorical = list(categorical)
        self.continuous = list(continuous)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _with_feature_vector(
            dataset, "features", self.categorical, self.continuous, drop_last=True
        )


def _with_feature_vector(
    df: DataFrame,
    name: str,
    categorical: Sequence[str],
    continuous: Sequence[str],
    drop_last: bool,
) -> DataFrame:
    width, hot = 0, ["int(NULL)"]
    for index in map(indexed_name, categorical):
        slots = max(get_vocabulary_size(df, index) - drop_last, 0)
        hot.append(f"if({quote(index)} < {slots}, {width} + {quote(index)}, NULL)")
        width += slots
    ones = f"array_compact({array(hot)})"
    numbers = range(width, width + len(continuous))
    stored_form = {
        "type": "0",
        "size": str(numbers.stop),
        "indices": f"concat({ones}, {array(map(str, numbers))})",
        "values": f"concat(array_repeat(1D, size({ones})), {array(map(as_double, continuous))})",
    }
    # SQL has no constructor for vectors, but reads them from their stored form as JSON.
    as_json = F.expr(f"to_json(array({struct(stored_form)}))")
    vector = F.from_json(as_json, ArrayType(VectorUDT()))[0]
    return df.select(
        "*", vector.alias(name, metadata=build_vector_size_metadata(numbers.stop))
    )


def build_encoding_pipeline(
    categorical: Sequence[str], continuous: Sequence[str]
) -> Pipeline:
    """Index, one-hot encode and assemble ``features``: the categories first, then the numbers."""
    assembler = OneHotFeatureAssembler(categorical, continuous)
    return Pipeline(stages=[CategoryIndexer(categorical), assembler])


def filter_complete_rows(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """The rows whose categorical columns are not null and whose numeric ones are finite."""
    present = [f"{quote(name)} IS NOT NULL" for name in categorical]
    return df.filter(
        " AND ".join(present + [is_finite(quote(name)) for name in numeric])
    )


def encode_examples(
    df: DataFrame,
    key: str,
    categorical: Sequence[str],
    continuous: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """The ``key``, the vector ``features`` and, if one is named, the ``label`` of complete rows."""
    labels = [label] if label else []
    rows = filter_complete_rows(df, categorical, [*continuous, *labels])
    encoded = build_encoding_pipeline(categorical, continuous).fit(rows).transform(rows)
    return encoded.selectExpr(
        quote(key), "features", *(f"{as_double(name)} AS label" for name in labels)
    )


def one_hot_size(indicators: str) -> Column:
    """The length of the vectors in a column made by ``IndicatorEncoder``."""
    return F.unwrap_udt(indicators)["size"]


def one_hot_indices(indicators: str) -> Column:
    """The slots that hold a 1 in a column made by ``IndicatorEncoder``, without expanding it."""
    return F.unwrap_udt(indicators)["indices"]
