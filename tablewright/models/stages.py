"""Wrappers for using any of the regression models as the final ``pyspark.ml`` pipeline stage."""

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tablewright.features.vectors import get_slot_names, with_slot_columns
from tablewright.models.linear import LinearModel
from tablewright.models.trees import TreeModel


class Regressor(Estimator):
    """Calls ``fit_linear``, ``fit_tree``, ``fit_forest`` or ``fit_boosted`` on a vector column.

    The ``features`` column holds arrays or MLlib vectors of up to a few hundred slots. ``options``
    are forwarded to ``fit_fn``. Trees treat slots indexed by ``SlotIndexer`` as unordered
    categorical features.
    """

    def __init__(
        self,
        fit_fn: Callable[..., LinearModel | TreeModel],
        features: str = "features",
        label: str = "label",
        **options,
    ):
        super().__init__()
        self.fit_slots = fit_fn
        self.features = features
        self.label = label
        self.options = options

    def _fit(self, dataset: DataFrame) -> "RegressorModel":
        slot_names = get_slot_names(dataset, self.features)
        expanded_df = with_slot_columns(dataset, self.features, slot_names)
        fitted = self.fit_slots(expanded_df, slot_names, self.label, **self.options)
        return RegressorModel(self.features, fitted)


class RegressorModel(Model):
    """Adds a ``prediction`` column. Pass the wrapped ``fitted`` model to reporting functions."""

    def __init__(self, features: str, fitted: LinearModel | TreeModel):
        super().__init__()
        self.features = features
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slot_names = self.fitted.features
        return self.fitted.transform(
            with_slot_columns(dataset, self.features, slot_names)
        ).drop(*slot_names)
