"""Linear baseline: least-squares regression on three raw columns.

The training data is scanned once, to aggregate moments by fold and learning-curve step. All fits and their
training and validation errors are computed from these moments.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from reelcast.features.definitions import baseline_columns, label
from reelcast.models.dataset import (
    FULL_CURVE_STEP,
    CELL_KEY,
    FOLDS,
    FoldMoments,
    with_folds,
)
from reelcast.models.least_squares import LinearFit
from reelcast.models.metrics import FoldErrors
from reelcast.models.moments import column_moments


@dataclass(frozen=True)
class LinearModel:
    fit: LinearFit
    columns: list[str]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        terms = (
            col(column) * weight
            for column, weight in zip(self.columns, self.fit.coefficients.tolist())
        )
        return df.withColumn(output_col, sum(terms, lit(self.fit.intercept)))


@dataclass(frozen=True)
class Baseline:
    """Fits linear models on ``rows``, which must have a label, fold assignments and a few non-null double ``columns``."""

    rows: DataFrame
    columns: list[str]

    @classmethod
    def of(cls, films: DataFrame) -> "Baseline":
        """Create a baseline from raw film data."""
        features = baseline_columns()
        return cls(
            with_folds(films.withColumns(features | {"label": label()})), list(features)
        )

    @cached_property
    def moments(self) -> FoldMoments:
        return FoldMoments(
            column_moments(
                self.rows.where(isnotnull("label")), [*self.columns, "label"], CELL_KEY
            )
        )

    def fit(
        self, fold: int | None = None, curve_step: int = FULL_CURVE_STEP
    ) -> LinearModel | None:
        """Fit a model on the labeled rows outside ``fold``. Return None if there are no such rows."""
        moments = self.moments.train(fold, curve_step)
        return LinearModel(LinearFit.of(moments), self.columns) if moments else None

    def fit_folds(self) -> dict[int, LinearModel]:
        return {fold: model for fold in FOLDS if (model := self.fit(fold))}

    def errors(self, fold: int, curve_step: int = FULL_CURVE_STEP) -> FoldErrors:
        """Return the training and validation MSE of the model fitted with ``fold`` held out."""
        model = self.fit(fold, curve_step)
        held_out = self.moments.valid(fold)
        if model is None:
            return FoldErrors(None, None)
        fit = model.fit
        return FoldErrors(
            fit.mean_squared_error(fit.moments),
            fit.mean_squared_error(held_out) if held_out else None,
        )
