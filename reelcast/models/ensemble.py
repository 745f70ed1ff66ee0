"""Ensemble and out-of-fold predictions from per-fold models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from reelcast.models import batch_scoring, svr
from reelcast.models.booster import Booster
from reelcast.models.families import Model
from reelcast.operators.frames import alias_columns
from reelcast.sources.schemas import FILM_KEY

FoldModels = Mapping[int, Model]

_BATCH_SCORERS = {
    Booster: batch_scoring.with_predictions,
    svr.KernelRegressor: svr.with_predictions,
}


def with_fold_predictions(
    df: DataFrame, models: FoldModels, output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct of ``mean_prediction`` and ``oof_prediction``, in one pass without a shuffle.

    The mean is over all models, so for a training row most of them have seen its label. The out-of-fold
    prediction comes from the model that held the row out, and is null for rows without a fold.
    """
    fold_cols = {fold: f"_{output_col}_{fold}" for fold in models}
    for model_type, with_predictions in _BATCH_SCORERS.items():
        if batch_models := {
            fold_cols[fold]: model
            for fold, model in models.items()
            if isinstance(model, model_type)
        }:
            df = with_predictions(df, batch_models)
    for fold, model in models.items():
        if not isinstance(model, tuple(_BATCH_SCORERS)):
            df = model.predict(df, fold_cols[fold])
    null_prediction = lit(None).cast("double")
    oof_cases = (
        when(col("fold") == fold, col(column)) for fold, column in fold_cols.items()
    )
    predictions = {
        "mean_prediction": (
            sum(map(col, fold_cols.values())) / len(models)
            if models
            else null_prediction
        ),
        "oof_prediction": coalesce(*oof_cases, null_prediction),
    }
    return df.withColumn(output_col, struct(*alias_columns(predictions))).drop(
        *fold_cols.values()
    )


def with_family_predictions(
    df: DataFrame, families: Mapping[str, FoldModels]
) -> DataFrame:
    """Add one :func:`with_fold_predictions` struct column per model family, named after the family."""
    for name, models in families.items():
        df = with_fold_predictions(df, models, name)
    return df


def prediction_table(df: DataFrame, families: Mapping[str, FoldModels]) -> DataFrame:
    """Return predictions in long format, with one row per film and ``model`` family."""
    return (
        with_family_predictions(df, families)
        .unpivot([*FILM_KEY, "fold", "label"], list(families), "model", "predictions")
        .select(*FILM_KEY, "model", "fold", "label", "predictions.*")
    )
