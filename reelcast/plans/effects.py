"""Estimate the revenue effects of individual keywords, cast and crew, controlling for the feature matrix."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    sqrt,
)

from reelcast.concurrency import run_concurrently
from reelcast.functions.hashing import hashed_fold
from reelcast.models.name_effects import FeatureFit, fit_name_effects, with_name_totals
from reelcast.models.selection import fit_all_features
from reelcast.operators import vocabulary
from reelcast.operators.frames import alias_columns
from reelcast.operators.joins import join_lookup
from reelcast.operators.vocabulary import NAME_KEY
from reelcast.options import FULL, Options
from reelcast.sources.schemas import SPARSE_FAMILIES
from reelcast.sources.workspace import materialize
from reelcast.study import VALIDATION_FOLD, Study


def credit_and_keyword_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Jointly estimate and write the log revenue effect of each keyword, actor and crew member in the vocabulary.

    A single linear model combines the selected features with one regularized indicator per name. It is trained on all
    but one fold; ``n_films`` counts the films in those folds that mention each name. ``valid_rmse`` is the error on the
    held-out fold and ``baseline_rmse`` the error without names; both are null if the training or validation set is empty.
    """
    pipeline = Study(spark, data_dir, output_dir, options)
    dataset, (names, names_by_film) = run_concurrently(
        spark, lambda: pipeline.dataset, lambda: _numbered_names(pipeline)
    )
    train_df = pipeline.matrix.rows.where(hashed_fold(col("id")) != VALIDATION_FOLD)
    fit = fit_all_features(
        replace(pipeline.matrix, rows=train_df), pipeline.selection.slots
    )
    if fit is None:
        effects, errors = names.selectExpr("number", "0L AS n_films", "0D AS effect"), (
            None,
            None,
        )
    else:
        films = materialize(
            dataset.labelled.select("id", "fold", "label", "features").join(
                names_by_film, "id", "left"
            )
        )
        feature_fit = FeatureFit(fit, pipeline.selection.slots)
        effects = fit_name_effects(
            films.where(col("fold") != VALIDATION_FOLD),
            feature_fit,
            options.name_penalty,
        )
        errors = _validation_errors(
            with_name_totals(films, effects, "effect"), feature_fit
        )
    metrics = {
        name: lit(error).cast("double")
        for name, error in zip(("valid_rmse", "baseline_rmse"), errors)
    }
    report = (
        names.join(effects, "number", "left")
        .fillna(0)
        .select(*NAME_KEY, "n_films", "effect", *alias_columns(metrics))
    )
    return pipeline.store.write("name_effects", report)


def _numbered_names(pipeline: Study) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary with a surrogate key ``number``, and the distinct keys (``names``) per training film with mentions."""
    lists_df = materialize(
        vocabulary.name_lists(pipeline.inputs.films_for_parsing(), SPARSE_FAMILIES)
    )
    mentions_df = vocabulary.mentions(lists_df, SPARSE_FAMILIES)
    vocabulary_df = vocabulary.prune(
        vocabulary.count_by_split(mentions_df, pipeline.options.min_train_mentions)
    )
    names = materialize(
        vocabulary_df.select(*NAME_KEY, monotonically_increasing_id().alias("number"))
    )
    indexed_mentions = join_lookup(
        mentions_df.where("split = 'train'"), names, NAME_KEY
    )
    return names, indexed_mentions.groupBy("id").agg(
        collect_set("number").alias("names")
    )


def _validation_errors(
    films: DataFrame, feature_fit: FeatureFit
) -> tuple[float | None, float | None]:
    """Return the validation RMSE with and without each film's summed name effects (``total``)."""
    is_validation = col("fold") == VALIDATION_FOLD
    targets = (col("label") - col("total"), col("label"))
    residuals = (
        target - feature_fit.prediction(films.where(~is_validation), target)
        for target in targets
    )
    return (
        films.where(is_validation)
        .agg(*(sqrt(avg(residual**2)) for residual in residuals))
        .first()
    )
