"""Feature contributions and prediction intervals for predicted revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from reelcast.functions.numeric import inverse_log_scale
from reelcast.models.contributions import feature_contributions
from reelcast.models.ensemble import prediction_table
from reelcast.models.families import DEPTHWISE, Family
from reelcast.models.intervals import with_intervals
from reelcast.operators.frames import alias_columns, filter_split
from reelcast.options import FULL, Options
from reelcast.sources.schemas import FILM_KEY
from reelcast.study import Study

COVERAGES = (0.5, 0.8, 0.95)


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
    family: Family = DEPTHWISE,
) -> DataFrame:
    """Decompose each test film's predicted log revenue into a base value and per-feature contributions.

    The row with a null ``feature`` holds the base value. A film's rows sum to the mean prediction of the ten fold
    models, which are also saved. ``factor`` is the contribution's multiplicative effect on ``1 + revenue``.
    """
    if not family.grows_trees:
        raise ValueError(f"only trees can be explained, and {family.name} has none")
    pipeline = Study(spark, data_dir, output_dir, options)
    dataset = pipeline.dataset
    boosters = pipeline.train_folds(family)
    pipeline.save_boosters(boosters)
    test_films = filter_split(dataset.rows, "test")
    contributions = feature_contributions(
        test_films, ["id"], boosters[family.name].values(), dataset.feature_names
    )
    return pipeline.store.write(
        "contributions", contributions.withColumn("factor", exp("contribution"))
    )


def revenue_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
    family: Family = DEPTHWISE,
) -> DataFrame:
    """Compute 50%, 80% and 95% prediction intervals for each test film's revenue.

    Intervals are calibrated on out-of-fold errors, separately for films with and without a known budget. They are built
    around the fold models' mean prediction, so coverage is approximate and assumes films resemble the training data.
    """
    pipeline = Study(spark, data_dir, output_dir, options)
    predictions = pipeline.store.write(
        "predictions",
        prediction_table(pipeline.dataset.rows, pipeline.train_folds(family)),
    )
    budget_flags = pipeline.matrix.rows.select(
        *FILM_KEY, (col("original_budget") > 0).alias("has_budget")
    )
    films = predictions.join(budget_flags, FILM_KEY)
    test_predictions = filter_split(films, "test").selectExpr(
        "id", "has_budget", "mean_prediction AS prediction"
    )
    oof_predictions = films.withColumnRenamed("oof_prediction", "prediction")
    log_cols = {
        "revenue": "prediction",
        "lower_revenue": "lower",
        "upper_revenue": "upper",
    }
    revenue_cols = alias_columns(
        {name: inverse_log_scale(col(log_col)) for name, log_col in log_cols.items()}
    )
    intervals = with_intervals(
        test_predictions, oof_predictions, "has_budget", COVERAGES
    )
    return pipeline.store.write(
        "intervals",
        intervals.select("id", "coverage", "has_budget", "n_errors", *revenue_cols),
    )
