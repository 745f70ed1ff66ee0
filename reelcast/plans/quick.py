"""Tree-training jobs preconfigured with ``QUICK``: all rows, folds and candidates, but few boosting rounds."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelcast.options import QUICK
from reelcast.plans import (
    deliveries,
    evaluation,
    explanations,
    streams,
    submission,
    training,
    tuning,
)

Job = Callable[..., DataFrame]


def _with_quick_options(job: Job) -> Job:
    @wraps(job)
    def wrapper(
        spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> DataFrame:
        return job(spark, data_dir, output_dir, QUICK)

    return wrapper


predict_revenue = _with_quick_options(submission.predict_revenue)
predict_from_csv_files = _with_quick_options(submission.predict_from_csv_files)
full_experiment = _with_quick_options(submission.full_experiment)
resume_fold_training = _with_quick_options(submission.resume_fold_training)
stack_models = _with_quick_options(submission.stack_models)

select_and_tune = _with_quick_options(tuning.select_and_tune)
grid_search_depthwise = _with_quick_options(tuning.grid_search_depthwise)
grid_search_leaf_limited = _with_quick_options(tuning.grid_search_leaf_limited)

boost_depthwise = _with_quick_options(training.boost_depthwise)
boost_leaf_limited = _with_quick_options(training.boost_leaf_limited)
train_three_models = _with_quick_options(training.train_three_models)
compare_models = _with_quick_options(training.compare_models)
early_stopping = _with_quick_options(training.early_stopping)
boosting_history = _with_quick_options(training.boosting_history)
feature_importance = _with_quick_options(training.feature_importance)
export_boosted_trees = _with_quick_options(training.export_boosted_trees)

backtest_recent_films = _with_quick_options(evaluation.backtest_recent_films)
errors_by_segment = _with_quick_options(evaluation.errors_by_segment)

explain_predictions = _with_quick_options(explanations.explain_predictions)
revenue_intervals = _with_quick_options(explanations.revenue_intervals)

score_delivered_films = _with_quick_options(deliveries.score_delivered_films)
stream_score_films = _with_quick_options(streams.stream_score_films)
