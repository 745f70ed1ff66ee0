"""End-to-end tests of the modelling jobs, evaluated by accuracy on held-out films."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from reelcast.features.fitted import build_features
from reelcast.models.families import SECOND_LEVEL
from reelcast.models.predictor import Predictor
from reelcast.options import Options
from reelcast.plans import deliveries, quick, streams
from reelcast.sources.inputs import Inputs
from reelcast.sources.store import Store
from reelcast.study import SUBMISSION_FILE
from tests.brute_force import features, regression
from tests.brute_force.deliveries import latest_records
from tests.brute_force.tables import table
from tests.helpers import read_csv_parts

FEW_TREES_OPTIONS = Options(
    round_limit=10, patience=2, search_rounds=10, stack_rounds=10
)

# At a learning rate of 0.01, it takes this many trees to explain a fifth of the variance.
MORE_TREES_OPTIONS = Options(round_limit=30, patience=5, search_rounds=30)


def load_films(input_dir: str) -> pd.DataFrame:
    films = pd.DataFrame(
        features.get_fitted_featurizer(input_dir).films,
        columns=["split", "id", "label", "budget"],
    )
    return films.assign(
        fold=films["id"].map(regression.fold_of).where(films["label"].notna())
    )


def get_selected_features(input_dir: str) -> list[str]:
    return [
        row[0]
        for row in regression.backward_elimination(input_dir)
        if row[1] == "selected"
    ]


def rmse(df: pd.DataFrame, prediction_col: str) -> float:
    return float(np.sqrt(((df[prediction_col] - df["label"]) ** 2).mean()))


def assert_correlates_with_budget(
    predictions: pd.DataFrame, films: pd.DataFrame
) -> None:
    assert sorted(predictions["id"]) == sorted(films["id"])
    assert (
        np.isfinite(predictions["revenue"]).all()
        and (predictions["revenue"] > -1).all()
    )
    with_budget = predictions[["id", "revenue"]].merge(
        films.query("budget > 0")[["id", "budget"]]
    )
    assert with_budget["revenue"].rank().corr(with_budget["budget"].rank()) > 0.5


def test_predict_revenue_runs_full_grid_search_and_writes_submission(
    spark, sample_dir, tmp_path
):
    result = quick.predict_revenue(spark, sample_dir, str(tmp_path)).toPandas()
    films = load_films(sample_dir)
    assert_correlates_with_budget(result, films.query("split == 'test'"))

    store = Store(spark, str(tmp_path))
    predictions, scores = (
        store.read(name).toPandas() for name in ("predictions", "search_scores")
    )
    submission = read_csv_parts(tmp_path / SUBMISSION_FILE)
    assert list(submission) == ["id", "revenue"] and len(submission) == len(result)
    submission = submission.merge(predictions.query("split == 'test'"))
    assert submission["revenue"].to_numpy() == pytest.approx(
        np.expm1(submission["mean_prediction"])
    )
    assert list(result["cv_rmse"].unique()) == pytest.approx(
        [rmse(predictions, "oof_prediction")]
    )
    assert result["cv_rmse"][0] < 0.9 * films["label"].std()
    settings = json.loads(store.read("settings").first().settings)
    best = scores.loc[scores["mean_r2"].idxmax()]
    assert len(scores) == 160 and (settings["max_depth"], settings["min_leaf"]) == (
        best["max_depth"],
        best["min_leaf"],
    )


@pytest.mark.usefixtures("shared_features")
def test_quick_leaf_limited_jobs_outperform_mean_baseline(spark, sample_dir):
    scored = quick.boost_leaf_limited(spark, sample_dir).toPandas()
    validation = scored.query("dataset == 'valid'").assign(
        naive=scored.query("dataset == 'train'")["label"].mean()
    )
    assert rmse(validation, "prediction") < 0.95 * rmse(validation, "naive")
    scores = quick.grid_search_leaf_limited(spark, sample_dir).toPandas()
    grid = scores.pivot_table("mean_r2", "learning_rate", "max_depth")
    assert (
        grid.max(axis=None) > 0.05
        and (grid[7] != grid[5]).all()
        and (grid[10] != grid[5]).all()
    )
    errors = (
        quick.compare_models(spark, sample_dir)
        .toPandas()
        .groupby("model")["rmse"]
        .mean()
    )
    assert (errors.drop("mean") < 0.95 * errors["mean"]).all()


@pytest.mark.usefixtures("shared_features")
def test_stacking_trains_meta_model_on_three_model_families(
    spark, sample_dir, tmp_path
):
    stacked = quick.stack_models(spark, sample_dir, str(tmp_path)).toPandas()
    films = load_films(sample_dir)
    scores = Store(spark, str(tmp_path)).read("second_level_scores").toPandas()
    params = list(SECOND_LEVEL.grid)
    assert (
        len(stacked.query("split == 'train'")) == films["label"].count()
        and len(scores) == 600
    )
    assert stacked[params].drop_duplicates().values.tolist() == [
        list(scores.query("is_best")[params].iloc[0])
    ]
    assert scores.groupby("learning_rate")["mean_r2"].max().is_unique
    assert rmse(stacked, "stacked") < 0.9 * films["label"].std()
    assert_correlates_with_budget(
        stacked.query("split == 'test'"), films.query("split == 'test'")
    )


def test_saved_predictor_scores_deliveries_and_is_unaffected_by_refit(
    spark, sample_dir, odd_dir, tmp_path
):
    scored = deliveries.score_delivered_films(
        spark, sample_dir, str(tmp_path), FEW_TREES_OPTIONS
    ).toPandas()
    delivered = pd.DataFrame(latest_records(sample_dir))
    assert_correlates_with_budget(scored, delivered)
    assert len(scored.merge(delivered, on=["id", "file_id", "record_no"])) == len(
        delivered
    )
    assert scored["revenue"].equals(scored["revenue_before_save"])

    store = Store(spark, str(tmp_path))
    build_features(Inputs(spark, odd_dir), store)
    assert Predictor.load(store).features.n_indicators == len(
        features.get_fitted_featurizer(sample_dir).layout
    )


def test_streaming_predictions_match_batch_predictions(spark, data_dir):
    scored = streams.stream_score_films(
        spark, data_dir, options=FEW_TREES_OPTIONS
    ).toPandas()
    assert_correlates_with_budget(scored, load_films(data_dir).query("split == 'test'"))
    assert scored["revenue"].equals(scored["batch_revenue"])
