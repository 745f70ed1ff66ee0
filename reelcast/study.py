"""The end-to-end modeling pipeline, from raw tables to trained models."""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelcast.concurrency import map_concurrently
from reelcast.features.fitted import build_features
from reelcast.features.matrix import FeatureMatrix
from reelcast.functions.numeric import inverse_log_scale
from reelcast.models import resumable
from reelcast.models.dataset import Dataset, with_folds
from reelcast.models.diagnostics import FoldBoosters, save_boosters
from reelcast.models.ensemble import FoldModels, prediction_table
from reelcast.models.families import DEPTHWISE, Family, Model
from reelcast.models.least_squares import Fit
from reelcast.models.metrics import regression_metrics
from reelcast.models.predictor import Predictor
from reelcast.models.search import SearchResult, grid_search
from reelcast.models.selection import (
    FeatureSelection,
    eliminate_backward,
    fit_all_features,
)
from reelcast.operators.frames import small_frame, union_with_source
from reelcast.options import FULL, Options
from reelcast.sources.csv_files import publish_csv, read_csv
from reelcast.sources.inputs import Inputs, Source
from reelcast.sources.store import Store

# The holdout fold used when training a single model.
VALIDATION_FOLD = 0

SUBMISSION_FILE = "submission_new.csv"


class Study:
    """Runs each stage lazily, writing its result to ``store`` and reusing it in downstream stages.

    ``withheld`` selects the feature matrix rows whose labels are masked from all downstream stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str | None = None,
        options: Options = FULL,
        withheld: Column | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, source)
        self.store = Store(spark, output_dir)
        self.options = options
        self._withheld = withheld

    @cached_property
    def matrix(self) -> FeatureMatrix:
        return build_features(self.inputs, self.store, self.options)

    @cached_property
    def full_fit(self) -> Fit | None:
        """The least-squares fit on all eligible features."""
        return fit_all_features(self._visible_matrix)

    @cached_property
    def selection(self) -> FeatureSelection:
        feature_names = self.matrix.names
        selection = eliminate_backward(
            self.full_fit, len(feature_names), self.options.significance
        )
        rows = [
            (position, feature_names[slot], slot)
            for position, slot in enumerate(selection.slots)
        ]
        selection_df = small_frame(
            self.spark, rows, "slot int, feature string, matrix_slot int"
        )
        self.store.write("selected_features", selection_df)
        return selection

    @cached_property
    def dataset(self) -> Dataset:
        """The selected features of all films as vectors, with label and fold."""
        slots = self.selection.slots
        # Sorting by split lets a scan for labelled rows skip the test films.
        df = with_folds(self._visible_matrix.vectors(slots)).sortWithinPartitions(
            "split"
        )
        return Dataset(
            self.store.write("model_input", df),
            [self.matrix.names[slot] for slot in slots],
        )

    def tune(self, *families: Family) -> list[SearchResult]:
        """Run a grid search for each model family and write every candidate's score."""
        data = self.dataset
        n_trees = self.options.search_rounds
        families = [
            family.with_rounds(n_trees, None, self.options.lookahead)
            for family in families
        ]
        searches = map_concurrently(
            self.spark, lambda family: grid_search(data, family, n_trees), families
        )
        scores_by_family = {search.family.name: search.table() for search in searches}
        self.store.write("search_scores", union_with_source(scores_by_family, "model"))
        return searches

    def train_one(self, family: Family) -> Model:
        """Train a single model, holding out ``VALIDATION_FOLD``."""
        return self.train_one_each(family)[family.name]

    def train_one_each(self, *families: Family) -> dict[str, Model]:
        """Train one model per family, holding out ``VALIDATION_FOLD``."""
        data, families = self.dataset, self._settle(families)
        models = map_concurrently(
            self.spark, lambda family: family.fit(data, VALIDATION_FOLD), families
        )
        return {family.name: model for family, model in zip(families, models)}

    def train_folds(self, *families: Family) -> dict[str, FoldModels]:
        """Train one model per fold for each family."""
        data, families = self.dataset, self._settle(families)
        models = map_concurrently(
            self.spark, lambda family: family.fit_folds(data), families
        )
        return {
            family.name: fold_models for family, fold_models in zip(families, models)
        }

    def resumable_state(self, name: str, *families: Family) -> Store:
        """Return the store for a resumable run, pinning the input and settings if the run is new."""
        state = Store(self.spark, self.store.path(name))
        if not resumable.is_run_initialized(state):
            names = self.dataset.feature_names
            settings = {f.name: f.settings for f in self._settle(families)}
            resumable.initialize_run(
                state, self.store.current("model_input").path, names, settings
            )
        return state

    def save_boosters(self, boosters: FoldBoosters) -> str:
        """Save each fold model at its best iteration and return the output directory."""
        with self.store.new_version("boosters") as path:
            save_boosters(self.spark, boosters, path)
        return path

    def publish_predictor(self) -> Model:
        """Train one depth-wise booster and save it for :meth:`Predictor.load`."""
        booster = self.train_one(DEPTHWISE)
        Predictor.save(
            self.store, self.matrix.leading_features, self.selection.slots, booster
        )
        return booster

    def tune_and_predict(self, family: Family) -> tuple[DataFrame, float | None]:
        """Tune a family, train it on all folds, and return the saved predictions and out-of-fold RMSE."""
        (search,) = self.tune(family)
        pred_df = self.store.write(
            "predictions",
            prediction_table(self.dataset.rows, self.train_folds(search.tuned)),
        )
        return pred_df, regression_metrics(pred_df, [], "oof_prediction").first().rmse

    @property
    def submission_path(self) -> str:
        return self.store.path(SUBMISSION_FILE)

    def submit(self, test_films: DataFrame, prediction: Column) -> DataFrame:
        """Publish ``id, revenue`` at :attr:`submission_path` from a log-scale prediction, and read the file back."""
        submission_df = test_films.select(
            "id", inverse_log_scale(prediction).alias("revenue")
        )
        publish_csv(submission_df, self.submission_path, self.options.single_file)
        return read_csv(
            self.spark,
            self.submission_path,
            submission_df.schema,
            header=submission_df.columns,
        )

    @cached_property
    def _visible_matrix(self) -> FeatureMatrix:
        if self._withheld is None:
            return self.matrix
        return replace(
            self.matrix,
            rows=self.matrix.rows.withColumn(
                "label", when(~self._withheld, col("label"))
            ),
        )

    def _settle(self, families: Sequence[Family]) -> list[Family]:
        """Apply the run's training limits to each family, and record the resulting settings and seeds."""
        limits = (
            self.options.round_limit,
            self.options.patience,
            self.options.lookahead,
        )
        families = [family.with_rounds(*limits) for family in families]
        rows = [
            (family.name, json.dumps(asdict(family.settings))) for family in families
        ]
        self.store.write(
            "settings", small_frame(self.spark, rows, "model string, settings string")
        )
        return families
