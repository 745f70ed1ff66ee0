"""Model input: one feature vector per film, with cross-validation folds shared by all searches and models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from reelcast.concurrency import locked_cached_property
from reelcast.functions.hashing import N_FOLDS, hashed_fold, uniform_draw
from reelcast.models.binning import Bins
from reelcast.models.histograms import BINNED_FILMS_SCHEMA, bin_features
from reelcast.models.moments import Moments, column_moments, merge_moments
from reelcast.sources.workspace import materialize

FOLDS = range(N_FOLDS)

# Fraction of the training rows used at each learning curve step.
CURVE_FRACTIONS = tuple(0.1 + 0.9 * step / 19 for step in range(20))
FULL_CURVE_STEP = len(CURVE_FRACTIONS) - 1

CELL_KEY = ["fold", "curve_step"]


def with_folds(rows: DataFrame) -> DataFrame:
    """Assign each labelled row a ``fold`` and a ``curve_step``, the first learning curve step that includes it."""
    is_labelled = col("label").isNotNull()
    # Avoid a higher-order function here: its lambda would recompute the hash for every fraction.
    first_step = expr(
        " + ".join(f"if({fraction!r}D <= _draw, 1, 0)" for fraction in CURVE_FRACTIONS)
    )
    cell_cols = {
        "fold": when(is_labelled, hashed_fold(col("id"))),
        "curve_step": when(is_labelled, first_step),
    }
    draw = when(is_labelled, uniform_draw(col("id"), "curve"))
    return rows.withColumn("_draw", draw).withColumns(cell_cols).drop("_draw")


@dataclass(frozen=True)
class FoldMoments:
    """Moments grouped by ``CELL_KEY``, which can be merged into those of any training or validation set."""

    cells: dict[tuple, Moments]

    def train(
        self, fold: int | None, curve_step: int = FULL_CURVE_STEP
    ) -> Moments | None:
        """Return the moments of the rows outside ``fold`` up to ``curve_step``, or None if there are no such rows."""
        return merge_moments(
            cell
            for (fold_id, step), cell in self.cells.items()
            if fold_id != fold and step <= curve_step
        )

    def valid(self, fold: int | None) -> Moments | None:
        """Return the moments of the rows in ``fold``, or None if it is empty."""
        return merge_moments(
            cell for (fold_id, _), cell in self.cells.items() if fold_id == fold
        )


@dataclass(frozen=True)
class Dataset:
    """Materialized ``rows`` of ``(split, id, label, features, fold, curve_step)`` and their feature names."""

    rows: DataFrame
    feature_names: Sequence[str]

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def labelled(self) -> DataFrame:
        return self.rows.where(col("fold").isNotNull())

    @locked_cached_property
    def labels(self) -> FoldMoments:
        cells = column_moments(self.labelled, ["label"], CELL_KEY)
        if not cells:
            raise ValueError(
                "no training film has a revenue, so there is nothing to learn from"
            )
        return FoldMoments(cells)

    @cached_property
    def folds(self) -> list[int]:
        """The folds with a non-empty training set: all ten, unless one contains every labelled film."""
        return [fold for fold in FOLDS if self.labels.train(fold)]

    @cached_property
    def n_labelled(self) -> int:
        return self.labels.train(None).count

    @cached_property
    def label_range(self) -> float:
        label_moments = self.labels.train(None)
        return (label_moments.high - label_moments.low).item()

    @locked_cached_property
    def bins(self) -> Bins:
        """Candidate split thresholds shared by all boosters. With no features, each vector holds a single constant."""
        return Bins.of(self.labelled, self.n_labelled, max(len(self.feature_names), 1))

    @locked_cached_property
    def coded_films(self) -> DataFrame:
        """The labelled films, binned during the scan and materialized for reuse by all searches and fits."""
        edges = self.bins.edges
        is_flag = self.bins.is_flag
        df = self.labelled.select("id", "fold", "label", "features")
        return materialize(
            df.mapInArrow(
                lambda batches: (
                    bin_features(batch, edges, is_flag) for batch in batches
                ),
                BINNED_FILMS_SCHEMA,
            )
        )

    def n_tasks(self, rows_per_task: int) -> int:
        """Return the fewest tasks needed for the labelled rows, as iterative fits incur task overhead on every pass."""
        return math.ceil(self.n_labelled / rows_per_task)
