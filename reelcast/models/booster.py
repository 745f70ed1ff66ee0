"""Booster hyperparameters, the trained model, and early stopping."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelcast.models.batch_scoring import with_predictions
from reelcast.models.trees import NODE_FIELDS, Forest, Node, Tree
from reelcast.operators.frames import estimated_bytes

MAX_STRIDE = 20

# Below this size, evaluating the trees as a column expression is cheaper than starting Python workers.
_MIN_BYTES_FOR_BATCHES = 8 * 2**20

_NODES = f"tree int, node int, {NODE_FIELDS}"


@dataclass(frozen=True)
class BoosterSettings:
    """Boosting hyperparameters. Rows are resampled for every tree; columns too, but at most five times per stride.

    Attributes:
        l1_penalty: Shrinks each leaf's residual sum towards 0.
        l2_penalty: Added to each leaf's row count.
        patience: Rounds without improvement before stopping. If None, all ``round_limit`` trees are grown and kept.
        lookahead: Total learning rate of a *stride*, a group of rounds whose splits are found together from the
            residuals at its start. Leaf values always use the residuals of their own round. Small learning rates
            barely change the residuals, so long fits can skip most of their Spark jobs.
            If 0, each stride is a single round.
    """

    max_depth: int
    min_leaf: int
    learning_rate: float
    row_sampling: float
    column_sampling: float
    max_leaves: int | None = None
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0
    round_limit: int = 5000
    patience: int | None = 500
    lookahead: float = 0.0
    seed: int = 2019

    @property
    def stride(self) -> int:
        return min(
            max(math.floor(self.lookahead / self.learning_rate + 1e-9), 1), MAX_STRIDE
        )


class EarlyStoppingResult(NamedTuple):
    """The last round trained and the best round, up to which trees are kept. Both are 1-based."""

    last_round: int
    best_round: int


def find_early_stop(errors: Sequence[float], patience: int) -> EarlyStoppingResult:
    """Stop after ``patience`` rounds without improvement, or at the last round. Ties don't count as improvement."""
    best_round = 1
    for current_round, error in enumerate(errors, start=1):
        if error < errors[best_round - 1]:
            best_round = current_round
        elif current_round - best_round >= patience:
            return EarlyStoppingResult(current_round, best_round)
    return EarlyStoppingResult(len(errors), best_round)


@dataclass(frozen=True)
class Booster:
    """A model that predicts ``mean`` plus the sum of its ``trees``. The RMSE curves also cover discarded rounds."""

    mean: float
    trees: list[Tree] = field(default_factory=list)
    train_rmse: list[float] = field(default_factory=list)
    valid_rmse: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        return len(self.trees)

    @property
    def last_error(self) -> float:
        """The validation MSE after the last round."""
        return self.valid_rmse[-1] ** 2

    def stop(self, settings: BoosterSettings) -> EarlyStoppingResult:
        """Evaluate early stopping on the rounds so far. Without patience or validation rows, the last round is best."""
        if settings.patience is None or not self.valid_rmse:
            return EarlyStoppingResult(len(self.train_rmse), len(self.train_rmse))
        return find_early_stop(self.valid_rmse, settings.patience)

    def has_ended(self, settings: BoosterSettings) -> bool:
        last_round, best_round = self.stop(settings)
        return (
            last_round >= settings.round_limit
            or last_round - best_round == settings.patience
        )

    def through(self, last_round: int) -> "Booster":
        """Return a copy with the trees and RMSE curves truncated after ``last_round``."""
        return Booster(
            self.mean,
            self.trees[:last_round],
            self.train_rmse[:last_round],
            self.valid_rmse[:last_round],
        )

    def at_its_best(self, settings: BoosterSettings) -> "Booster":
        return replace(self, trees=self.trees[: self.stop(settings).best_round])

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. This is stateless and needs no shuffle.

        Large tables are scored in batches. Small tables and streams use a column expression with identical results.
        """
        if not df.isStreaming and estimated_bytes(df) >= _MIN_BYTES_FOR_BATCHES:
            return with_predictions(df, {output_col: self})
        forest = Forest(self.with_mean_as_tree())
        return forest.with_leaves(df, output_col).withColumn(
            output_col, forest.total(col(output_col))
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``tree`` and ``node``, with the fields of :class:`Node`. Tree 0 holds the mean."""
        trees = self.with_mean_as_tree()
        sizes = [len(tree.left) for tree in trees]
        indices = {
            "tree": np.repeat(range(len(trees)), sizes),
            "node": np.concatenate(list(map(np.arange, sizes))),
        }
        fields = {
            name: np.concatenate([getattr(tree, name) for tree in trees])
            for name in Node._fields
        }
        return spark.createDataFrame(pa.table(indices | fields), _NODES)

    def save(self, path: str) -> None:
        self.node_table(SparkSession.active()).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "Booster":
        nodes_by_tree = defaultdict(list)
        for tree_id, _, *node in sorted(
            SparkSession.active().read.schema(_NODES).parquet(path).collect()
        ):
            nodes_by_tree[tree_id].append(node)
        mean_tree, *trees = map(Tree.of, nodes_by_tree.values())
        return cls(mean_tree.value.item(), trees)

    def with_mean_as_tree(self) -> list[Tree]:
        """Return the trees, preceded by a single-leaf tree that holds the mean."""
        return [Tree.of([Node(value=self.mean)]), *self.trees]
