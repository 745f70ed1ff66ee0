"""Cross-validation fold assignment."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from reelcast.functions.hashing import FOLD_SEED, N_FOLDS, hashed_fold
from reelcast.operators.ordering import with_row_index


class FoldSplit(NamedTuple):
    train: DataFrame
    valid: DataFrame


def with_hashed_fold(
    df: DataFrame, key: str = "id", n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign roughly equal-sized folds by key hash, without a shuffle. Assignments are stable as the table changes."""
    return df.withColumn("fold", hashed_fold(col(key), n_folds, seed))


def with_balanced_fold(
    df: DataFrame, key: str = "id", n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign folds round-robin in key hash order, so fold sizes differ by at most one."""
    indexed = with_row_index(
        df.withColumn("_draw", xxhash64(lit(seed), key)), ["_draw", key], "_turn"
    )
    return indexed.withColumn("fold", (col("_turn") % n_folds).cast("int")).drop(
        "_draw", "_turn"
    )


def fold_sizes(df: DataFrame, n_folds: int = N_FOLDS) -> list[int]:
    """Return the number of rows in each fold."""
    counts = dict(df.groupBy("fold").count().collect())
    return [counts.get(fold, 0) for fold in range(n_folds)]


def split_by_fold(df: DataFrame, fold: int | None) -> FoldSplit:
    """Split into training and validation sets, holding out ``fold``. If it is None, all rows are used for training."""
    is_held_out = lit(False) if fold is None else col("fold") == fold
    return FoldSplit(df.where(~is_held_out), df.where(is_held_out))
