"""Feature standardisation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelcast.models.batches import to_list_array
from reelcast.models.moments import Moments
from reelcast.models.sparse_rows import Entries

# Scaled vectors are dense, so wider vectors mean fewer rows per batch.
_VALUES_PER_BATCH = 500_000


@dataclass(frozen=True, eq=False)
class Scaler:
    """Subtracts the mean and divides by the standard deviation; zero-variance features become 0.

    Built from moments, so that the scalers for all folds can share one aggregation.
    """

    mean: np.ndarray
    std: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "Scaler":
        return cls(moments.mean, moments.sample_std)

    @classmethod
    def unfitted(cls, width: int) -> "Scaler":
        """Return a scaler for an empty training set, which treats every feature as constant."""
        return cls(np.zeros(width), np.zeros(width))

    @classmethod
    def identity(cls, width: int) -> "Scaler":
        return cls(np.zeros(width), np.ones(width))

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a vector column with dense arrays of scaled values. Each slot's scaled zero is computed only once."""
        width = len(self.mean)
        column_index = df.columns.index(column)
        mean = self.mean
        std = self.std
        scaled_zeros = self(np.zeros(width))
        n_rows = max(_VALUES_PER_BATCH // width, 1)

        def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(start, n_rows)
                for batch in batches
                for start in range(0, len(batch), n_rows)
            ):
                entries = Entries.of(chunk[column])
                scaled = np.tile(scaled_zeros, (len(chunk), 1))
                _, rows, slots, values = entries.where(std[entries.slots] > 0)
                scaled[rows, slots] = (values - mean[slots]) / std[slots]
                yield chunk.set_column(column_index, column, to_list_array(scaled))

        return df.mapInArrow(
            scale, df.withColumn(column, lit(None).cast("array<double>")).schema
        )

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return np.divide(
            rows - self.mean, self.std, out=np.zeros(rows.shape), where=self.std > 0
        )
