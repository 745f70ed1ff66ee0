"""The numeric feature matrix used by feature selection and all models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelcast.features.definitions import FIXED_FEATURES
from reelcast.operators.encoding import with_vector
from reelcast.operators.frames import ROW_STATISTICS, small_frame
from reelcast.sources.schemas import FILM_KEY


@dataclass(frozen=True)
class FeatureMatrix:
    """Features in slot order: leading features, one 0/1 indicator per row of ``layout``, then row statistics.

    ``rows`` has a column for each leading feature and row statistic. Indicators are numerous and sparse, so
    each row stores only the active ones: by index in ``indicator_slots`` and by name in ``indicators``.
    """

    rows: DataFrame
    layout: DataFrame
    n_indicators: int
    leading_features: tuple[str, ...] = FIXED_FEATURES

    @property
    def dense_features(self) -> tuple[str, ...]:
        return self.leading_features + ROW_STATISTICS

    @property
    def width(self) -> int:
        return len(self.dense_features) + self.n_indicators

    @property
    def dense_slots(self) -> list[int]:
        """The slot index of each feature in ``dense_features``."""
        return [
            *range(self.indicator_range.start),
            *range(self.indicator_range.stop, self.width),
        ]

    @property
    def indicator_range(self) -> range:
        """The slot indices of the indicators."""
        return range(
            len(self.leading_features), len(self.leading_features) + self.n_indicators
        )

    def table(self) -> DataFrame:
        """Return a human-readable view: key, label and features, with indicators listed by name."""
        return self.rows.drop("indicator_slots", "rating_source")

    def name_table(self) -> DataFrame:
        """Return one ``(slot, feature)`` row per feature."""
        named_slots = zip(self.dense_slots, self.dense_features)
        dense_df = small_frame(
            self.rows.sparkSession, named_slots, "slot int, feature string"
        )
        return dense_df.union(
            self.layout.select(col("slot") + len(self.leading_features), "indicator")
        )

    @cached_property
    def names(self) -> list[str]:
        """The feature names in slot order."""
        indicators = sorted(self.layout.select("slot", "indicator").collect())
        return [
            *self.leading_features,
            *(row.indicator for row in indicators),
            *ROW_STATISTICS,
        ]

    def vectors(self, slots: Sequence[int] | None = None) -> DataFrame:
        """Return ``(split, id, label, features)`` rows, assembling ``slots`` (default: all) into an MLlib vector."""
        selected_slots = set(range(self.width) if slots is None else slots)
        columns = {
            slot: name
            for slot, name in zip(self.dense_slots, self.dense_features)
            if slot in selected_slots
        }
        vocabulary = [
            str(position)
            for position, slot in enumerate(self.indicator_range)
            if slot in selected_slots
        ]
        df = self.rows
        if vocabulary:
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, inputCol="_set", outputCol="_flags"
            )
            df = vectorizer.transform(
                df.withColumn("_set", col("indicator_slots").cast("array<string>"))
            )
            columns[self.indicator_range.start] = "_flags"
        if not columns:
            # MLlib rejects empty vectors. For every model, a constant feature is equivalent to no features.
            df, columns = df.withColumn("_zero", lit(0.0)), {0: "_zero"}
        return with_vector(df, [columns[slot] for slot in sorted(columns)]).select(
            *FILM_KEY, "label", "features"
        )
