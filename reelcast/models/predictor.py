"""A trained booster bundled with the fitted feature state needed to score raw films."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelcast.concurrency import run_concurrently
from reelcast.features.fitted import FITTED_STATE_NAME, FittedFeatures
from reelcast.functions.numeric import inverse_log_scale
from reelcast.models.booster import Booster
from reelcast.models.families import Model
from reelcast.operators.frames import small_frame
from reelcast.sources.store import Store

_NAME = "predictor"


def with_predicted_revenue(
    vectors: DataFrame, model: Model, output_col: str = "revenue"
) -> DataFrame:
    """Add the model's prediction, converted from log scale back to revenue."""
    return model.predict(vectors, output_col).withColumn(
        output_col, inverse_log_scale(col(output_col))
    )


@dataclass(frozen=True)
class Predictor:
    features: FittedFeatures
    leading_features: Sequence[str]
    slots: list[int]
    booster: Booster

    @staticmethod
    def save(
        store: Store,
        leading_features: Sequence[str],
        slots: list[int],
        booster: Booster,
    ) -> None:
        """Save the booster pinned to the current fitted features in ``store``, since a refit would reindex them."""
        state_path = store.current(FITTED_STATE_NAME).path.removeprefix(store.root)
        schema = (
            "fitted_features string, leading_features array<string>, slots array<int>"
        )
        manifest = small_frame(
            store.spark, [(state_path, leading_features, slots)], schema
        )
        with store.new_version(_NAME) as path:
            run_concurrently(
                store.spark,
                lambda: booster.save(f"{path}/booster"),
                lambda: manifest.write.parquet(f"{path}/manifest"),
            )

    @classmethod
    def load(cls, store: Store) -> "Predictor":
        spark = store.spark
        path = store.current(_NAME).path
        state_path, leading_features, slots = spark.read.parquet(
            f"{path}/manifest"
        ).first()
        features, booster = run_concurrently(
            spark,
            lambda: FittedFeatures.load(spark, store.root + state_path),
            lambda: Booster.load(f"{path}/booster"),
        )
        return cls(features, tuple(leading_features), slots, booster)

    def score(self, profiles: DataFrame) -> DataFrame:
        """Return the feature vector and predicted ``revenue`` for each film profile."""
        matrix = self.features.transform(profiles)
        if matrix.leading_features != self.leading_features:
            raise ValueError(
                "the rating tables have other numeric columns than when the predictor was trained"
            )
        return with_predicted_revenue(matrix.vectors(self.slots), self.booster)
