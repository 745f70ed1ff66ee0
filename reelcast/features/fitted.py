"""Fit the feature state and apply it to existing or new films."""

from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from reelcast.concurrency import map_concurrently, run_concurrently
from reelcast.features import statistics
from reelcast.features.definitions import ratio_columns
from reelcast.features.matrix import FeatureMatrix
from reelcast.features.profile import build_film_profiles
from reelcast.features.side_columns import (
    METADATA_COLUMNS,
    leading_features,
    get_side_feature_names,
)
from reelcast.functions.numeric import weighted_rating
from reelcast.operators import corrections, encoding, ratings, vocabulary
from reelcast.operators.frames import (
    ROW_STATISTICS,
    quoted,
    with_row_statistics,
    zero_non_finite,
)
from reelcast.options import FULL, Options
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import CATEGORY_FAMILIES, FILM_KEY
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize

FITTED_STATE_NAME = "fitted_features"


@dataclass(frozen=True)
class FittedFeatures:
    """Fitted group statistics, label encodings and vocabularies, each persisted as a table.

    They are fitted on training and test films together. Labels are never used, but validation scores
    do reflect statistics of the held-out films.
    """

    peer_means: DataFrame
    year_statistics: DataFrame
    votes_by_year: DataFrame
    votes_by_rating: DataFrame
    collection_codes: DataFrame
    indicator_layout: DataFrame

    @classmethod
    def fit(
        cls, profiles: DataFrame, store: Store, options: Options = FULL
    ) -> "FittedFeatures":
        """Fit on materialized film profiles and save all tables in ``store`` as one version."""
        spark, tables = store.spark, {}

        def save(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{version_dir}/{name}")
            tables[name] = spark.read.schema(df.schema).parquet(f"{version_dir}/{name}")
            return tables[name]

        def fit_ratings() -> None:
            peers = profiles if options.impute_from_peers else profiles.limit(0)
            imputed = ratings.impute(
                profiles, save("peer_means", ratings.peer_means(peers))
            )
            run_concurrently(
                spark,
                lambda: save("votes_by_year", statistics.votes_by_year(imputed)),
                lambda: save("votes_by_rating", statistics.votes_by_rating(imputed)),
            )

        def fit_indicators() -> None:
            mentions = vocabulary.mentions(profiles, CATEGORY_FAMILIES)
            counts = vocabulary.count_by_split(mentions, options.min_train_mentions)
            save("indicator_layout", encoding.indicator_layout(counts))

        with store.new_version(FITTED_STATE_NAME) as version_dir:
            run_concurrently(
                spark,
                fit_indicators,
                fit_ratings,
                lambda: save("year_statistics", statistics.year_statistics(profiles)),
                lambda: save(
                    "collection_codes",
                    encoding.fit_label_codes(
                        profiles, "collection_name", "collection_code"
                    ),
                ),
            )
        return cls(**tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedFeatures":
        """Load a saved version from ``path``, such as ``store.current(FITTED_STATE_NAME).path``."""
        return cls(
            *map_concurrently(
                spark,
                lambda field: spark.read.parquet(f"{path}/{field.name}"),
                fields(cls),
            )
        )

    @cached_property
    def n_indicators(self) -> int:
        return self.indicator_layout.count()

    def transform(self, profiles: DataFrame) -> FeatureMatrix:
        """Compute the feature matrix. Each row depends only on its own profile and the fitted tables."""
        # Join the two lookup tables that grow with the data last, so hot-key detection does not recompute a shuffle.
        films = ratings.impute(profiles, self.peer_means)
        films = statistics.with_vote_statistics(
            films, self.votes_by_year, self.votes_by_rating
        )
        films = statistics.with_year_statistics(films, self.year_statistics)
        films = encoding.with_label_code(
            films, self.collection_codes, "collection_name", "collection_code"
        )
        films = encoding.with_indicators(
            films, CATEGORY_FAMILIES, self.indicator_layout, stored=profiles
        )

        derived_cols = ratio_columns() | {
            "weighted_rating": weighted_rating(col("rating"), col("total_votes")),
            "indicators": array_join("indicator_names", "|"),
        }
        side_names = get_side_feature_names(profiles.columns)
        leading_names = leading_features(side_names.values())
        source_cols = map(quoted, leading_features(side_names))
        df = (
            films.withColumns(derived_cols)
            .select(*FILM_KEY, "label", *source_cols, *METADATA_COLUMNS)
            .withColumnsRenamed(side_names)
        )
        df = zero_non_finite(df, leading_names)
        df = with_row_statistics(
            df, leading_names, self.n_indicators, size("indicator_slots")
        )
        return FeatureMatrix(
            zero_non_finite(df, ROW_STATISTICS),
            self.indicator_layout,
            self.n_indicators,
            leading_names,
        )


def build_features(
    inputs: Inputs, store: Store, options: Options = FULL
) -> FeatureMatrix:
    """Build and write the feature matrix from the raw tables, reading and parsing the film text only once.

    Also writes the fitted state, the feature names and the quarantined rating rows.
    """
    ratings_df = inputs.ratings(with_side_columns=True)
    matrix, _ = run_concurrently(
        inputs.spark,
        lambda: fit_and_store(
            materialize(
                build_profiles_from_inputs(inputs.films_for_parsing(), inputs, options)
            ),
            store,
            options,
        ),
        lambda: store.write(
            "quarantined_ratings", ratings.conflicting_versions(ratings_df)
        ),
    )
    return matrix


def build_profiles_from_inputs(
    films: DataFrame, inputs: Inputs, options: Options
) -> DataFrame:
    """Build profiles for ``films`` using the ratings and corrections in ``inputs``."""
    resolved_ratings = ratings.resolve_ratings(inputs.ratings(with_side_columns=True))
    latest_corrections = (
        corrections.latest_corrections(inputs.corrections())
        if options.use_corrections
        else None
    )
    return build_film_profiles(films, resolved_ratings, latest_corrections)


def fit_and_store(profiles: DataFrame, store: Store, options: Options) -> FeatureMatrix:
    """Fit the features on materialized profiles, and write the fitted state, the matrix and the feature names."""
    matrix = FittedFeatures.fit(profiles, store, options).transform(profiles)
    matrix_df, _ = run_concurrently(
        store.spark,
        lambda: store.write("feature_matrix", matrix.rows, plain=True),
        lambda: store.write("feature_names", matrix.name_table()),
    )
    return replace(matrix, rows=matrix_df)
