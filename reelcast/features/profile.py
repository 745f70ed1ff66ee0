"""Film profiles: the per-film feature inputs, derived from the raw row, its corrections and its rating."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelcast.features import definitions
from reelcast.operators import corrections, ratings
from reelcast.operators.frames import alias_columns
from reelcast.sources.schemas import CATEGORY_FAMILIES, FILM_KEY

_PASSTHROUGH_COLUMNS = (
    "imdb_id",
    "budget",
    "revenue",
    "popularity",
    "runtime",
    "original_language",
    "release_date",
)


def build_film_profiles(
    films: DataFrame,
    resolved_ratings: DataFrame,
    latest_corrections: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build profiles from raw films of any split, passing the ``carry`` columns through.

    Most of a film row is text that is only needed for counts, so the counts are computed first and the
    joins shuffle narrow rows.
    """
    projected_df = definitions.parse_list_columns(films).select(
        *FILM_KEY,
        *carry,
        *_PASSTHROUGH_COLUMNS,
        *CATEGORY_FAMILIES,
        definitions.collection_name().alias("collection_name"),
        *alias_columns(
            definitions.flag_columns()
            | definitions.text_count_columns()
            | definitions.list_count_columns()
        ),
    )
    dated_df = definitions.with_release_date(projected_df).drop("release_date")
    corrected_df = (
        dated_df
        if latest_corrections is None
        else corrections.overwrite_corrected_fields(dated_df, latest_corrections)
    )
    rated_df = ratings.join_resolved_ratings(corrected_df, resolved_ratings)
    return rated_df.withColumns(
        {"label": definitions.label()} | definitions.budget_columns()
    ).drop(
        "imdb_id",
        "budget",
        "revenue",
        "budget_seq",
        "revenue_seq",
        "n_corrections",
        "rating_status",
    )
