"""Side columns: extra numeric columns in the rating tables, which become features regardless of name."""

from collections.abc import Iterable

from reelcast.features.definitions import FIXED_FEATURES
from reelcast.operators.frames import ROW_STATISTICS
from reelcast.sources.schemas import FILM_KEY, SIDE_PREFIX

# Feature matrix columns that hold metadata rather than features.
METADATA_COLUMNS = ("indicator_slots", "indicators", "rating_source")

_MODEL_COLUMNS = ("label", "features", "_total", "_set", "_flags", "_scaled")


def get_side_feature_names(columns: Iterable[str]) -> dict[str, str]:
    """Map each side column to its feature name: the unprefixed name, with ``_side`` appended on collision."""
    used_names = {
        *FILM_KEY,
        *FIXED_FEATURES,
        *METADATA_COLUMNS,
        *ROW_STATISTICS,
        *_MODEL_COLUMNS,
    }
    feature_names = {}
    for column in (column for column in columns if column.startswith(SIDE_PREFIX)):
        name = column.removeprefix(SIDE_PREFIX)
        while name.lower() in used_names:
            name += "_side"
        used_names.add(name.lower())
        feature_names[column] = name
    return feature_names


def leading_features(side_features: Iterable[str]) -> tuple[str, ...]:
    """Return the features that precede the indicators, with ``side_features`` inserted after ``total_votes``."""
    insert_index = FIXED_FEATURES.index("total_votes") + 1
    return (
        *FIXED_FEATURES[:insert_index],
        *side_features,
        *FIXED_FEATURES[insert_index:],
    )
