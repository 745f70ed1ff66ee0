"""Declared schemas for all input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reelcast.operators.frames import quoted

SPLITS = ("train", "test")
FILM_KEY = ["split", "id"]

# A family is one list column. Categories become indicator features; credits and keywords are sparse.
CATEGORY_FAMILIES = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
SPARSE_FAMILIES = ("keywords", "cast_list", "crew")
NAME_FAMILIES = CATEGORY_FAMILIES + SPARSE_FAMILIES
LIST_FAMILIES = ("belongs_to_collection", *NAME_FAMILIES)

_TEXT_COLUMNS = (
    "release_date",
    "original_language",
    "status",
    "original_title",
    "title",
    "overview",
    "tagline",
    "homepage",
    "poster_path",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FILMS = _schema(
    id=LongType(),
    imdb_id=StringType(),
    budget=LongType(),
    popularity=DoubleType(),
    runtime=DoubleType(),
    **dict.fromkeys(_TEXT_COLUMNS + LIST_FAMILIES, StringType()),
)
LABELLED_FILMS = StructType([*FILMS.fields, StructField("revenue", LongType())])
RATINGS = _schema(imdb_id=StringType(), rating=DoubleType(), total_votes=DoubleType())
CORRECTIONS = _schema(
    seq=LongType(),
    split=StringType(),
    id=LongType(),
    field_name=StringType(),
    new_value=LongType(),
)
FILM_FILES = _schema(
    file_id=LongType(), sent_at=TimestampNTZType(), csv_text=StringType()
)

TABLES = {
    "films_train": LABELLED_FILMS,
    "films_test": FILMS,
    "ratings_train": RATINGS,
    "ratings_test": RATINGS,
    "corrections": CORRECTIONS,
    "film_files": FILM_FILES,
}

# Maps common CSV header variants to the declared column names.
HEADER_ALIASES = {
    "Keywords": "keywords",
    "cast": "cast_list",
    "totalVotes": "total_votes",
}

# Extra numeric columns in the ratings tables get this prefix to avoid name collisions.
SIDE_PREFIX = "side:"


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, side_columns: bool = False
) -> DataFrame:
    """Select the columns of ``schema`` in order, or raise a single ``SchemaError`` listing every mismatch.

    If ``side_columns`` is set, append all other numeric columns, cast to double and prefixed with ``SIDE_PREFIX``.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    extra_columns = [
        df[quoted(field.name)].cast("double").alias(SIDE_PREFIX + field.name)
        for field in df.schema
        if side_columns
        and field.name not in schema.names
        and isinstance(field.dataType, NumericType)
    ]
    return (
        df if df.columns == schema.names else df.select(*schema.names, *extra_columns)
    )
