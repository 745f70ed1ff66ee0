"""Readers for the raw input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelcast.functions.csv_text import MISSING_TOKENS
from reelcast.operators.frames import (
    null_non_finite,
    repartition_if_needed,
    union_with_source,
)
from reelcast.sources.csv_files import read_csv
from reelcast.sources.deliveries import read_landing_folder
from reelcast.sources.files import FileSystem
from reelcast.sources.schemas import RATINGS, SPLITS, TABLES, conform_to_schema

# A directory containing all tables, or a mapping from table name to path.
Source = str | Mapping[str, str]


def as_test_films(films: DataFrame) -> DataFrame:
    """Conform external films to the schema of :meth:`Inputs.films`, assigning them to the test split."""
    return films.withColumns(
        {"split": lit("test"), "revenue": lit(None).cast("bigint")}
    )


def read_stream(spark: SparkSession, table_name: str, landing_dir: str) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using the table's declared schema."""
    return null_non_finite(
        spark.readStream.schema(TABLES[table_name])
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


class Inputs:
    """Input table reader. In a source directory, each table is a ``<name>.parquet`` or ``<name>.csv`` file or directory.

    Deliveries may also be stored as raw files in a landing directory named ``film_files``.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table, validating it against its declared schema and replacing NaN and infinities with null."""
        df = self._with_side_columns(name)
        return (
            df if df.columns == TABLES[name].names else df.select(*TABLES[name].names)
        )

    def films(self) -> DataFrame:
        """Return the training and test films with a ``split`` column; test films have a null revenue."""
        return self._both_splits("films")

    def films_for_parsing(self) -> DataFrame:
        """Return :meth:`films`, repartitioned if needed so that text parsing uses every core."""
        return repartition_if_needed(self.films(), "id")

    def ratings(self, with_side_columns: bool = False) -> DataFrame:
        """Return the training and test ratings with a ``split`` column.

        Side columns are the extra numeric columns of either table, cast to double and prefixed with ``SIDE_PREFIX``.
        """
        read_table = self._with_side_columns if with_side_columns else self.table
        return union_with_source(
            {split: read_table(f"ratings_{split}") for split in SPLITS}, "split"
        )

    def corrections(self) -> DataFrame:
        return self.table("corrections")

    def film_files(self) -> DataFrame:
        return self.table("film_files")

    def _both_splits(self, table_prefix: str) -> DataFrame:
        return union_with_source(
            {split: self.table(f"{table_prefix}_{split}") for split in SPLITS}, "split"
        )

    def _locate(self, name: str) -> str:
        if isinstance(self._source, Mapping):
            if name not in self._source:
                raise FileNotFoundError(f"no location was given for {name}")
            candidates = [self._source[name].rstrip("/")]
        else:
            candidates = [
                f"{self._source}/{name}{suffix}" for suffix in (".parquet", ".csv", "")
            ]
        path = next(filter(FileSystem(self.spark).exists, candidates), None)
        if path is None:
            raise FileNotFoundError(f"found nothing at {' or '.join(candidates)}")
        return path

    def _with_side_columns(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = null_non_finite(self._read(name, self._locate(name)))
        return self._tables[name]

    def _read(self, name: str, path: str) -> DataFrame:
        if name == "film_files" and not path.endswith((".parquet", ".csv")):
            return read_landing_folder(self.spark, path)
        is_ratings_table = TABLES[name] is RATINGS
        if path.endswith(".csv"):
            return read_csv(
                self.spark,
                path,
                TABLES[name],
                MISSING_TOKENS,
                side_columns=is_ratings_table,
            )
        return conform_to_schema(
            self.spark.read.parquet(path),
            TABLES[name],
            path,
            side_columns=is_ratings_table,
        )
