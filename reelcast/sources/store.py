"""Versioned storage for named outputs under one root directory.

Each write creates a numbered version, ``<root>/<name>/<number>-<label>-<suffix>``, and commits it by writing
a completion marker last. Readers use the latest committed version, so a rerun replaces an output atomically
and partial writes are never visible. Nothing is ever deleted.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelcast.sources.csv_files import read_csv, write_csv
from reelcast.sources.files import FileSystem
from reelcast.sources.workspace import new_scratch_path

_COMPLETE = "_COMPLETE"
_BATCH_PREFIX = "batch"
_VERSION_NAME_PATTERN = re.compile(r"(\d+)-(\w+)-[0-9a-f]+")


class Version(NamedTuple):
    number: int
    label: str
    path: str


def format_batch_label(batch: int | None) -> str:
    return "part" if batch is None else f"{_BATCH_PREFIX}{batch}"


class Store:
    """Reads and writes a job's versioned outputs. Each output supports only one writer at a time.

    ``root`` defaults to a new path in the session's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        self._files = FileSystem(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> Iterator[Version]:
        """Return the committed versions of an output, newest first."""
        return (
            version
            for version in self._attempts(name)
            if self._files.exists(f"{version.path}/{_COMPLETE}")
        )

    def has(self, name: str) -> bool:
        return next(self.versions(name), None) is not None

    def current(self, name: str) -> Version:
        version = next(self.versions(name), None)
        if version is None:
            raise FileNotFoundError(f"no complete version of {self.path(name)}")
        return version

    def last_batch(self, name: str) -> int | None:
        """Return the ID of the last committed batch, or ``None`` if there is none."""
        labels = (version.label for version in self.versions(name))
        return next(
            (
                int(label.removeprefix(_BATCH_PREFIX))
                for label in labels
                if label.startswith(_BATCH_PREFIX)
            ),
            None,
        )

    def has_taken(self, name: str, batch: int | None) -> bool:
        return (
            batch is not None
            and (last_batch := self.last_batch(name)) is not None
            and batch <= last_batch
        )

    @contextmanager
    def new_version(self, name: str, label: str = "full") -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        number = (
            max((attempt.number for attempt in self._attempts(name)), default=0) + 1
        )
        path = f"{self.path(name)}/{number:06d}-{label}-{uuid.uuid4().hex[:8]}"
        yield path
        self._files.touch(f"{path}/{_COMPLETE}")

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        plain: bool = False,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files.

        ``plain`` disables dictionary encoding and size statistics, at the cost of somewhat larger files. When
        most values are doubles, dictionary lookups dominate the write time.
        """
        options = (
            {
                "parquet.enable.dictionary": False,
                "parquet.size.statistics.enabled": False,
            }
            if plain
            else {}
        )
        with self.new_version(name) as path:
            df.write.options(**options).partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with a header and return a DataFrame backed by them."""
        with self.new_version(name) as path:
            write_csv(df, path)
        return read_csv(self.spark, path, df.schema, header=df.columns)

    def append(self, name: str, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to a table. A ``batch`` ID makes retries idempotent: committed batches are skipped."""
        if not self.has_taken(name, batch):
            with self.new_version(name, format_batch_label(batch)) as path:
                df.write.parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(name).path)

    def read_appended(self, name: str, schema: str) -> DataFrame:
        """Read all rows written by :meth:`append` so far. The result may be empty."""
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in self.versions(name))
        )

    def _attempts(self, name: str) -> list[Version]:
        folder = self.path(name)
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._files.names_in(folder))
        )
        return sorted(
            (
                Version(int(match[1]), match[2], f"{folder}/{match[0]}")
                for match in matches
            ),
            reverse=True,
        )
