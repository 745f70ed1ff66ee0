"""A stored table with one row per key that supports upserts without a full rewrite."""

import json
from collections.abc import Collection, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelcast.operators.frames import estimated_bytes
from reelcast.operators.groups import latest_per_key
from reelcast.sources.files import FileSystem
from reelcast.sources.store import Store, format_batch_label

_BYTES_PER_BUCKET = 128 * 2**20
_LAYOUT = "_layout.json"


class KeyedTable:
    """A merge-on-read Parquet table, bucketed by a hash of the key.

    Each bucket holds a base snapshot and subsequent change sets; the latest row per key takes precedence.
    An upsert writes only the changed rows, and a key lookup scans only the matching buckets. A bucket is
    compacted into a new base when an upsert brings it to ``max_change_sets`` change sets. Each version has
    a layout file that lists every bucket's directories.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], max_change_sets: int = 16
    ):
        self._store = store
        self._files = FileSystem(store.spark)
        self._name, self._root = name, store.path(name)
        self._keys = list(keys)
        self._max_change_sets = max_change_sets

    @property
    def first_version(self) -> int:
        return min(self._store.versions(self._name)).number

    @property
    def last_version(self) -> int:
        return self._store.current(self._name).number

    @property
    def last_batch(self) -> int | None:
        return self._store.last_batch(self._name)

    def create_if_absent(self, df: DataFrame, n_buckets: int | None = None) -> None:
        """Create the table from ``df`` if it does not exist.

        Defaults to one bucket per core, or more if the planner's size estimate for ``df`` requires it.
        """
        if not self._store.has(self._name):
            spark = self._store.spark
            shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            buckets_by_size = min(
                estimated_bytes(df) // _BYTES_PER_BUCKET, shuffle_partitions
            )
            layout = {
                "n_buckets": n_buckets
                or max(buckets_by_size, spark.sparkContext.defaultParallelism)
            }
            with self._store.new_version(self._name) as path:
                folders = {
                    bucket: [folder]
                    for bucket, folder in self._write(
                        df, layout, f"{path}/base"
                    ).items()
                }
                self._save(
                    layout | {"schema": df.schema.jsonValue(), "folders": folders}, path
                )

    def upsert(self, changes: DataFrame, batch: int | None = None) -> None:
        """Replace or insert whole rows, skipping a ``batch`` that is already committed.

        ``changes`` must contain at most one row per key.
        """
        if self._store.has_taken(self._name, batch):
            return
        layout = self._layout()
        versioned_changes = changes.withColumn("_version", lit(self.last_version))
        folders = layout["folders"]
        with self._store.new_version(self._name, format_batch_label(batch)) as path:
            for bucket, folder in self._write(
                versioned_changes, layout, f"{path}/changes"
            ).items():
                folders.setdefault(bucket, []).append(folder)
            if buckets_to_compact := [
                paths
                for paths in folders.values()
                if len(paths) > self._max_change_sets
            ]:
                base_folders = self._write(
                    self._merge(layout, buckets_to_compact), layout, f"{path}/base"
                )
                folders |= {bucket: [folder] for bucket, folder in base_folders.items()}
            self._save(layout, path)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``."""
        layout = self._layout(as_of)
        return self._merge(layout, layout["folders"].values())

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all current rows from the buckets that ``keys`` hash to."""
        layout = self._layout()
        buckets = keys.select(self._bucket(layout)).distinct().collect()
        return self._merge(
            layout,
            [layout["folders"].get(f"bucket={bucket}", []) for (bucket,) in buckets],
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of rows upserted since ``version``. Inserts have no before image."""
        newer_versions = takewhile(
            lambda v: v.number > version, self._store.versions(self._name)
        )
        changes = self._scan(
            self._layout(),
            [f"{v.path.removeprefix(self._root)}/changes" for v in newer_versions],
        )
        return self.read(as_of=version).join(
            changes, self._keys, "left_semi"
        ), self._newest(changes)

    def _bucket(self, layout: dict) -> Column:
        return pmod(xxhash64(*self._keys), lit(layout["n_buckets"]))

    def _layout(self, as_of: int | None = None) -> dict:
        eligible_versions = (
            v for v in self._store.versions(self._name) if v.number <= as_of
        )
        version = (
            self._store.current(self._name)
            if as_of is None
            else next(eligible_versions)
        )
        return json.loads(self._files.read(f"{version.path}/{_LAYOUT}"))

    def _save(self, layout: dict, path: str) -> None:
        self._files.write(f"{path}/{_LAYOUT}", json.dumps(layout).encode())

    def _write(self, df: DataFrame, layout: dict, path: str) -> dict[str, str]:
        df.withColumn("bucket", self._bucket(layout)).repartition(
            "bucket"
        ).write.partitionBy("bucket").parquet(path)
        bucket_names = (
            name for name in self._files.names_in(path) if name.startswith("bucket=")
        )
        return {
            name: f"{path.removeprefix(self._root)}/{name}" for name in bucket_names
        }

    def _scan(self, layout: dict, folders: Sequence[str]) -> DataFrame:
        reader = self._store.spark.read.schema(
            StructType.fromJson(layout["schema"]).add("_version", "integer")
        )
        return reader.parquet(
            *(self._root + folder for folder in folders), recursiveFileLookup=True
        )

    def _merge(self, layout: dict, buckets: Collection[list[str]]) -> DataFrame:
        base = self._scan(
            layout, [folder for paths in buckets for folder in paths[:1]]
        ).drop("_version")
        if not (
            change_folders := [folder for paths in buckets for folder in paths[1:]]
        ):
            return base
        changes = self._scan(layout, change_folders)
        return (
            base.join(changes, self._keys, "left_anti")
            .unionByName(self._newest(changes))
            .select(*base.columns)
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self._keys, ["_version"]).drop("_version")
