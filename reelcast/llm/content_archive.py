"""A content-addressed web archive that stores each payload once, keyed by its SHA-256 digest.

It has two tables. ``payloads`` maps a digest to its bytes, and ``headers`` stores the exact headers of every
record along with its payload digest. Joining them reconstructs the original records.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from reelcast.llm.steps import as_step, stored
from reelcast.llm.warc_records import (
    PAGE_ID,
    RECORD_COLUMNS,
    field,
    build_revisit_header,
)
from reelcast.sources.store import Store

_CRAWLS = "crawls"
_TABLES = {
    "headers": "header binary, http_header binary, digest binary, size int, sha1 string",
    "payloads": "digest binary, size int, sha1 string, payload binary",
}

# Payloads from different crawls are treated as duplicates only if all of these columns match.
_PAYLOAD_KEY = ["digest", "size", "sha1"]


class ContentArchive:
    """An archive stored in ``folder``, by default the session's shared folder. Concurrent writers are not supported.

    Records follow the schema described in :mod:`reelcast.llm.warc_records`.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._store = Store(spark, folder)

    def add(self, records: DataFrame, crawl: str) -> bool:
        """Append all record headers and any new payloads. Return False if the crawl was already added.

        A crawl is committed only after both tables are written and verified, so a crash leaves the archive unchanged.
        Payloads are deduplicated by content, map-side before the shuffle, so even one shared by a third of the
        pages causes no skew. If different payloads then share a digest, the crawl is rejected.

        Null record parts are treated as empty, and payloads may have any length. Duplicate records are all kept.
        Other columns are ignored, and an empty DataFrame adds an empty crawl.
        """
        label = hashlib.sha256(crawl.encode()).hexdigest()[:32]
        if any(version.label == label for version in self._store.versions(_CRAWLS)):
            return False
        records = records.selectExpr(
            *(f"coalesce(binary({name}), X'') AS {name}" for name in RECORD_COLUMNS)
        )
        with as_step(self._spark), self._store.new_version(_CRAWLS, label) as path:
            _with_payload_key(records).drop("payload").write.parquet(
                f"{path}/headers", compression="zstd"
            )
            distinct = _with_payload_key(records.select("payload").distinct())
            new_payloads = (
                distinct.join(self.payloads(), _PAYLOAD_KEY, "anti")
                if self._crawls()
                else distinct
            )
            new_payloads.write.parquet(f"{path}/payloads", compression="zstd")
            digest_counts = (
                self._read("payloads", [*self._crawls(), path])
                .groupBy("digest")
                .count()
            )
            if not digest_counts.where("count > 1").isEmpty():
                raise ValueError(
                    f"crawl {crawl} has a payload whose digest belongs to other bytes"
                )
        return True

    def headers(self) -> DataFrame:
        """Return one row per record, with both headers and the payload's ``digest``, ``size`` and ``sha1``."""
        return self._read("headers", self._crawls())

    def payloads(self) -> DataFrame:
        """Return one row per distinct ``payload``, with its ``digest``, ``size`` and ``sha1``."""
        return self._read("payloads", self._crawls())

    def records(self) -> DataFrame:
        """Reconstruct every record byte for byte. A missing payload or a digest mismatch fails the job."""
        return self._with_payloads(self.headers())

    def deduplicated_records(self, min_bytes: int = 0) -> DataFrame:
        """Return all records, replacing each response that duplicates an earlier one's payload with a ``revisit``.

        Responses are ordered by ``Page-ID`` with nulls last, and ties are broken by date and then by header.
        Exact duplicates of the earliest record remain responses. Payloads smaller than ``min_bytes`` are never
        deduplicated, and records of other types are unchanged.
        """
        headers, header = self.headers(), col("header")
        page_id = field(header, PAGE_ID).try_cast("bigint")
        sort_key = struct(page_id.isNull(), page_id, field(header, "WARC-Date"), header)
        eligible = field(header, "WARC-Type").eqNullSafe("response") & (
            col("size") >= min_bytes
        )
        groups = (
            headers.where(eligible)
            .groupBy("digest")
            .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        )
        originals = stored(
            groups.where("n > 1").selectExpr("digest", "first.header AS original")
        )
        duplicate_of = when(eligible & (header != col("original")), col("original"))
        flagged = stored(
            headers.join(originals, "digest", "left").withColumn(
                "original", duplicate_of
            )
        )
        revisit_header = build_revisit_header(
            header, col("http_header"), col("original"), col("sha1")
        )
        revisits = flagged.where("original IS NOT NULL").select(
            revisit_header, "http_header", lit(b"")
        )
        return self._with_payloads(flagged.where("original IS NULL")).union(revisits)

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        verified = (
            self.payloads()
            .where(_digest(col("payload")) == col("digest"))
            .select("digest", "payload")
        )
        error = raise_error(
            concat(
                lit("the archive has no intact payload for the digest "),
                F.hex("digest"),
            )
        )
        # Force a sort-merge join: payloads compress so well that file size cannot tell whether a broadcast is safe.
        joined = headers.join(verified.hint("merge"), "digest", "left")
        return joined.select(
            "header", "http_header", coalesce("payload", error).alias("payload")
        )

    def _crawls(self) -> list[str]:
        return [version.path for version in self._store.versions(_CRAWLS)]

    def _read(self, table: str, crawl_paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(_TABLES[table]).parquet(
            *(f"{path}/{table}" for path in crawl_paths)
        )


def _digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _with_payload_key(df: DataFrame) -> DataFrame:
    payload = col("payload")
    return df.withColumns(
        {"digest": _digest(payload), "size": length(payload), "sha1": sha1(payload)}
    )
