"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from reelcast.llm.rows import to_keyed_rows
from reelcast.llm.steps import stored
from reelcast.llm.token_counting import Tokenizer
from reelcast.sources.store import Store

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURES = ["n_docs", "n_bytes", "n_tokens"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"
_ENTRIES_SCHEMA = f"doc bigint, content bigint, {_TOTALS_SCHEMA}"
_COMMITS = "commits"


class TokenLedger:
    """A ledger stored in ``folder``, or by default in the session's shared directory. Allows one writer at a time.

    A commit contains the batch's signed entries, one per document and tokenizer, and the resulting totals. It
    becomes visible only once both are written, so a crash leaves the ledger unchanged. Only the batch's texts are
    tokenized; the counts they replace come from earlier entries, which are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizers: Sequence[Tokenizer],
        folder: str | None = None,
    ):
        if not tokenizers:
            raise ValueError("a ledger needs a tokenizer")
        self._spark = spark
        self._store = Store(spark, folder)
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` for each non-empty ``(source, lang, tokenizer)`` group."""
        latest_commit = next(self._store.versions(_COMMITS), None)
        return self._read(
            _TOTALS_SCHEMA, [f"{latest_commit.path}/totals"] if latest_commit else []
        )

    def commit(
        self, docs: DataFrame, batch_id: str | int, deletes: DataFrame | None = None
    ) -> bool:
        """Upsert ``docs`` and delete each ``doc_id`` in ``deletes``. Return False if the batch was already committed.

        Commits are idempotent by batch id, however late the replay, so this can be passed directly to ``foreachBatch``.

        The rows for an id replace all its previous rows, so an update may move a document to another source or
        language. Counts from other tokenizer versions are kept if the document is unchanged, which allows
        backfilling a new version alongside an old one; otherwise they are retracted.

        Duplicate rows in a batch are each counted, and an id in both ``docs`` and ``deletes`` is upserted. Deleting
        an unknown id is a no-op. Null is a valid id, source and language; a null or empty text counts as a
        document with zero tokens. Other columns are ignored, and an empty batch leaves the totals unchanged.
        """
        label = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        previous_commits = list(self._store.versions(_COMMITS))
        if any(commit.label == label for commit in previous_commits):
            return False

        entries = self._count(docs)
        if previous_commits:
            entries = stored(entries)
            history = self._read(
                _ENTRIES_SCHEMA,
                [f"{commit.path}/entries" for commit in previous_commits],
            )
            entries = entries.unionByName(self._retractions(history, entries, deletes))
        previous_totals = self.totals()
        with self._store.new_version(_COMMITS, label) as path:
            entries.write.parquet(f"{path}/entries")
            deltas = self._read(_ENTRIES_SCHEMA, [f"{path}/entries"]).select(
                previous_totals.columns
            )
            _sum_net_entries(
                previous_totals.unionByName(deltas), GROUP_COLUMNS
            ).write.parquet(f"{path}/totals")
        return True

    def follow(self, changes: DataFrame) -> DataFrame:
        """Commit a change feed batch by batch in ``arrival`` order and return the totals.

        Each change is a document with ``arrival``, ``batch_id`` and a ``deleted`` flag, where null means false.
        Replayed batches and changes with a null ``arrival`` or ``batch_id`` are skipped.
        """
        batch_cols = ["arrival", "batch_id"]
        is_deleted = col("deleted").eqNullSafe(True)
        for arrival, batch_id in (
            changes.select(batch_cols)
            .dropna()
            .distinct()
            .orderBy(batch_cols)
            .toLocalIterator()
        ):
            batch = changes.where(
                (col("arrival") == arrival) & (col("batch_id") == batch_id)
            )
            self.commit(
                batch.where(~is_deleted), batch_id, deletes=batch.where(is_deleted)
            )
        return self.totals()

    def _count(self, docs: DataFrame) -> DataFrame:
        text = col("text")
        source, lang = (
            col(f"row.{name}").cast("string").alias(name) for name in ("source", "lang")
        )
        counts = [
            struct(
                lit(version).alias("tokenizer"), tokenizer.count(text).alias("n_tokens")
            )
            for version, tokenizer in self._tokenizers.items()
        ]
        return to_keyed_rows(docs).select(
            "doc",
            xxhash64("version", to_json(array(source, lang))).alias("content"),
            source,
            lang,
            lit(1).cast("bigint").alias("n_docs"),
            coalesce(octet_length(text), lit(0)).cast("bigint").alias("n_bytes"),
            inline(array(*counts)),
        )

    def _retractions(
        self, history: DataFrame, upserts: DataFrame, deletes: DataFrame | None
    ) -> DataFrame:
        """Return the active entries that the batch replaces or deletes, with their measures negated."""
        affected_ids = upserts.select("doc")
        if deletes is not None:
            affected_ids = affected_ids.unionByName(
                to_keyed_rows(deletes.select("doc_id", lit("").alias("text"))).select(
                    "doc"
                )
            )
        affected_ids = stored(affected_ids.distinct())
        # The range filter lets Parquet prune row groups of other ids, which for new documents is usually all of them.
        min_id, max_id = affected_ids.agg(F.min("doc"), F.max("doc")).first()
        affected_entries = history.where(col("doc").between(min_id, max_id)).join(
            affected_ids, "doc", "semi"
        )
        active_entries = _sum_net_entries(
            affected_entries, ["doc", "content", *GROUP_COLUMNS]
        )
        is_recounted = col("tokenizer").isin(*self._tokenizers)
        upsert_keys = upserts.selectExpr("doc AS same_doc", "content AS same_content")
        is_retained = expr("doc = same_doc AND content = same_content") & ~is_recounted
        return active_entries.join(upsert_keys, is_retained, "anti").withColumns(
            {name: -col(name) for name in MEASURES}
        )

    def _read(self, schema: str, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*paths)


def _sum_net_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        entries.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .where("n_docs != 0")
    )
