"""Fetch the texts of a small subset of documents without shuffling the whole corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from reelcast.llm.arrays import fields
from reelcast.llm.rows import ROW_KEY

_BITS_PER_DOCUMENT = 64

# The bitmap is sent to every executor, so cap its size in 64-bit words regardless of how many documents are requested.
_MAX_WORDS = 2**22


def join_texts(targets: DataFrame, rows: DataFrame) -> DataFrame:
    """Join ``text`` from the keyed ``rows`` onto ``targets``, a materialized table with a subset of their keys.

    A single-hash Bloom filter on the target ids drops most other rows before the shuffle. With hundreds of millions
    of targets it saturates and yields more false positives, which costs time but does not affect the result.
    """
    n_words = min(targets.count() * _BITS_PER_DOCUMENT // 64 + 1, _MAX_WORDS)
    bit = pmod(xxhash64("doc"), lit(64 * n_words)).alias("bit")
    words = (
        targets.select(bit)
        .groupBy(expr("bit div 64 AS word"))
        .agg(expr("bit_or(1L << int(bit % 64)) AS bits"))
    )
    bitmap = np.zeros(n_words, np.int64)
    for batch in words.toArrow().to_batches():
        bitmap.put(*fields(batch, "word", "bits"))

    @arrow_udf("boolean")
    def is_set(bit_indices: pa.Array) -> pa.Array:
        word_index, bit_offset = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array(bitmap[word_index] >> bit_offset & 1 == 1)

    return (
        rows.select(*ROW_KEY, "text")
        .where(is_set.asNondeterministic()(bit))
        .join(targets, ROW_KEY)
    )
