"""Checkpoint the steps of a long job so that each starts from a materialized table."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelcast.llm.words import MAX_CHUNK_BYTES
from reelcast.sources.workspace import materialize

# Spark settings applied during a step, unless the session already sets them.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch (64 MB by default) are held off-heap, where they cannot spill.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_CHUNK_BYTES * 15 // 16),
}

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared directory and return a DataFrame that reads the copy.

    Executor loss then recomputes at most the current step. Spark is configured to clean up the step's shuffle
    files immediately, so a job needs only as much scratch space as its largest step.

    Materializing also protects joins against skew. The table's size is known, so it is broadcast only within
    the session's threshold. Above that, each side gets its own shuffle, which adaptive query execution (AQE)
    needs in order to split a hot key across tasks. AQE does not split a join that is followed by an
    aggregation on the same column, so such aggregations group by a materialized copy of the key.
    """
    with as_step(frame.sparkSession):
        return materialize(frame)


@contextmanager
def as_step(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STEP_SETTINGS`` the session lacks. With concurrent steps, the last to exit unsets them."""
    with _lock:
        applied_keys = [
            key
            for key in STEP_SETTINGS
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, STEP_SETTINGS[key])
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
