"""Pack partitions into array blocks once, for reuse across the passes of an iterative fit."""

import pickle
from collections.abc import Callable, Iterator
from itertools import chain
from types import SimpleNamespace

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

import reelcast

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(reelcast)

# A container of named arrays that executors can deserialize without this package.
Block = SimpleNamespace

# Checkpoint interval for iterative state. Bounds both the lineage and the recomputation after an executor is lost.
STEPS_PER_CHECKPOINT = 10


def pack_partitions(
    df: DataFrame, pack_fn: Callable[[Iterator[pa.RecordBatch]], Block]
) -> RDD:
    """Apply ``pack_fn`` to the batches of each non-empty partition and return ``(partition index, block)`` pairs."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield pa.record_batch(
                {"block": [pickle.dumps(pack_fn(chain([first_batch], batches)))]}
            )

    pickled_rdd = df.mapInArrow(serialize_partition, "block binary").rdd
    return pickled_rdd.mapPartitionsWithIndex(
        lambda index, rows: ((index, pickle.loads(row.block)) for row in rows)
    )


def changed(block: Block, /, **arrays: object) -> Block:
    return Block(**vars(block) | arrays)


def persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)
