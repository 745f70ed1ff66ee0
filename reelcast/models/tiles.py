"""Distributed block matrices, stored as Spark tables of tiles, for matrices too large for one machine.

A tile is a ``(row, column, numbers)`` record. It holds ``SIDE`` matrix rows and at most ``SIDE`` columns,
regardless of the matrix size. All-zero tiles are not stored, so joins and multiplications skip them.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, struct

import reelcast
from reelcast.sources.workspace import new_scratch_path

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(reelcast)

SIDE = 512

_SCHEMA = "row int, column int, numbers binary"

# Parquet is read in batches of thousands of rows, so files must be small to limit task memory.
_TILES_PER_FILE = 8


class TileTable:
    """An append-only tile table in shared scratch storage. Each read is a snapshot that excludes later appends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "tiles")
        self.tiles = spark.read.schema(_SCHEMA).parquet()

    def append(self, tiles: DataFrame) -> DataFrame:
        tiles.write.options(maxRecordsPerFile=_TILES_PER_FILE).parquet(
            self._path, mode="append"
        )
        self.tiles = self._spark.read.schema(_SCHEMA).parquet(self._path)
        return self.tiles


def stored(tiles: DataFrame) -> DataFrame:
    return TileTable(tiles.sparkSession).append(tiles)


def from_entries(entries: DataFrame) -> DataFrame:
    """Build square tiles from ``(i, j, amount)`` matrix entries. Each ``(i, j)`` must be unique."""

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, column, tile_entries in (
            record for batch in batches for record in zip(*batch.columns)
        ):
            i, j, amount = (
                values.to_numpy() for values in tile_entries.values.flatten()
            )
            block = np.zeros((SIDE, SIDE))
            block[i % SIDE, j % SIDE] = amount
            yield from _encode_tiles([(row.as_py(), column.as_py(), block)])

    by_tile = entries.groupBy(expr(f"int(i div {SIDE})"), expr(f"int(j div {SIDE})"))
    return by_tile.agg(collect_list(struct("i", "j", "amount"))).mapInArrow(
        build_tiles, _SCHEMA
    )


def map_to_tiles(
    df: DataFrame, func: Callable[..., tuple[int, int, np.ndarray]]
) -> DataFrame:
    """Map each row to a tile by calling ``func`` with the row's fields, decoding binary fields to NumPy arrays."""
    return df.mapInArrow(
        lambda batches: _encode_tiles(
            func(*fields) for fields in _decode_batches(batches)
        ),
        _SCHEMA,
    )


def added(tiles: DataFrame) -> DataFrame:
    """Sum tiles by ``(row, column)``. Tiles are sorted and streamed to avoid holding a whole group in memory."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_decode_batches(batches), lambda tile: tile[:2])
        return _encode_tiles(
            (*key, sum(block for _, _, block in group)) for key, group in groups
        )

    return (
        tiles.repartition("row", "column")
        .sortWithinPartitions("row", "column")
        .mapInArrow(sum_partition, _SCHEMA)
    )


def multiply_transposed(
    tiles: DataFrame, tile_row: DataFrame, column: int, sign: Callable[[int], int]
) -> DataFrame:
    """Multiply a matrix by the transpose of one tile row, returning partial products to sum with :func:`added`.

    Each product is assigned to ``column`` and multiplied by the ``sign`` of its source column.
    """
    joined_df = tiles.join(
        tile_row.selectExpr("column", "numbers AS other").hint("merge"), "column"
    )
    return map_to_tiles(
        joined_df,
        lambda inner, row, left, right: (row, column, left @ (sign(inner) * right).T),
    )


def select_rows(tiles: DataFrame, row_indices: np.ndarray) -> DataFrame:
    """Select up to ``SIDE`` matrix rows into a single tile row."""
    tile_rows, offsets = np.divmod(row_indices, SIDE)
    filtered_df = tiles.where(f"row IN ({', '.join(map(str, np.unique(tile_rows)))})")
    return added(
        map_to_tiles(
            filtered_df,
            lambda row, column, block: (
                0,
                column,
                block[offsets] * (tile_rows == row)[:, None],
            ),
        )
    )


def collect_tiles(tiles: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Collect tiles keyed by ``(row, column)``. They must be few or narrow enough to fit on the driver."""
    return {
        (row, column): block
        for row, column, block in _decode_batches(tiles.toArrow().to_batches())
    }


def collect_vectors(
    vector_tiles: DataFrame, n_tiles: int, n_vectors: int = 1
) -> np.ndarray:
    """Collect one column of tiles that are ``n_vectors`` wide."""
    vectors = np.zeros((n_tiles, SIDE, n_vectors))
    for (row, _), block in collect_tiles(vector_tiles).items():
        vectors[row] = block.reshape(SIDE, n_vectors)
    return vectors.reshape(-1, n_vectors).T


def span(row: int) -> slice:
    """Return the slice of matrix rows covered by a tile row."""
    return slice(row * SIDE, (row + 1) * SIDE)


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for record in (record for batch in batches for record in zip(*batch.columns)):
        values = (field.as_py() for field in record)
        yield tuple(
            np.load(io.BytesIO(value)) if isinstance(value, bytes) else value
            for value in values
        )


def _encode_tiles(
    tiles: Iterable[tuple[int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for row, column, block in tiles:
        if block.any():
            np.save(buffer := io.BytesIO(), block)
            yield pa.record_batch(
                {
                    "row": np.int32([row]),
                    "column": np.int32([column]),
                    "numbers": [buffer.getvalue()],
                }
            )
