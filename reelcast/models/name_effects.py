"""Ridge regression on high-cardinality name indicators, fitted jointly with unpenalised features.

The number of people and keywords grows with the number of films, and one film may credit thousands, so neither
their effects nor their co-occurrences are collected to the driver. The features are projected out exactly by their
own least-squares fit. The remaining system is solved by preconditioned conjugate gradients on partitioned vectors.

Mentions are joined to their names only once. After that, each iteration sends every film block one value per name
that it mentions, and receives one back.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, explode, expr, inline

from reelcast.functions.vectors import dot, nonzero_entries
from reelcast.models.blocks import (
    STEPS_PER_CHECKPOINT,
    Block,
    persist_blocks,
    changed,
    pack_partitions,
)
from reelcast.models.least_squares import Fit
from reelcast.models.sparse_rows import Entries
from reelcast.operators.joins import join_lookup
from reelcast.sources.workspace import materialize, get_shared_dir

_MAX_STEPS = 10_000

# Bounds on the block size used when partitioning films across cores.
_MIN_FILMS_PER_BLOCK = 25_000
_MAX_FILMS_PER_BLOCK = 150_000


class FeatureFit(NamedTuple):
    """A least-squares fit on the training films. ``slots`` maps each feature vector index to its slot in the fit."""

    fit: Fit
    slots: Sequence[int]

    def prediction(self, train: DataFrame, target: Column) -> Column:
        """Regress ``target`` on the training features and return the prediction as an expression on ``features``."""
        with_intercept = array_append(
            nonzero_entries("features"), expr("named_struct('slot', -1, 'amount', 1D)")
        )
        entries = train.select(target.alias("target"), inline(with_intercept))
        sums = np.zeros(len(self.slots) + 1)
        for slot, total in (
            entries.groupBy("slot").agg(expr("sum(target * amount)")).collect()
        ):
            sums[slot] = total
        coefficients = self.coefficients(sums)
        return dot("features", coefficients[:-1]) + float(coefficients[-1])

    def coefficients(self, sums: np.ndarray) -> np.ndarray:
        """Return the coefficients followed by the intercept, given ``X.T @ y`` followed by ``sum(y)``."""
        moments = self.fit.moments
        scatter = np.zeros(len(self.fit.coefficients))
        scatter[self.slots] = sums[:-1] - moments.mean[self.slots] * sums[-1]
        coefficients = self.fit.solve(scatter)[self.slots]
        return np.append(
            coefficients,
            sums[-1] / moments.count - moments.mean[self.slots] @ coefficients,
        )


def fit_name_effects(
    train: DataFrame, feature_fit: FeatureFit, penalty: float, tolerance: float = 1e-7
) -> DataFrame:
    """Fit one effect per name and return a materialized DataFrame of ``(number, n_films, effect)``.

    ``train`` must be materialized, with columns ``(id, label, features, names)``, where ``names`` holds a film's
    distinct name IDs. The effects minimise the squared error plus ``penalty`` times their squared L2 norm. The
    penalty is a lower bound on the system's eigenvalues, so the final gradient norm guarantees that every effect
    is within ``tolerance`` of the exact solution.
    """
    spark = train.sparkSession
    n_films = feature_fit.fit.moments.count
    width = len(feature_fit.slots)
    n_blocks = min(
        math.ceil(n_films / _MIN_FILMS_PER_BLOCK), spark.sparkContext.defaultParallelism
    )
    n_blocks = max(n_blocks, math.ceil(n_films / _MAX_FILMS_PER_BLOCK))
    # Required for checkpointing the name blocks.
    get_shared_dir(spark)
    partitioned = train.repartition(n_blocks, "id").select("label", "features", "names")
    films = persist_blocks(
        pack_partitions(
            partitioned, lambda batches: _build_film_block(batches, width, n_blocks)
        ).partitionBy(n_blocks)
    )
    persisted = [films]

    def sum_residuals_by_name(targets: RDD) -> RDD:
        """Regress the targets on the features and return each film block's residual sums by name."""
        coefficients = feature_fit.coefficients(
            targets.map(lambda kv: _feature_sums(*kv[1])).sum()
        )
        return targets.flatMap(
            lambda kv: _partial_name_sums(kv[0], *kv[1], coefficients)
        )

    try:
        requests = films.flatMap(
            lambda kv: _route_to_name_blocks(
                *kv, np.array([kv[1].numbers, np.bincount(kv[1].mentions)])
            )
        )
        residual_sums = sum_residuals_by_name(
            films.mapValues(lambda block: (block, block.labels))
        )
        names = persist_blocks(
            requests.cogroup(residual_sums, n_blocks).mapValues(
                lambda pair: _init_name_block(*pair, penalty)
            )
        )
        persisted.append(names)
        for iteration in range(1, _MAX_STEPS + 1):
            directions = names.flatMap(lambda kv: _send_directions(*kv)).groupByKey(
                n_blocks
            )
            totals = films.join(directions, n_blocks).mapValues(
                lambda pair: (pair[0], _film_totals(*pair))
            )
            partial_products = sum_residuals_by_name(totals).groupByKey(n_blocks)
            names = persist_blocks(
                names.join(partial_products, n_blocks).mapValues(
                    lambda pair: _apply_normal_operator(*pair, penalty)
                )
            )
            persisted.append(names)
            if iteration % STEPS_PER_CHECKPOINT == 0:
                names.checkpoint()
            residual_dot, curvature, _ = names.values().map(_products).sum()
            persisted.pop(1).unpersist()
            names = names.mapValues(
                partial(
                    _update_effects, step=residual_dot / curvature if curvature else 0.0
                )
            )
            new_residual_dot, _, squared_norm = names.values().map(_products).sum()
            if math.sqrt(squared_norm) <= tolerance * penalty:
                rows = names.values().flatMap(_to_effect_rows)
                return materialize(
                    spark.createDataFrame(
                        rows, "number bigint, n_films bigint, effect double"
                    )
                )
            names = names.mapValues(
                partial(_update_direction, share=new_residual_dot / residual_dot)
            )
    finally:
        for blocks in persisted:
            blocks.unpersist()
    raise ArithmeticError(
        f"the effects did not settle within {_MAX_STEPS} steps; a higher penalty needs fewer"
    )


def _build_film_block(
    batches: Iterator[pa.RecordBatch], width: int, n_name_blocks: int
) -> Block:
    """Pack films into a block. ``mentions`` and ``routes`` (one per name block) index the distinct IDs in ``numbers``."""
    chunks, is_common, n_rows = [], None, 0
    for batch in batches:
        entries, names = Entries.of(batch["features"]), batch["names"]
        if is_common is None:
            is_common = 2 * np.bincount(entries.slots, minlength=width) > len(batch)
        dense, sparse = entries.split(is_common)
        arrays = (
            array.to_numpy()
            for array in (
                batch["label"],
                names.value_lengths().fill_null(0),
                names.flatten(),
            )
        )
        chunks.append(
            (*arrays, dense, sparse.rows + n_rows, sparse.slots, sparse.amounts)
        )
        n_rows += len(batch)
    labels, lengths, mentioned_ids, dense, *sparse = map(np.concatenate, zip(*chunks))
    name_ids, mentions = np.unique(mentioned_ids, return_inverse=True)
    block_ids = name_ids % n_name_blocks
    routes = np.split(
        block_ids.argsort(kind="stable").astype(np.int32),
        np.bincount(block_ids, minlength=n_name_blocks).cumsum(),
    )
    names = {
        "numbers": name_ids,
        "lengths": lengths,
        "mentions": mentions.astype(np.int32),
        "routes": routes[:-1],
    }
    return Block(labels=labels, is_common=is_common, common=dense, rare=sparse, **names)


def _feature_sums(films: Block, targets: np.ndarray) -> np.ndarray:
    rows, slots, values = films.rare
    sums = np.bincount(slots, values * targets[rows], len(films.is_common)).astype(
        np.float64
    )
    sums[films.is_common] = targets @ films.common
    return np.append(sums, targets.sum())


def _partial_name_sums(
    film_block_id: int, films: Block, targets: np.ndarray, coefficients: np.ndarray
) -> Iterator[tuple]:
    rows, slots, values = films.rare
    explained = films.common @ coefficients[:-1][films.is_common] + np.bincount(
        rows, values * coefficients[slots], len(targets)
    )
    residuals = np.repeat(targets - explained - coefficients[-1], films.lengths)
    return _route_to_name_blocks(
        film_block_id, films, np.bincount(films.mentions, residuals)
    )


def _route_to_name_blocks(
    film_block_id: int, films: Block, by_name: np.ndarray
) -> Iterator[tuple]:
    """Split a film block's per-name values into messages keyed by destination name block."""
    return (
        (name_block_id, (film_block_id, by_name[..., indices]))
        for name_block_id, indices in enumerate(films.routes)
    )


def _init_name_block(
    requests: Iterable[tuple], residual_sums: Iterable[tuple], penalty: float
) -> Block:
    """Build a name block's initial solver state, with ``routes`` to the film blocks that mention its names."""
    name_ids = np.unique(np.concatenate([ids for _, (ids, _) in requests]))
    routes = {
        film_block_id: name_ids.searchsorted(ids).astype(np.int32)
        for film_block_id, (ids, _) in requests
    }
    names = Block(numbers=name_ids, routes=routes, effect=np.zeros(len(name_ids)))
    n_films = _sum_messages(
        names, ((film_block_id, counts) for film_block_id, (_, counts) in requests)
    )
    residual = _sum_messages(names, residual_sums)
    return changed(
        names,
        n_films=n_films,
        gap=residual,
        diagonal=n_films + penalty,
        direction=residual / (n_films + penalty),
    )


def _sum_messages(names: Block, messages: Iterable[tuple]) -> np.ndarray:
    sums = np.zeros(len(names.numbers))
    for film_block_id, values in sorted(messages):
        sums[names.routes[film_block_id]] += values
    return sums


def _send_directions(name_block_id: int, names: Block) -> Iterator[tuple]:
    return (
        (film_block_id, (name_block_id, names.direction[indices]))
        for film_block_id, indices in names.routes.items()
    )


def _film_totals(films: Block, directions: Iterable[tuple]) -> np.ndarray:
    by_name = np.zeros(len(films.numbers))
    n_films = len(films.labels)
    for name_block_id, values in directions:
        by_name[films.routes[name_block_id]] = values
    return np.bincount(
        np.repeat(np.arange(n_films), films.lengths), by_name[films.mentions], n_films
    )


def _apply_normal_operator(
    names: Block, partial_products: Iterable[tuple], penalty: float
) -> Block:
    return changed(
        names, image=_sum_messages(names, partial_products) + penalty * names.direction
    )


def _products(names: Block) -> np.ndarray:
    return np.array(
        [
            names.gap @ (names.gap / names.diagonal),
            names.direction @ names.image,
            names.gap @ names.gap,
        ]
    )


def _update_effects(names: Block, step: float) -> Block:
    return changed(
        names,
        effect=names.effect + step * names.direction,
        gap=names.gap - step * names.image,
    )


def _update_direction(names: Block, share: float) -> Block:
    return changed(
        names, direction=names.gap / names.diagonal + share * names.direction
    )


def _to_effect_rows(names: Block) -> Iterator[tuple]:
    return zip(
        names.numbers.tolist(),
        names.n_films.astype(np.int64).tolist(),
        names.effect.tolist(),
    )


def with_name_totals(films: DataFrame, by_name: DataFrame, column: str) -> DataFrame:
    """Add ``total``, the sum of ``by_name[column]`` over each film's names. Skewed join keys are salted."""
    mentions = films.select("id", explode("names").alias("number"))
    matched = join_lookup(mentions, by_name.select("number", column), ["number"])
    totals = materialize(matched.groupBy("id").agg(F.sum(column).alias("total")))
    return films.join(totals, "id", "left").fillna({"total": 0.0})
