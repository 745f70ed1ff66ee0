"""Train a batch of boosters in lockstep. No step of a boosting round runs Python on the executors."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import chain, product
from threading import Semaphore

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, zip_with

from reelcast.concurrency import batched, map_concurrently
from reelcast.models.booster import Booster, BoosterSettings
from reelcast.models.dataset import Dataset
from reelcast.models.splits import find_splits
from reelcast.models.trees import Forest, Tree, sum_node_values
from reelcast.operators.encoding import vector_size_metadata
from reelcast.operators.joins import broadcast_threshold

Trial = tuple[BoosterSettings, int | None]

# Identifies a tree by (booster index in the batch, zero-based boosting round).
_TreeKey = tuple[int, int]

# Tree structures for the first stride, without leaf values, keyed by (fold, round).
InitialTrees = dict[tuple[int, int], Tree]

# A fit replicates each film once per tree, and every task sends statistics for every node, so target this many rows
# per task and pack several trees into a task for small tables. Small batches use smaller fits that run concurrently.
ROWS_PER_TASK = 100_000
_ROWS_PER_BOOSTER = 16_000
_MAX_TREES_PER_FIT = 32

# Each column sample adds a step to the query plan, so consecutive rounds of a long stride share a sample.
_COLUMN_SAMPLES_PER_STRIDE = 5

# An aggregation pass counts rows for all pairs of up to this many leaves per booster, but covers at least one tree.
_LEAVES_PER_PASS = 1024

# A row's role for a given tree: out-of-bag, in-bag or validation.
UNDRAWN, DRAWN, HELD_OUT = ROLES = range(3)


class BoosterBatch:
    """Train boosters that differ only in fold and learning rate, resuming from their existing trees.

    ``films(id, fold, label, features)`` is cached once for all batches and never changes. Each batch owns only a
    narrow table with one residual per film and booster, checkpointed with the film's leaf indices in the latest
    trees. Once the leaf values are known, a lookup updates the residuals. ``fit_semaphore`` limits the number of
    concurrent fits across all batches.
    """

    def __init__(
        self,
        data: Dataset,
        films: DataFrame,
        boosters: Mapping[Trial, Booster],
        fit_semaphore: Semaphore,
    ):
        self._data = data
        self._films = films
        self._fits = fit_semaphore
        self.boosters = list(boosters.values())
        self._settings = next(iter(boosters))[0]
        self._rates = [settings.learning_rate for settings, _ in boosters]
        self._folds = [-1 if fold is None else fold for _, fold in boosters]
        self._rows = self._first_residuals()

    @property
    def going(self) -> list[int]:
        """Indices of the unfinished boosters with the fewest completed rounds."""
        rounds = {
            i: len(model.trees)
            for i, model in enumerate(self.boosters)
            if not model.has_ended(self._settings)
        }
        return [
            member
            for member, n_rounds in rounds.items()
            if n_rounds == min(rounds.values())
        ]

    def opening(self) -> InitialTrees:
        """Fit the tree structures for the first stride."""
        structures = self._find_shapes(range(len(self.boosters)), self._stride_after(0))
        return {
            (self._folds[member], round_idx): tree
            for (member, round_idx), tree in structures.items()
        }

    def advance(
        self, members: Sequence[int], initial_trees: InitialTrees | None = None
    ) -> None:
        """Train one stride for boosters with equal tree counts. The first stride reuses ``initial_trees`` if given."""
        rounds = self._stride_after(len(self.boosters[members[0]].trees))
        depth = self._settings.max_depth
        if initial_trees and rounds[0] == 0:
            structures = {
                (m, n): initial_trees[self._folds[m], n].cut_at(depth)
                for m, n in product(members, rounds)
            }
        else:
            structures = self._find_shapes(members, rounds)
        self._settle(members, rounds, structures)
        for member in members:
            self.boosters[member] = self.boosters[member].through(
                self.boosters[member].stop(self._settings).last_round
            )

    def close(self) -> None:
        """Release any data cached by this batch. Checkpoint cleanup is left to Spark."""

    def _settle(
        self,
        members: Sequence[int],
        numbers: range,
        structures: Mapping[_TreeKey, Tree],
    ) -> None:
        """Compute leaf values for the trees of a stride and subtract them from the residuals."""
        forest = Forest(list(structures.values()))
        spans = {
            member: (i * len(numbers), len(numbers)) for i, member in enumerate(members)
        }
        paths_df = (
            self._with_paths(self._rows, forest, spans)
            .select("id", "fold", "residuals", "paths")
            .checkpoint()
        )

        roots = dict(zip(structures, forest.roots))
        updates = np.zeros(sum(len(t.left) for t in structures.values()))
        rounds_per_pass = max(
            _LEAVES_PER_PASS // max(t.n_leaves for t in structures.values()), 1
        )
        updated_df = paths_df
        for start in range(0, len(numbers), rounds_per_pass):
            pass_rounds = numbers[start : start + rounds_per_pass]
            stats = _Cells(self._count_cells(updated_df, start, pass_rounds))
            for member in members:
                self._add_trees(
                    member,
                    {roots[member, n]: structures[member, n] for n in pass_rounds},
                    stats,
                    updates,
                )
            updated_df = paths_df.withColumn(
                "residuals",
                _subtract_from_residuals(lambda path: sum_node_values(updates, path)),
            )
        self._rows = self._beside_films(updated_df)

    def _stride_after(self, n_rounds: int) -> range:
        return range(
            n_rounds, min(n_rounds + self._settings.stride, self._settings.round_limit)
        )

    def _first_residuals(self) -> DataFrame:
        residuals_sql = ", ".join(
            f"label - {booster.mean!r}D" for booster in self.boosters
        )
        df = self._films.withColumn("residuals", expr(f"array({residuals_sql})"))
        tree_counts = [len(booster.trees) for booster in self.boosters]
        if not any(tree_counts):
            return df
        forest = Forest([tree for booster in self.boosters for tree in booster.trees])
        df = self._with_paths(
            df,
            forest,
            {
                member: (sum(tree_counts[:member]), n)
                for member, n in enumerate(tree_counts)
            },
        )
        return self._beside_films(
            df.select(
                "id", _subtract_from_residuals(forest.total).alias("residuals")
            ).checkpoint()
        )

    def _with_paths(
        self, rows: DataFrame, forest: Forest, spans: Mapping[int, tuple[int, int]]
    ) -> DataFrame:
        """Add each booster's leaf indices as ``paths``. ``spans`` gives its trees' (start, length) in the forest."""
        all_spans = (spans.get(member, (0, 0)) for member in range(len(self.boosters)))
        spans_sql = ", ".join(
            f"array({start + 1}, {length})" for start, length in all_spans
        )
        paths = f"transform(array(leaves), known -> transform(array({spans_sql}), at -> slice(known, at[0], at[1])))[0]"
        return forest.with_leaves(rows, "leaves").withColumn("paths", expr(paths))

    def _beside_films(self, residuals: DataFrame) -> DataFrame:
        """Join the residuals to the films.

        The films are already partitioned and sorted by id, so only residuals too large to broadcast are shuffled.
        """
        n_bytes = self._data.n_labelled * (48 + 8 * len(self.boosters))
        join_hint = (
            "broadcast" if n_bytes <= broadcast_threshold(self._data.spark) else "merge"
        )
        return self._films.join(
            residuals.select("id", "residuals").hint(join_hint), "id"
        )

    def _is_drawn(self, number: str) -> str:
        uniform_sql = f"pmod(xxhash64(id, concat('{self._settings.seed}:', {number})), 1000000) / 1e6"
        return f"{uniform_sql} < {self._settings.row_sampling}D"

    def _find_shapes(
        self, members: Sequence[int], numbers: range
    ) -> dict[_TreeKey, Tree]:
        settings, bins = self._settings, self._data.bins
        sliced_df, slots = self._rows, {}
        for sample_id in dict.fromkeys(map(self._column_draw, numbers)):
            slots[sample_id], n_flags = sample_slots(settings, bins.is_flag, sample_id)
            slicer = VectorSlicer(
                inputCol="features",
                outputCol=f"inputs_{sample_id}",
                indices=slots[sample_id],
            )
            sliced_df = slicer.transform(sliced_df)

        def fit_trees(keys: Sequence[_TreeKey]) -> list[Tree]:
            with self._fits:
                train_df = self._examples(sliced_df, keys, len(slots[sample_id]))
                return find_splits(
                    train_df, len(keys), settings.max_depth, settings.min_leaf, n_flags
                )

        target_rows = min(len(members) * _ROWS_PER_BOOSTER, ROWS_PER_TASK)
        # Use a power of two so that all trees in a fit start at the same depth and none grows an unused level.
        trees_per_fit = min(
            1 << (target_rows // self._data.n_labelled // 2).bit_length(),
            _MAX_TREES_PER_FIT,
        )
        keys_by_round = [
            (member, round_idx) for round_idx in numbers for member in members
        ]
        fit_results = map_concurrently(
            self._data.spark, fit_trees, batched(keys_by_round, trees_per_fit)
        )
        keyed_trees = sorted(zip(keys_by_round, chain.from_iterable(fit_results)))
        return {
            key: bins.on_edges(tree.in_slots(slots[self._column_draw(key[1])]))
            for key, tree in keyed_trees
        }

    def _column_draw(self, number: int) -> int:
        return number // math.ceil(self._settings.stride / _COLUMN_SAMPLES_PER_STRIDE)

    def _examples(
        self, rows: DataFrame, keys: Sequence[_TreeKey], width: int
    ) -> DataFrame:
        """Build one training row per tree and in-bag film, containing the features sampled for that tree."""
        sample_ids = sorted({self._column_draw(n) for _, n in keys})
        tree_structs = (
            f"struct({problem}, {member}, {n}, {self._folds[member]}, {sample_ids.index(self._column_draw(n))})"
            for problem, (member, n) in enumerate(keys)
        )
        inputs = expr(
            f"CASE draw {' '.join(f'WHEN {i} THEN inputs_{s}' for i, s in enumerate(sample_ids))} END"
        )
        target = expr(f"residuals[member] / {self._data.label_range or 1.0}D AS target")
        return (
            rows.selectExpr(
                "*",
                f"inline(array({', '.join(tree_structs)})) AS (problem, member, number, held_out, draw)",
            )
            .where(f"fold != held_out AND {self._is_drawn('number')}")
            .select(
                "problem",
                target,
                inputs.alias("inputs", metadata=vector_size_metadata(width)),
            )
        )

    def _count_cells(
        self, paths_df: DataFrame, start: int, numbers: range
    ) -> DataFrame:
        """Aggregate residual statistics by each tree's ``leaf``, the row's ``role`` and each ``earlier`` leaf."""
        is_held_out = f"fold = array({', '.join(map(str, self._folds))})[member]"
        role = f"if({is_held_out}, {HELD_OUT}, int({self._is_drawn(f'{numbers[0]} + turn')})) AS role"
        return (
            paths_df.selectExpr("*", "posexplode(paths) AS (member, path)")
            .selectExpr(
                "*",
                f"posexplode(slice(path, {start + 1}, {len(numbers)})) AS (turn, leaf)",
            )
            .selectExpr(
                "leaf",
                role,
                "residuals[member] AS residual",
                f"slice(path, {start + 1}, turn + 1) AS so_far",
            )
            .selectExpr("*", "explode(so_far) AS earlier")
            .groupBy("leaf", "role", "earlier")
            .agg(*map(expr, ("count(*)", "sum(residual)", "sum(residual * residual)")))
        )

    def _add_trees(
        self,
        member: int,
        structures: Mapping[int, Tree],
        stats: "_Cells",
        updates: np.ndarray,
    ) -> None:
        """Compute leaf values and append each tree in order, storing each leaf's contribution in ``updates``."""
        settings = self._settings
        booster = self.boosters[member]
        sse = None
        for root, structure in structures.items():
            nodes = slice(root, root + len(structure.left))
            counts, sums, initial_sse = stats.by_role(nodes, updates)
            penalties = (settings.l1_penalty, settings.l2_penalty)
            tree, node_map = structure.settled(
                counts[DRAWN], sums[DRAWN], settings.max_leaves, *penalties
            )
            booster.trees.append(replace(tree, value=tree.value * self._rates[member]))
            updates[nodes] = update = booster.trees[-1].value[node_map]
            sse = (
                (initial_sse.sum(axis=1) if sse is None else sse)
                - 2 * sums @ update
                + counts @ update**2
            )
            for rmse_history, roles in (
                (booster.train_rmse, [UNDRAWN, DRAWN]),
                (booster.valid_rmse, [HELD_OUT]),
            ):
                if n_rows := counts[roles].sum():
                    rmse_history.append(math.sqrt(max(sse[roles].sum(), 0) / n_rows))


class _Cells:
    """Leaf-pair statistics from one aggregation pass, collected to the driver.

    A leaf paired with itself holds its residual statistics from before the pass. The number of rows it shares with
    each leaf of an earlier tree determines how much those trees have changed its residuals since.
    """

    def __init__(self, counted: DataFrame):
        self._columns = [
            column.to_numpy() for column in counted.toArrow().sort_by("leaf").columns
        ]

    def by_role(self, nodes: slice, updates: np.ndarray) -> list[np.ndarray]:
        """Return a tree's row counts, current residual sums and pre-pass sums of squared residuals by role and node."""
        tree_slice = slice(
            *np.searchsorted(self._columns[0], [nodes.start, nodes.stop])
        )
        leaf, role, earlier_leaf, counts, sums, sse = (
            column[tree_slice] for column in self._columns
        )
        n_nodes = nodes.stop - nodes.start
        is_diagonal = earlier_leaf == leaf
        terms = (
            counts * is_diagonal,
            np.where(is_diagonal, sums, -counts * updates[earlier_leaf]),
            sse * is_diagonal,
        )
        flat_indices = role * n_nodes + leaf - nodes.start
        return [
            np.bincount(flat_indices, term, len(ROLES) * n_nodes).reshape(-1, n_nodes)
            for term in terms
        ]


def sample_slots(
    settings: BoosterSettings, is_flag: np.ndarray, sample_id: int
) -> tuple[list[int], int]:
    """Return sampled feature indices, with binary flags first, and the number of flags.

    Sampling is stratified, so the flag and non-flag counts stay the same across samples.
    """
    rng = np.random.default_rng([settings.seed, sample_id])
    n_slots = math.ceil(settings.column_sampling * len(is_flag))
    n_flags = round(n_slots * is_flag.mean())
    strata = (
        (np.flatnonzero(is_flag), n_flags),
        (np.flatnonzero(~is_flag), n_slots - n_flags),
    )
    return [
        slot
        for candidates, n in strata
        for slot in sorted(rng.permutation(candidates)[:n].tolist())
    ], n_flags


def _subtract_from_residuals(total: Callable[[Column], Column]) -> Column:
    """Subtract the sum of each booster's leaf values, computed by ``total``, from its residual."""
    return zip_with("residuals", "paths", lambda residual, path: residual - total(path))
