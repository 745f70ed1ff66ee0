"""Quantile binning of features, which limits the candidate split thresholds for trees."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    inline,
    least,
    percentile,
    size,
    zip_with,
)

from reelcast.functions.hashing import uniform_draw
from reelcast.functions.vectors import nonzero_entries
from reelcast.models.trees import LEAF, Tree
from reelcast.operators.encoding import vector_size_metadata, with_vector
from reelcast.operators.frames import constant

N_BINS = 32

# Approximate number of films sampled, by id hash, to compute the quantile edges. All films are binned.
BIN_EDGE_SAMPLE_SIZE = 10_000


@dataclass(frozen=True, eq=False)
class Bins:
    """Sorted bin ``edges`` per feature slot. A split at an edge routes raw and binned values the same way."""

    edges: list[np.ndarray]

    @cached_property
    def is_flag(self) -> np.ndarray:
        """Mask of the slots whose only edge is 0, so their binned values are 0 or 1."""
        return np.array([len(edges) == 1 for edges in self.edges])

    @classmethod
    def of(cls, labelled_df: DataFrame, n_rows: int, width: int) -> "Bins":
        """Compute bin edges from a sample of the labelled rows.

        Zero is always an edge, so vectors stay sparse and even rare indicator features can be split on.
        """
        quantiles_df = (
            labelled_df.where(
                uniform_draw(col("id"), "bins") < BIN_EDGE_SAMPLE_SIZE / n_rows
            )
            .select(inline(nonzero_entries("features")))
            .groupBy("slot")
            .agg(
                array_distinct(
                    percentile(
                        "amount", [step / N_BINS for step in range(1, N_BINS + 1)]
                    )
                )
            )
        )
        # Drop the edge at the maximum value: it separates nothing unless the maximum is negative.
        edges_by_slot = {
            slot: edges[:-1] if edges[-1] > 0 else edges
            for slot, edges in quantiles_df.collect()
        }
        return cls(
            [np.union1d(edges_by_slot.get(slot, []), [0.0]) for slot in range(width)]
        )

    def rounded(self, df: DataFrame) -> DataFrame:
        """Round ``features`` up to the next bin edge. Values above the last edge share a single overflow value."""
        bounds = constant(
            [[*edges.tolist(), 2 * edges[-1].item() + 1] for edges in self.edges],
            "array<array<double>>",
        )

        def round_up(value: Column, slot_bounds: Column) -> Column:
            return slot_bounds[
                least(
                    size(F.filter(slot_bounds, lambda x: x < value)),
                    size(slot_bounds) - 1,
                )
            ]

        binned = array_to_vector(
            zip_with(vector_to_array("features"), bounds, round_up)
        )
        df = df.select(
            "*",
            binned.alias("_rounded", metadata=vector_size_metadata(len(self.edges))),
        ).drop("features")
        return with_vector(df, ["_rounded"]).drop("_rounded")

    def on_edges(self, tree: Tree) -> Tree:
        """Round each threshold down to a bin edge, so a tree fitted on binned rows also applies to raw rows."""

        def round_down(slot: int, threshold: float) -> float:
            return (
                0.0
                if slot == LEAF
                else self.edges[slot][
                    self.edges[slot].searchsorted(threshold, "right") - 1
                ]
            )

        return replace(
            tree,
            threshold=np.array(
                list(map(round_down, tree.feature.tolist(), tree.threshold.tolist()))
            ),
        )
