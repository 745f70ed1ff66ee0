"""Per-feature contributions to a boosted prediction, computed from the row's decision path in every tree.

A node's value is what the tree would predict if that node were a leaf. The change in value from parent to child is
attributed to the parent's split feature, so the root values and the contributions sum to the prediction.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, get, inline_outer

from reelcast.models.booster import Booster
from reelcast.models.trees import LEAF, Forest, Tree
from reelcast.operators.frames import constant

# Sentinel slot for a path's root value, which is not attributed to any feature.
_BIAS_SLOT = -1


def feature_contributions(
    df: DataFrame,
    key_cols: Sequence[str],
    boosters: Collection[Booster],
    feature_names: Sequence[str],
) -> DataFrame:
    """Decompose the mean prediction of one or more boosters into ``(*key_cols, feature, feature_value, contribution)``.

    ``key_cols`` identify an input row, and ``feature_names`` name the slots of ``features``. Each input row yields
    one row per split feature on its decision paths, plus one with a null feature for the shared base value.

    Contributions are aggregated map-side, so the shuffle is no larger than the result.
    """
    trees = [
        replace(tree, value=tree.value / len(boosters))
        for model in boosters
        for tree in model.with_mean_as_tree()
    ]
    forest = Forest(trees)
    slot_to_index = {_BIAS_SLOT: _BIAS_SLOT} | {
        slot: index for index, slot in enumerate(forest.tested_slots)
    }
    paths = (path for tree in trees for path in _leaf_contributions(tree))
    contributions = constant(
        [
            [
                {"slot": slot_to_index[slot], "credit": value}
                for slot, value in path.items()
            ]
            for path in paths
        ],
        "array<array<struct<slot: int, credit: double>>>",
    )
    # Paths are never empty, but without ``outer`` Spark would check that in a filter that repeats the tree traversal.
    exploded_df = forest.by_tree(df, key_cols).select(
        *key_cols, "amounts", inline_outer(contributions[col("leaf")])
    )
    totals_df = exploded_df.groupBy(*key_cols, "slot").agg(
        first(get("amounts", "slot")).alias("feature_value"),
        F.sum("credit").alias("contribution"),
    )
    split_feature_names = [
        feature_names[slot] for slot in forest.tested_slots if slot < len(feature_names)
    ]
    feature = get(constant(split_feature_names, "array<string>"), "slot").alias(
        "feature"
    )
    return totals_df.select(*key_cols, feature, "feature_value", "contribution")


def _leaf_contributions(tree: Tree) -> list[dict[int, float]]:
    """Return the contributions by slot along each leaf's path, indexed by node. Internal nodes get an empty dict."""
    nodes = list(tree.nodes())
    paths = {0: {_BIAS_SLOT: nodes[0].value}}
    for node_id, node in enumerate(nodes):
        if node.left != LEAF:
            prefix = paths.pop(node_id)
            for child in (node.left, node.left + 1):
                paths[child] = prefix | {
                    node.feature: prefix.get(node.feature, 0.0)
                    + nodes[child].value
                    - node.value
                }
    return [paths.get(node_id, {}) for node_id in range(len(nodes))]
