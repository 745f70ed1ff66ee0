"""Find the splits of multiple decision trees in a single MLlib fit."""

import re
from collections.abc import Iterator

from pyspark.errors import IllegalArgumentException
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from reelcast.models.trees import Node, Tree
from reelcast.operators.encoding import with_vector

# Targets are quantized to integers of at most this magnitude. Integer sums do not depend on the order in which
# tasks add them, so ties between splits are broken the same way regardless of partitioning.
TARGET_STEPS = 2**12

# MLlib samples maxBins squared rows to find split candidates. Binned features have low cardinality, so the sample
# covers all but the rarest values. Indicators are declared as binary instead, so even rare ones are considered.
_MAX_BINS = 100

_DEBUG_LINE_PATTERN = re.compile(
    r" *(?:If \(feature (\d+) (?:<= (\S+)|in \{([01])\.0})\)|Predict: \S+)"
)


def find_splits(
    examples: DataFrame,
    n_problems: int,
    max_depth: int,
    min_leaf: int,
    n_flags: int = 0,
) -> list[Tree]:
    """Return a tree without node values for each zero-based ``problem`` in ``examples(problem, target, inputs)``.

    Targets lie between -1 and 1. ``inputs`` is a vector of known size whose first ``n_flags`` entries are
    binary indicators.

    MLlib runs one Spark job per tree level regardless of row count, so the problems are stacked into one fit:
    their targets are offset into disjoint ranges and the problem ID becomes a feature. The top levels of the
    tree then separate the rows by problem, and each subtree below matches an independent fit. Problems with
    too few rows to be separated are refitted individually.
    """
    routing_depth = (n_problems - 1).bit_length()
    label = expr(
        f"rint({TARGET_STEPS} * (least(greatest(target, -1), 1) + 4 * (problem - {n_problems // 2})))"
    )
    stacked_df = with_vector(examples, ["problem", "inputs"])
    metadata = stacked_df.schema["features"].metadata
    if n_flags:
        metadata["ml_attr"]["attrs"] = {
            "binary": [{"idx": i + 1} for i in range(n_flags)]
        }
    stacked_df = stacked_df.select(
        label.alias("label"), col("features").alias("features", metadata=metadata)
    )
    trees = {}
    pending = [
        (
            _fit_single_tree(stacked_df, routing_depth + max_depth, min_leaf),
            set(range(n_problems)),
            0,
        )
    ]
    while pending:
        node, problem_ids, depth = pending.pop()
        if len(problem_ids) == 1:
            trees[problem_ids.pop()] = _as_tree(node, max_depth)
        elif node and node[0] == 0 and depth < routing_depth:
            left_ids = {
                problem_id for problem_id in problem_ids if problem_id <= node[1]
            }
            pending += [
                (node[2], left_ids, depth + 1),
                (node[3], problem_ids - left_ids, depth + 1),
            ]
        else:
            for refit_id in problem_ids:
                problem_df = examples.where(f"problem = {refit_id}").withColumn(
                    "problem", lit(0)
                )
                (trees[refit_id],) = find_splits(
                    problem_df, 1, max_depth, min_leaf, n_flags
                )
    return [trees[problem_id] for problem_id in range(n_problems)]


def _fit_single_tree(
    examples: DataFrame, max_depth: int, min_leaf: int
) -> tuple | None:
    regressor = DecisionTreeRegressor(
        maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=_MAX_BINS
    )
    # MLlib scans its input three times before caching its own copy.
    examples.persist()
    try:
        model = regressor.fit(examples)
    except IllegalArgumentException:
        # MLlib rejects inputs with fewer than two rows, which can happen after sampling a tiny table.
        if examples.count() >= 2:
            raise
        return None
    finally:
        examples.unpersist()
    return _parse_debug_string(model)


def _parse_debug_string(model: DecisionTreeRegressionModel) -> tuple | None:
    """Parse ``toDebugString``, PySpark's only view of a tree, into nested ``(feature, threshold, left, right)``."""
    lines = model.toDebugString.splitlines()[1:]
    matches = [
        _DEBUG_LINE_PATTERN.fullmatch(line)
        for line in lines
        if not line.lstrip().startswith("Else")
    ]
    if not all(matches) or len(matches) != model.numNodes:
        raise RuntimeError(
            "this version of Spark describes its trees in a way that reelcast cannot read"
        )

    def parse_subtree(remaining: Iterator[re.Match]) -> tuple | None:
        feature, threshold, left_category = next(remaining).groups()
        if feature is None:
            return None
        # MLlib may route either value of an indicator left. Normalize so that 0 always goes left.
        left = parse_subtree(remaining)
        right = parse_subtree(remaining)
        return (
            int(feature),
            float(threshold or 0),
            *((right, left) if left_category == "1" else (left, right)),
        )

    return parse_subtree(iter(matches))


def _as_tree(root: tuple | None, max_depth: int) -> Tree:
    queue, nodes = [(root, 0)], []
    for node, depth in queue:
        if node is None or depth == max_depth:
            nodes.append(Node())
        else:
            feature, threshold, left, right = node
            nodes.append(Node(feature - 1, threshold, len(queue)))
            queue += [(left, depth + 1), (right, depth + 1)]
    return Tree.of(nodes)
