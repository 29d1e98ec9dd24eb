"""Gradient-boosted trees that use only SQL expressions for both training and scoring.

The input is first aggregated to counts per combination of binned features. Each tree level then takes one
aggregation, which returns a gradient histogram per node, feature and bin. The fitted trees are CASE expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from monthwise.sources.scratch import Workspace

BINS_PER_DOUBLING = 16
L2_REGULARISATION = 1.0

# Sum gradients as fixed-point integers so that the model does not depend on the partitioning.
_FIXED_POINT_SCALE = 1 << 20


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node `n` routes bins <= its threshold to `2n` and the rest to `2n + 1`."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_exprs: dict[int, str], node: int = 1) -> str:
        """Build a SQL expression that maps a row of binned features to its leaf's entry in `leaf_exprs`."""
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        return f"if({feature} <= {threshold}, {self.sql(leaf_exprs, 2 * node)}, {self.sql(leaf_exprs, 2 * node + 1)})"


@dataclass
class BoostedTrees:
    """A tree ensemble that predicts log odds as a base score plus one leaf value per tree."""

    features: Sequence[str]
    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability. Features must already be binned with `bin_features`."""
        tree_exprs = [
            tree.sql({node: f"{value!r}D" for node, value in tree.values.items()})
            for tree in self.trees
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *tree_exprs])})))"
        )


def bin_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each non-negative feature with its log-scale bin. A long column yields at most about 1,000 bins."""
    return df.withColumns(
        {
            name: F.expr(f"int(log2(1 + {name}) * {BINS_PER_DOUBLING})")
            for name in features
        }
    )


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    n_trees: int = 8,
    max_depth: int = 3,
    learning_rate: float = 0.6,
) -> BoostedTrees:
    """Fit the boolean `label_col` on all rows, minimising logistic loss with one Newton step per tree."""
    bin_counts = (
        bin_features(df, features)
        .groupBy(*features)
        .agg(F.count("*").alias("n"), F.count_if(label_col).alias("n_true"))
    )
    with Workspace(df.sparkSession, "boosting") as workspace:
        bin_counts = workspace.store(bin_counts)
        n, n_true = (
            total or 0 for total in bin_counts.agg(F.sum("n"), F.sum("n_true")).first()
        )
        model = BoostedTrees(features, log((n_true + 0.5) / (n - n_true + 0.5)))
        while (
            len(model.trees) < n_trees
            and (tree := _grow_tree(bin_counts, model, max_depth, learning_rate)).splits
        ):
            model.trees.append(tree)
    return model


def _grow_tree(
    bin_counts: DataFrame, model: BoostedTrees, max_depth: int, learning_rate: float
) -> Tree:
    gradients = bin_counts.withColumn("p", model.probability()).selectExpr(
        *model.features,
        f"bigint((n * p - n_true) * {_FIXED_POINT_SCALE}) AS slope",
        f"bigint(n * p * (1 - p) * {_FIXED_POINT_SCALE}) AS curve",
    )
    tree = Tree()
    for level in range(max_depth):
        with_node = gradients.withColumn(
            "node", F.expr(tree.sql({node: str(node) for node in tree.values}))
        )
        by_feature = with_node.where(F.col("node") >= 1 << level).select(
            "node",
            "slope",
            "curve",
            F.posexplode(F.array(*model.features)).alias("feature", "bin"),
        )
        splits = _find_best_splits(
            by_feature.groupBy("node", "feature", "bin").sum("slope", "curve").collect()
        )
        for node, (_, feature, threshold, *steps) in splits.items():
            tree.splits[node] = (model.features[feature], threshold)
            tree.values[2 * node], tree.values[2 * node + 1] = (
                learning_rate * step for step in steps
            )
        if not splits:
            break
    return tree


def _find_best_splits(histogram_rows: list[Row]) -> dict[int, tuple]:
    """Return the best (gain, feature, threshold, left and right Newton steps) for each node with a positive gain."""
    histograms, best_splits = defaultdict(list), {}
    for node, feature, bin_index, grad, hess in sorted(histogram_rows):
        histograms[node, feature].append(
            (bin_index, grad / _FIXED_POINT_SCALE, hess / _FIXED_POINT_SCALE)
        )
    for (node, feature), histogram in histograms.items():
        for gain, *split in _iter_candidate_splits(histogram):
            if gain > best_splits.get(node, (0,))[0]:
                best_splits[node] = (gain, feature, *split)
    return best_splits


def _iter_candidate_splits(
    histogram: list[tuple[int, float, float]],
) -> Iterator[tuple[float, int, float, float]]:
    _, grad, hess = map(sum, zip(*histogram, strict=True))
    left_grad = left_hess = 0.0
    for bin_index, bin_grad, bin_hess in histogram[:-1]:
        left_grad = left_grad + bin_grad
        left_hess = left_hess + bin_hess
        left_step = -left_grad / (left_hess + L2_REGULARISATION)
        right_step = (left_grad - grad) / (hess - left_hess + L2_REGULARISATION)
        yield -left_step * left_grad - right_step * (grad - left_grad) - grad**2 / (
            hess + L2_REGULARISATION
        ), bin_index, left_step, right_step
