"""Fitted Spark ML trees as column expressions, and bounded training samples."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (feature number, whether the value is at most the threshold, threshold)
Condition = tuple[int, bool, float]


def root_of(tree) -> JavaObject:
    """The root node of a fitted decision tree."""
    return tree._call_java("rootNode")


def _is_leaf(node: JavaObject) -> bool:
    return node.getClass().getSimpleName() == "LeafNode"


def paths(node: JavaObject, so_far: tuple[Condition, ...] = ()) -> Iterator[tuple[Condition, ...]]:
    """The conditions on the way to every node below `node`."""
    if so_far:
        yield so_far
    if not _is_leaf(node):
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        yield from paths(node.leftChild(), (*so_far, (feature, True, threshold)))
        yield from paths(node.rightChild(), (*so_far, (feature, False, threshold)))


def tree_value(node: JavaObject, features: list[Column]) -> Column:
    """The tree's prediction as nested conditions."""
    if _is_leaf(node):
        return F.lit(node.prediction())
    split = node.split()
    inside = features[split.featureIndex()] <= split.threshold()
    return F.when(inside, tree_value(node.leftChild(), features)).otherwise(tree_value(node.rightChild(), features))


def about(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """All rows, or an even share of about `most` of them chosen by a hash of `key`."""
    return rows.where(F.pmod(F.xxhash64(key), F.lit(max(1, -(-rows.count() // most)))) == 0)


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


