"""Connected components by repeated contraction of the edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perivox.session import discard, materialize, write_scratch


def _mix(node: Column) -> Column:
    """Another 64-bit number for every node, one to one.

    Three xor-shifts; a new order in every step keeps long chains short.
    """
    node = node.bitwiseXOR(F.shiftleft(node, 13))
    node = node.bitwiseXOR(F.shiftrightunsigned(node, 7))
    return node.bitwiseXOR(F.shiftleft(node, 17))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` holds pairs ``a``, ``b`` of longs in any order; pairs of a node
    with itself and repeated ones do no harm.  In each step every node merges
    into its smallest neighbour under a fresh mixing of the ids, and the pairs
    are rewritten in terms of what is left, until none remains.  Minima are
    combined before their shuffle, and no step gathers a node's neighbours.
    """
    steps: list[DataFrame] = []
    a, b = _mix(F.least("a", "b")), _mix(F.greatest("a", "b"))
    pairs, old = write_scratch(links.where("a != b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    while not pairs.isEmpty():
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("b")).select(
            "a", _mix(F.least("a", "b")).alias("to"))
        smallest = materialize(smallest, "merges")
        steps.append(smallest)
        left, right = (smallest.select(F.col("a").alias(side), F.col("to").alias(f"{side}_to"))
                       for side in ("a", "b"))
        rest = (pairs.join(left, "a").join(right, "b").where("a_to != b_to")
                .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                .distinct())
        pairs, new = write_scratch(rest, "links")
        discard(old)
        old = new
    discard(old)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("label", _mix(F.col("node")))
    for step in steps:
        # A node without a pair left keeps its number, mixed like the others.
        labels = labels.join(step.withColumnRenamed("a", "label"), "label", "left").select(
            "node", F.coalesce("to", _mix(F.col("label"))).alias("label"))
    # Written because both sides of the join read it: each would repeat all steps.
    labels = materialize(labels, "labels")
    first = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(first, "label").select("node", "component")
