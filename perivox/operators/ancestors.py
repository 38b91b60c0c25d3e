"""Ancestors at any levels of a hierarchy that is given as parent links.

Every node points at the highest ancestor known so far that is not above the
level asked for.  Each step replaces that pointer by the pointer of the node
it leads to, so the distance covered doubles and the number of joins grows
with the logarithm of the depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from perivox.session import discard, write_scratch


def ancestors_at_levels(links: DataFrame, levels: Sequence[int]) -> DataFrame:
    """The ancestor of every node at each of ``levels``, where it has one there.

    ``links`` hold ``level, node_id, parent_level, parent_id``; ids need to be
    unique within their level only, and a parent may lie several levels up.
    Links that do not lead upwards are ignored, so the search always ends.  Of
    several parents of a node the one at the lowest level with the lowest id
    counts.  Returns ``node_level, node_id, level, ancestor_id``.
    """
    parents = (links.where(F.col("parent_level") > F.col("level"))
               .groupBy(F.col("level").alias("node_level"), "node_id")
               .agg(F.min(F.struct("parent_level", "parent_id")).alias("up")))
    wanted = F.array(*[F.lit(int(level)) for level in sorted(set(levels))])
    pointers = (parents.withColumn("level", F.explode(wanted))
                .where(F.col("up.parent_level") <= F.col("level"))
                .select("node_level", "node_id", "level", F.col("up.parent_level").alias("at_level"),
                        F.col("up.parent_id").alias("ancestor_id")))
    pointers, folder = write_scratch(pointers, "ancestor-pointers")
    moved = True
    while moved:
        onward = pointers.select(
            F.col("node_level").alias("at_level"), F.col("node_id").alias("ancestor_id"), "level",
            F.col("at_level").alias("next_level"), F.col("ancestor_id").alias("next_id"))
        progress = Observation("ancestors")
        step = (pointers.join(onward, ["at_level", "ancestor_id", "level"], "left")
                .observe(progress, F.count("next_level").alias("moved"))
                .select("node_level", "node_id", "level",
                        F.coalesce("next_level", "at_level").alias("at_level"),
                        F.coalesce("next_id", "ancestor_id").alias("ancestor_id")))
        before = folder
        pointers, folder = write_scratch(step, "ancestor-pointers")
        discard(before)
        moved = progress.get["moved"] > 0
    return (pointers.where(F.col("at_level") == F.col("level"))
            .select("node_level", "node_id", "level", "ancestor_id"))


def chunk_ancestors_at_levels(links: DataFrame, levels: Sequence[int],
                              chunk_level: int = 2) -> DataFrame:
    """Each chunk's ancestor at each level, told by the chunks below that ancestor.

    ``first_level2_id`` is the lowest chunk id below the ancestor and
    ``n_level2`` the number of chunks there, the chunk itself included.
    """
    found = (ancestors_at_levels(links, levels).where(F.col("node_level") == chunk_level)
             .withColumnRenamed("node_id", "level2_id"))
    below = found.groupBy("level", "ancestor_id").agg(
        F.min("level2_id").alias("first_level2_id"), F.count(F.lit(1)).alias("n_level2"))
    return (found.join(below, ["level", "ancestor_id"])
            .select("level2_id", "level", "ancestor_id", "first_level2_id", "n_level2"))
