"""Chunk ancestry and the mixed-level node rollup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.config import RANDOM_VALUE_SEED
from perivox.functions.labels import argmax_label, count_column, one_hot, posterior_column, unit_hash
from perivox.operators.ranking import split_row_number
from perivox.session import materialize

LEVEL_ORDER = {"root": 0, "level6": 1, "level4": 2}


def distinct_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """One ancestry row per chunk (repeated rows are copies)."""
    return (hierarchy.where(F.col("level2_id").isNotNull())
            .dropDuplicates(["level2_id"]).select("level2_id", "level4_id", "level6_id"))


def attach_hierarchy(chunk_rows: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Chunks with their level-6 and level-4 ancestors (NULL without a row).

    The object id stays the chunk row's own ``root_id``.
    """
    return chunk_rows.join(distinct_hierarchy(hierarchy), "level2_id", "left")


def chunk_ancestors(box_chunks: DataFrame, hierarchy: DataFrame) -> DataFrame:
    return attach_hierarchy(box_chunks, hierarchy).select(
        "box_id", "root_id", "level6_id", "level4_id", "level2_id")


def chunks_missing_ancestry(chunks: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Distinct chunks without an ancestry row."""
    return (chunks.where(F.col("level2_id").isNotNull())
            .dropDuplicates(["level2_id"]).select("level2_id", "root_id")
            .join(distinct_hierarchy(hierarchy), "level2_id", "left_anti"))


def rollup_hierarchy(chunk_features: DataFrame, hierarchy: DataFrame,
                     classes: Sequence[str], seed: int = RANDOM_VALUE_SEED) -> DataFrame:
    """Per box, one row per object, level-6 node and level-4 node.

    Three grouping sets in one aggregation (one Expand, partial aggregation
    before the shuffle).  Sums of area, volume, pooled points and per-class
    chunk counts (missing values count 0); ``n_level2`` counts every chunk;
    posteriors are the unweighted mean of the chunk means, skipping chunks
    without pooled points; the label is their argmax.  Chunks without
    ancestry count only at the object level.  ``node_rank`` orders each box
    by level (root, level6, level4), then volume descending, then node id.
    """
    names = [posterior_column(c) for c in classes]
    rows = attach_hierarchy(chunk_features, hierarchy).withColumns(
        {count_column(c): one_hot(F.col("pred_label"), c).cast("long") for c in classes})
    keys = ["root_id", "level6_id", "level4_id"]
    aggs = [
        F.coalesce(F.sum("area_nm2"), F.lit(0)).cast("double").alias("area_nm2"),
        F.coalesce(F.sum("size_nm3"), F.lit(0)).cast("double").alias("size_nm3"),
        F.coalesce(F.sum("n_embedding_pts"), F.lit(0)).cast("long").alias("n_embedding_pts"),
        *[F.coalesce(F.sum(count_column(c)), F.lit(0)).cast("long").alias(count_column(c))
          for c in classes],
        *[F.avg(F.col(n)).alias(n) for n in names],
        F.count(F.lit(1)).alias("n_level2"),
        F.grouping("root_id").alias("__g_root"),
        F.grouping("level6_id").alias("__g_l6"),
    ]
    sets = [["box_id", k] for k in keys]
    nodes = rows.groupingSets(sets, "box_id", *keys).agg(*aggs)
    level = (F.when(F.col("__g_root") == 0, F.lit("root"))
             .when(F.col("__g_l6") == 0, F.lit("level6")).otherwise(F.lit("level4")))
    node_id = (F.when(F.col("__g_root") == 0, F.col("root_id"))
               .when(F.col("__g_l6") == 0, F.col("level6_id")).otherwise(F.col("level4_id")))
    nodes = (nodes.withColumns({"level": level, "node_id": node_id})
             .where(F.col("node_id").isNotNull())
             .withColumn("label", argmax_label([F.col(n) for n in names], classes))
             .withColumn("random", unit_hash(seed, F.col("box_id"), F.col("level"), F.col("node_id")))
             .withColumn("__level_order", F.when(F.col("level") == "root", 0)
                         .when(F.col("level") == "level6", 1).otherwise(2)))
    # The ranking reads the nodes three times; write them once instead of
    # recomputing the rollup for each read.
    nodes = materialize(nodes, "node-rollup")
    nodes = split_row_number(nodes, ["box_id"], ["__level_order"], "size_nm3", True,
                             ["node_id"], "node_rank")
    return nodes.select("box_id", "level", "node_id", "area_nm2", "size_nm3", "n_embedding_pts",
                        *[count_column(c) for c in classes], *names, "n_level2", "random",
                        "label", "node_rank")
