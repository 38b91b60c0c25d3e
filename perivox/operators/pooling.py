"""Per-chunk pooling of point predictions and per-object summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.functions.labels import argmax_label, posterior_column

CHUNK_KEY = ["box_id", "root_id", "level2_id"]
# Posteriors as they are summed: far finer than a double near one, with room for 10^12 points.
EXACT = "decimal(28,26)"


def within_distance(point_features: DataFrame, max_nm: float,
                    distance_col: str = "distance_to_level2") -> DataFrame:
    """Points at distance <= ``max_nm`` from their chunk (inclusive)."""
    return point_features.where(F.col(distance_col) <= F.lit(float(max_nm)))


def pooled_sums(point_features: DataFrame, classes: Sequence[str], max_nm: float) -> DataFrame:
    """Point counts and posterior sums of each chunk's pooled points.

    ``n_scored`` counts the points with posteriors and ``n_nan`` those whose
    posteriors are NaN, which have no part in the sums.  Sums are decimals:
    they come out the same in any order of adding, and points can be taken
    out again (:func:`update_sums`).  Partial aggregation runs before the
    shuffle, so one row per chunk and map task crosses the network.
    """
    names = [posterior_column(c) for c in classes]
    invalid = reduce(or_, [F.isnan(n) for n in names])
    scored = reduce(or_, [F.col(n).isNotNull() for n in names])
    return (within_distance(point_features, max_nm)
            .groupBy(*CHUNK_KEY)
            .agg(F.count(F.lit(1)).alias("n_embedding_pts"),
                 F.count_if(scored).alias("n_scored"), F.count_if(invalid).alias("n_nan"),
                 *[F.sum(F.when(~F.isnan(n), F.col(n).cast(EXACT))).alias(n) for n in names]))


def update_sums(sums: DataFrame, added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``sums`` with those of new points added and those of points that left taken out.

    The result equals the sums of all present points; chunks without any drop out.
    """
    totals = [c for c in sums.columns if c not in CHUNK_KEY]
    less = withdrawn.select(*CHUNK_KEY, *[F.negative(c).alias(c) for c in totals])
    return (sums.unionByName(added).unionByName(less).groupBy(*CHUNK_KEY)
            .agg(*[F.sum(c).alias(c) for c in totals]).where("n_embedding_pts > 0"))


def means_of_sums(sums: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count, mean posteriors and label of each chunk of :func:`pooled_sums`.

    The label is the argmax of the means (a soft vote), the first class
    winning a tie.
    """
    names = [posterior_column(c) for c in classes]
    means = [F.when(F.col("n_nan") > 0, F.lit(float("nan")))
             .otherwise(F.col(n).cast("double") / F.nullif("n_scored", F.lit(0))).alias(n) for n in names]
    return (sums.select(*CHUNK_KEY, "n_embedding_pts", *means)
            .withColumn("pred_label", argmax_label([F.col(n) for n in names], classes)))


def pool_posteriors(point_features: DataFrame, classes: Sequence[str],
                    max_nm: float) -> DataFrame:
    """Count, unweighted mean posteriors and label of the pooled points of each chunk."""
    return means_of_sums(pooled_sums(point_features, classes, max_nm), classes)


def attach_chunk_predictions(box_chunks: DataFrame, pooled: DataFrame) -> DataFrame:
    """Every box chunk with its pooled count, means and label.

    A chunk without a pooled point keeps its row with NULL in all of them,
    the count included.
    """
    return box_chunks.join(pooled, CHUNK_KEY, "left")


def root_summary(box_chunks: DataFrame, box_points: DataFrame) -> DataFrame:
    """Per box and object with box chunks: volume, chunk count, point count.

    The point count is of all box points of the object, before any distance
    filter; objects with points but no box chunk are absent.
    """
    sizes = (box_chunks.groupBy("box_id", "root_id")
             .agg(F.coalesce(F.sum("size_nm3"), F.lit(0)).cast("long").alias("approx_size_in_box"),
                  F.count(F.lit(1)).alias("n_level2_ids")))
    counts = (box_points.groupBy("box_id", "root_id")
              .agg(F.count(F.lit(1)).alias("n_embedding_pts")))
    return (sizes.join(counts, ["box_id", "root_id"], "left")
            .select("box_id", "root_id", "approx_size_in_box", "n_level2_ids",
                    F.coalesce("n_embedding_pts", F.lit(0)).cast("long").alias("n_embedding_pts")))


def root_summary_from_counts(box_chunks: DataFrame, counts: DataFrame) -> DataFrame:
    """As :func:`root_summary`, from point counts per (box_id, root_id).

    Chunks of objects without a count row (no box points) drop out in the
    join, so ``box_chunks`` may also hold such objects' chunks.
    """
    return (box_chunks.join(counts, ["box_id", "root_id"])
            .groupBy("box_id", "root_id")
            .agg(F.coalesce(F.sum("size_nm3"), F.lit(0)).cast("long").alias("approx_size_in_box"),
                 F.count(F.lit(1)).alias("n_level2_ids"),
                 F.first("n_embedding_pts").cast("long").alias("n_embedding_pts")))
