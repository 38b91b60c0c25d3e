"""Monitoring summaries over the extraction outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _per_box(boxes: DataFrame, parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Per-box counts left-joined to every box, missing counts as 0."""
    out = boxes.select("box_id")
    for p in parts:
        out = out.join(p, "box_id", "left")
    return out.select("box_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in columns])


def box_run_summary(boxes: DataFrame, targets: DataFrame, point_features: DataFrame,
                    chunk_features: DataFrame, max_nm: float) -> DataFrame:
    """Start and finish counts of every box; 0 for a box without rows."""
    t = targets.groupBy("box_id").agg(F.count_distinct("root_id").alias("n_targets"))
    p = (point_features.groupBy("box_id")
         .agg(F.count_distinct("root_id").alias("n_found_roots"),
              F.count(F.lit(1)).alias("n_points"),
              F.count_if(F.col("distance_to_level2") <= F.lit(float(max_nm)))
              .alias("n_pooled_points")))
    c = (chunk_features.groupBy("box_id")
         .agg(F.count(F.lit(1)).alias("n_chunks"),
              F.count("pred_label").alias("n_labelled_chunks")))
    return _per_box(boxes, [t, p, c], ["n_targets", "n_found_roots", "n_points", "n_chunks",
                                       "n_labelled_chunks", "n_pooled_points"])


def points_without_chunk(box_points: DataFrame, box_chunks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Box points whose object has none of the ``box_chunks`` of that box.

    ``has_chunks_elsewhere`` tells whether the object has any chunk row.
    """
    anywhere = chunks.select("root_id").distinct().withColumn("has_chunks_elsewhere", F.lit(True))
    return (box_points.select("box_id", "point_id", "root_id")
            .join(box_chunks.select("box_id", "root_id"), ["box_id", "root_id"], "left_anti")
            .join(anywhere, "root_id", "left")
            .select("box_id", "point_id", "root_id",
                    F.coalesce("has_chunks_elsewhere", F.lit(False)).alias("has_chunks_elsewhere")))


def distance_histogram(point_features: DataFrame, bin_nm: float = 1000.0) -> DataFrame:
    """Box points per box and distance bin; points without a chunk: bin NULL."""
    b = F.floor(F.col("distance_to_level2") / F.lit(float(bin_nm))).cast("long")
    return (point_features.groupBy("box_id", b.alias("bin_index"))
            .agg(F.count(F.lit(1)).alias("n_points")))


def threshold_sensitivity(boxes: DataFrame, point_features: DataFrame,
                          thresholds: Sequence[int]) -> DataFrame:
    """Pooled points and labelled chunks per box for each pooling threshold.

    One pass: a chunk is labelled at a threshold when its closest point lies
    within it, so the nearest distance per chunk decides all thresholds.
    """
    d = F.col("distance_to_level2")
    per_chunk = (point_features.where(F.col("level2_id").isNotNull())
                 .groupBy("box_id", "level2_id").agg(F.min(d).alias("closest")))
    pts = point_features.groupBy("box_id").agg(
        *[F.count_if(d <= F.lit(float(t))).alias(f"p{i}") for i, t in enumerate(thresholds)])
    chk = per_chunk.groupBy("box_id").agg(
        *[F.count_if(F.col("closest") <= F.lit(float(t))).alias(f"c{i}")
          for i, t in enumerate(thresholds)])
    wide = boxes.select("box_id").join(pts, "box_id", "left").join(chk, "box_id", "left")
    rows = F.explode(F.array(*[
        F.struct(F.lit(int(t)).alias("threshold_nm"),
                 F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("long").alias("n_pooled_points"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("n_labelled_chunks"))
        for i, t in enumerate(thresholds)]))
    return wide.select("box_id", rows.alias("r")).select("box_id", "r.*")


def box_class_composition(boxes: DataFrame, classes: Sequence[str], point_features: DataFrame,
                          chunk_features: DataFrame) -> DataFrame:
    """Points and chunks per box and predicted class, zeros kept."""
    grid = boxes.select("box_id", F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    p = (point_features.where(F.col("pred_label").isNotNull())
         .groupBy("box_id", F.col("pred_label").alias("class")).agg(F.count(F.lit(1)).alias("n_points")))
    c = (chunk_features.where(F.col("pred_label").isNotNull())
         .groupBy("box_id", F.col("pred_label").alias("class")).agg(F.count(F.lit(1)).alias("n_chunks")))
    return (grid.join(p, ["box_id", "class"], "left").join(c, ["box_id", "class"], "left")
            .select("box_id", "class",
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    F.coalesce("n_chunks", F.lit(0)).cast("long").alias("n_chunks")))


def label_volume(chunk_features: DataFrame) -> DataFrame:
    """Labelled chunks, volume and area per box and label."""
    return (chunk_features.where(F.col("pred_label").isNotNull())
            .groupBy("box_id", F.col("pred_label").alias("label"))
            .agg(F.count(F.lit(1)).alias("n_chunks"),
                 F.coalesce(F.sum("size_nm3"), F.lit(0)).cast("long").alias("size_nm3"),
                 F.coalesce(F.sum("area_nm2"), F.lit(0)).cast("long").alias("area_nm2")))


def object_label_fractions(chunk_features: DataFrame) -> DataFrame:
    """Share of each object's labelled chunk volume per class, per box."""
    sums = (chunk_features.where(F.col("pred_label").isNotNull())
            .groupBy("box_id", "root_id", F.col("pred_label").alias("label"))
            .agg(F.coalesce(F.sum("size_nm3"), F.lit(0)).cast("long").alias("size_nm3")))
    total = F.sum("size_nm3").over(Window.partitionBy("box_id", "root_id"))
    return sums.withColumn("volume_fraction",
                           F.when(total != 0, F.col("size_nm3") / total))


def chunk_label_conflicts(chunk_features: DataFrame) -> DataFrame:
    """Chunks labelled in several boxes with more than one distinct label."""
    return (chunk_features.where(F.col("pred_label").isNotNull())
            .groupBy("level2_id")
            .agg(F.count(F.lit(1)).alias("n_boxes"),
                 F.array_sort(F.collect_set("pred_label")).alias("labels"))
            .where((F.col("n_boxes") >= 2) & (F.size("labels") >= 2)))


def distance_quantiles(point_features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of nearest-chunk distance."""
    d = F.col("distance_to_level2")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (point_features.where(d.isNotNull()).groupBy("box_id")
            .agg(F.count(F.lit(1)).alias("n_points"), q.alias("q"))
            .select("box_id", "n_points", F.col("q")[0].alias("p50_nm"),
                    F.col("q")[1].alias("p90_nm"), F.col("q")[2].alias("p99_nm")))


def approx_distinct_objects(box_pts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct objects and points per box."""
    return (box_pts.groupBy("box_id")
            .agg(F.approx_count_distinct("root_id", rsd).cast("double").alias("approx_n_objects"),
                 F.approx_count_distinct("point_id", rsd).cast("double").alias("approx_n_points")))


def multi_box_objects(box_pts: DataFrame) -> DataFrame:
    """Objects with box points in at least two boxes.

    Box points are unique per (box, point), so a point's box count comes from
    one grouping and the object totals from a second, without distinct
    aggregates over a possibly huge object.
    """
    per_point = box_pts.groupBy("root_id", "point_id").agg(F.count(F.lit(1)).alias("n"))
    per_box = box_pts.select("root_id", "box_id").distinct()
    rows = per_point.groupBy("root_id").agg(F.count(F.lit(1)).alias("n_points"),
                                            F.sum("n").cast("long").alias("n_point_rows"))
    boxes = per_box.groupBy("root_id").agg(F.count(F.lit(1)).alias("n_boxes"))
    return (boxes.where(F.col("n_boxes") >= 2).join(rows, "root_id")
            .select("root_id", "n_boxes", "n_point_rows", "n_points"))


def targets_without_points(target_pairs: DataFrame, roots: DataFrame, points: DataFrame) -> DataFrame:
    """Target pairs without a box point; flags objects with points anywhere."""
    anywhere = (points.where(F.col("root_id").isNotNull()).select("root_id").distinct()
                .withColumn("has_points_elsewhere", F.lit(True)))
    return (target_pairs.join(roots, ["box_id", "root_id"], "left_anti")
            .join(anywhere, "root_id", "left")
            .select("box_id", "root_id",
                    F.coalesce("has_points_elsewhere", F.lit(False)).alias("has_points_elsewhere")))


def stacked_points(points: DataFrame) -> DataFrame:
    """Positions where one object holds two or more distinct points."""
    located = (points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
               .select("point_id", "root_id", "x", "y", "z").dropDuplicates(["point_id"]))
    return (located.groupBy("root_id", "x", "y", "z").agg(F.count(F.lit(1)).alias("n_points"))
            .where(F.col("n_points") >= 2))
