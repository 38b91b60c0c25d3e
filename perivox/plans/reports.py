"""Monitoring and quality reports built on the feature extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.config import POOLING_THRESHOLD_NM
from perivox.operators import summaries as S
from perivox.operators.boxes import targets_for_boxes
from perivox.operators.nearest import nearest
from perivox.plans.extraction import (
    BOX_POINTS_CTE,
    CHUNK_FEATURES_CTE,
    NEAREST_CTE,
    FeatureExtraction,
)
from perivox.sources.tables import Tables

SENSITIVITY_THRESHOLDS_NM = (1000, 2500, 5000, 10000)


def _ex(spark: SparkSession, folder: str) -> FeatureExtraction:
    return FeatureExtraction.from_tables(Tables(spark, folder))


def _box_points(spark: SparkSession, folder: str) -> DataFrame:
    return _ex(spark, folder).box_points(scored=False).drop("embedding")


def box_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Targets, found objects, points, chunks and labelled chunks per box."""
    ex = _ex(spark, folder)
    return S.box_run_summary(ex.boxes, ex.targets, ex.point_features, ex.chunk_features,
                             ex.threshold_nm)


def points_without_chunk(spark: SparkSession, folder: str) -> DataFrame:
    """Box points whose object has no chunk in that box."""
    ex = _ex(spark, folder)
    return S.points_without_chunk(ex.box_points(), ex.target_chunks, ex.chunks)


def distance_histogram_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box points per 1,000 nm bin of nearest-chunk distance."""
    return S.distance_histogram(_ex(spark, folder).point_distances, 1000.0)


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled points and labelled chunks per box at several thresholds."""
    ex = _ex(spark, folder)
    return S.threshold_sensitivity(ex.boxes, ex.point_distances, SENSITIVITY_THRESHOLDS_NM)


def box_class_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Points and chunks per box and predicted class."""
    ex = _ex(spark, folder)
    return S.box_class_composition(ex.boxes, ex.classes, ex.point_features, ex.chunk_features)


def label_volume_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks, volume and area per box and chunk label."""
    return S.label_volume(_ex(spark, folder).chunk_features)


def object_label_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled chunk volume per class, per box and object."""
    return S.object_label_fractions(_ex(spark, folder).chunk_features)


def chunk_label_conflicts_across_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks that overlapping boxes label differently."""
    return S.chunk_label_conflicts(_ex(spark, folder).chunk_features)


def approx_distance_quantiles_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distance percentiles (50, 90, 99) per box."""
    return S.distance_quantiles(_ex(spark, folder).point_distances)


def approx_distinct_objects_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog counts of distinct objects and points per box."""
    return S.approx_distinct_objects(_box_points(spark, folder))


def multi_box_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose points fall in two or more boxes."""
    return S.multi_box_objects(_box_points(spark, folder))


def targets_without_points(spark: SparkSession, folder: str) -> DataFrame:
    """Target objects for which a box returned no points."""
    ex = _ex(spark, folder)
    pairs = targets_for_boxes(ex.targets, ex.boxes)
    return S.targets_without_points(pairs, ex.found_roots, ex.points)


def stacked_points_report(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of an object held by several distinct points."""
    return S.stacked_points(Tables(spark, folder).points)


def nearest_chunk_any_object(spark: SparkSession, folder: str,
                             initial_edge: float = 2000.0) -> DataFrame:
    """Every located point's nearest chunk of any object, ignoring boxes."""
    t = Tables(spark, folder)
    pts = (t.points.select("point_id", "root_id", "x", "y", "z")
           .where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
           .dropDuplicates(["point_id"]))
    chunks = (t.chunks.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
              .select("level2_id", F.col("root_id").alias("chunk_root_id"), "x", "y", "z")
              .dropDuplicates(["level2_id"]))
    matched = nearest(pts, chunks, "point_id", "level2_id", keys=(),
                      distance_col="distance", initial_edge=initial_edge)
    roots = chunks.select("level2_id", "chunk_root_id")
    return (matched.join(roots, "level2_id", "left")
            .select("point_id", "level2_id", "chunk_root_id", "distance",
                    (F.col("chunk_root_id") == F.col("root_id")).alias("same_object")))


# SQL statements of the results (DuckDB), built on the brute-force extraction SQL.

BOX_RUN_SUMMARY_SQL = "WITH " + CHUNK_FEATURES_CTE + """
SELECT b.box_id,
       coalesce((SELECT count(DISTINCT root_id) FROM targets t WHERE t.box_id = b.box_id), 0) AS n_targets,
       coalesce((SELECT count(DISTINCT root_id) FROM point_features p WHERE p.box_id = b.box_id), 0)
         AS n_found_roots,
       coalesce((SELECT count(*) FROM point_features p WHERE p.box_id = b.box_id), 0) AS n_points,
       coalesce((SELECT count(*) FROM chunk_features c WHERE c.box_id = b.box_id), 0) AS n_chunks,
       coalesce((SELECT count(pred_label) FROM chunk_features c WHERE c.box_id = b.box_id), 0)
         AS n_labelled_chunks,
       coalesce((SELECT count(*) FROM point_features p
                 WHERE p.box_id = b.box_id AND p.distance_to_level2 <= 5000), 0) AS n_pooled_points
FROM boxes b"""

POINTS_WITHOUT_CHUNK_SQL = "WITH " + NEAREST_CTE + """
SELECT bp.box_id, bp.point_id, bp.root_id,
       bp.root_id IN (SELECT root_id FROM chunks) AS has_chunks_elsewhere
FROM box_points bp
WHERE NOT EXISTS (SELECT 1 FROM box_chunks c WHERE c.box_id = bp.box_id AND c.root_id = bp.root_id)"""

DISTANCE_HISTOGRAM_PER_BOX_SQL = "WITH " + NEAREST_CTE + """
SELECT bp.box_id, floor(n.distance_to_level2 / 1000)::BIGINT AS bin_index, count(*) AS n_points
FROM box_points bp LEFT JOIN nearest n ON n.box_id = bp.box_id AND n.point_id = bp.point_id
GROUP BY bp.box_id, floor(n.distance_to_level2 / 1000)::BIGINT"""

THRESHOLD_SENSITIVITY_SQL = "WITH " + NEAREST_CTE + """,
th AS (SELECT unnest([1000, 2500, 5000, 10000]) AS threshold_nm)
SELECT b.box_id, th.threshold_nm::INTEGER AS threshold_nm,
       (SELECT count(*) FROM nearest n WHERE n.box_id = b.box_id
          AND n.distance_to_level2 <= th.threshold_nm) AS n_pooled_points,
       (SELECT count(DISTINCT n.level2_id) FROM nearest n WHERE n.box_id = b.box_id
          AND n.distance_to_level2 <= th.threshold_nm) AS n_labelled_chunks
FROM boxes b CROSS JOIN th"""

BOX_CLASS_COMPOSITION_SQL = "WITH " + CHUNK_FEATURES_CTE + """,
cls AS (SELECT class FROM model)
SELECT b.box_id, cls.class,
       (SELECT count(*) FROM point_features p WHERE p.box_id = b.box_id AND p.pred_label = cls.class)
         AS n_points,
       (SELECT count(*) FROM chunk_features c WHERE c.box_id = b.box_id AND c.pred_label = cls.class)
         AS n_chunks
FROM boxes b CROSS JOIN cls"""

LABEL_VOLUME_PER_BOX_SQL = "WITH " + CHUNK_FEATURES_CTE + """
SELECT box_id, pred_label AS label, count(*) AS n_chunks,
       coalesce(sum(size_nm3), 0)::BIGINT AS size_nm3, coalesce(sum(area_nm2), 0)::BIGINT AS area_nm2
FROM chunk_features WHERE pred_label IS NOT NULL GROUP BY box_id, pred_label"""

OBJECT_LABEL_FRACTIONS_SQL = "WITH " + CHUNK_FEATURES_CTE + """,
s AS (
  SELECT box_id, root_id, pred_label AS label, coalesce(sum(size_nm3), 0)::BIGINT AS size_nm3
  FROM chunk_features WHERE pred_label IS NOT NULL GROUP BY box_id, root_id, pred_label)
SELECT box_id, root_id, label, size_nm3,
       CASE WHEN sum(size_nm3) OVER (PARTITION BY box_id, root_id) <> 0
            THEN size_nm3 / sum(size_nm3) OVER (PARTITION BY box_id, root_id) END AS volume_fraction
FROM s"""

CHUNK_LABEL_CONFLICTS_ACROSS_BOXES_SQL = "WITH " + CHUNK_FEATURES_CTE + """
SELECT level2_id, count(*) AS n_boxes, list_sort(list_distinct(list(pred_label))) AS labels
FROM chunk_features WHERE pred_label IS NOT NULL
GROUP BY level2_id HAVING count(*) >= 2 AND count(DISTINCT pred_label) >= 2"""

MULTI_BOX_OBJECTS_SQL = "WITH " + BOX_POINTS_CTE + """
SELECT root_id, count(DISTINCT box_id) AS n_boxes, count(*) AS n_point_rows,
       count(DISTINCT point_id) AS n_points
FROM box_points GROUP BY root_id HAVING count(DISTINCT box_id) >= 2"""

TARGETS_WITHOUT_POINTS_SQL = "WITH " + BOX_POINTS_CTE + """
SELECT DISTINCT t.box_id, t.root_id,
       t.root_id IN (SELECT root_id FROM points WHERE root_id IS NOT NULL) AS has_points_elsewhere
FROM targets t
WHERE t.box_id IN (SELECT box_id FROM boxes)
  AND NOT EXISTS (SELECT 1 FROM found_roots f WHERE f.box_id = t.box_id AND f.root_id = t.root_id)"""

STACKED_POINTS_REPORT_SQL = """
WITH p AS (
  SELECT DISTINCT ON (point_id) point_id, root_id, x, y, z FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)
SELECT root_id, x, y, z, count(*) AS n_points FROM p GROUP BY root_id, x, y, z HAVING count(*) >= 2"""

NEAREST_CHUNK_ANY_OBJECT_SQL = """
WITH p AS (
  SELECT DISTINCT ON (point_id) point_id, root_id, x, y, z FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
c AS (
  SELECT DISTINCT ON (level2_id) level2_id, root_id, x, y, z FROM chunks
  WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL),
pairs AS (
  SELECT p.point_id, p.root_id, c.level2_id, c.root_id AS chunk_root_id,
         (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) + (p.z - c.z) * (p.z - c.z) AS d2,
         row_number() OVER (PARTITION BY p.point_id ORDER BY
           (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) + (p.z - c.z) * (p.z - c.z),
           c.level2_id) AS rn
  FROM p CROSS JOIN c)
SELECT point_id, level2_id, chunk_root_id, sqrt(d2) AS distance, chunk_root_id = root_id AS same_object
FROM pairs WHERE rn = 1"""
