"""Jobs over the control tables: boxes, targets and the work queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.config import DEFAULT_RESOLUTION, TRIAL_TARGETS
from perivox.operators import boxes as B
from perivox.sources.tables import Tables

# Box ids looked up by the lookup job; ids without a box give no row.
LOOKUP_BOX_IDS = (0, 7, 22, 977)


def snap_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Every box with its bounds snapped to the voxel grid."""
    return B.snap_boxes(Tables(spark, folder).boxes, DEFAULT_RESOLUTION)


def box_corners(spark: SparkSession, folder: str) -> DataFrame:
    """Corner vectors of the original bounds, for drawing boxes."""
    return B.box_corners(Tables(spark, folder).boxes)


def select_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Name and bounds of a fixed list of box ids."""
    return B.select_boxes(Tables(spark, folder).boxes, LOOKUP_BOX_IDS)


def targets_for_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct target objects of every existing box."""
    t = Tables(spark, folder)
    return B.targets_for_boxes(t.targets, t.boxes)


def limit_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Trial mode: the first 50 targets of each box by object id."""
    t = Tables(spark, folder)
    return B.limit_targets(t.targets, t.boxes, TRIAL_TARGETS)


def box_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct target objects per box, 0 when none."""
    t = Tables(spark, folder)
    return B.box_target_counts(t.targets, t.boxes)


def box_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of boxes whose snapped regions overlap, with the shared volume."""
    return B.box_overlap_pairs(B.snap_boxes(Tables(spark, folder).boxes, DEFAULT_RESOLUTION))


SNAP_BOXES_SQL = """
SELECT box_id, box_name,
       trunc(x_min / 8.0) * 8.0 AS x_min, trunc(y_min / 8.0) * 8.0 AS y_min,
       trunc(z_min / 40.0) * 40.0 AS z_min,
       trunc(x_max / 8.0) * 8.0 AS x_max, trunc(y_max / 8.0) * 8.0 AS y_max,
       trunc(z_max / 40.0) * 40.0 AS z_max
FROM boxes"""

BOX_CORNERS_SQL = """
SELECT box_id, [x_min, y_min, z_min] AS corner_min, [x_max, y_max, z_max] AS corner_max
FROM boxes"""

SELECT_BOXES_SQL = """
SELECT * FROM boxes WHERE box_id IN (0, 7, 22, 977)"""

TARGETS_FOR_BOXES_SQL = """
SELECT DISTINCT t.box_id, t.root_id FROM targets t
WHERE t.box_id IN (SELECT box_id FROM boxes)"""

LIMIT_TARGETS_SQL = """
SELECT box_id, root_id, target_rank::INTEGER AS target_rank FROM (
  SELECT box_id, root_id, row_number() OVER (PARTITION BY box_id ORDER BY root_id) AS target_rank
  FROM (""" + TARGETS_FOR_BOXES_SQL + """)) WHERE target_rank <= 50"""

BOX_TARGET_COUNTS_SQL = """
SELECT b.box_id, count(DISTINCT t.root_id) AS n_targets
FROM boxes b LEFT JOIN targets t ON t.box_id = b.box_id GROUP BY b.box_id"""

BOX_OVERLAP_PAIRS_SQL = "WITH s AS (" + SNAP_BOXES_SQL + """),
o AS (
  SELECT a.box_id AS box_a, b.box_id AS box_b,
         least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min) AS lx,
         least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min) AS ly,
         least(a.z_max, b.z_max) - greatest(a.z_min, b.z_min) AS lz
  FROM s a JOIN s b ON a.box_id < b.box_id)
SELECT box_a, box_b, lx * ly * lz AS overlap_nm3 FROM o WHERE lx > 0 AND ly > 0 AND lz > 0"""
