"""Storing the large tables by position and reading boxes back from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.operators.boxes import snap_boxes
from perivox.plans.extraction import SNAPPED_BOXES_CTE
from perivox.session import scratch_path
from perivox.sources.by_position import PositionStore
from perivox.sources.tables import Tables


def store_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Points and chunks in every box, read from copies stored by position, and the point rows opened."""
    tables = Tables(spark, folder)
    boxes = snap_boxes(tables.boxes)
    points = PositionStore(spark, scratch_path(spark, "points-by-position"))
    chunks = PositionStore(spark, scratch_path(spark, "chunks-by-position"))
    points.write(tables.points, "point_id")
    chunks.write(tables.chunks, "level2_id")
    counts = [
        points.read_boxes(boxes).groupBy("box_id").agg(F.count(F.lit(1)).alias("n_points")),
        chunks.read_boxes(boxes).groupBy("box_id").agg(F.count(F.lit(1)).alias("n_chunks")),
        points.parts_of(boxes).groupBy("box_id").agg(F.sum("n_rows").alias("n_points_read"))]
    result = boxes.select("box_id")
    for count in counts:
        result = result.join(count, "box_id", "left")
    return result.fillna(0)


BOX_CONTENT_SQL = "WITH " + SNAPPED_BOXES_CTE + """
SELECT b.box_id,
       (SELECT count(DISTINCT point_id) FROM points p WHERE p.x >= b.x_min AND p.x < b.x_max
          AND p.y >= b.y_min AND p.y < b.y_max AND p.z >= b.z_min AND p.z < b.z_max) AS n_points,
       (SELECT count(DISTINCT level2_id) FROM chunks c WHERE c.x >= b.x_min AND c.x < b.x_max
          AND c.y >= b.y_min AND c.y < b.y_max AND c.z >= b.z_min AND c.z < b.z_max) AS n_chunks
FROM snapped_boxes b"""
