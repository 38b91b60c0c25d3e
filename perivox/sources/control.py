"""Control tables (boxes, targets) from headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perivox.sources.tables import BOXES_SCHEMA

# Targets exports list the object first, then its box.
TARGETS_CSV_SCHEMA = T.StructType([
    T.StructField("root_id", T.LongType()),
    T.StructField("box_id", T.LongType()),
])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV read with a fixed schema (no inference, strict types)."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .csv(path))


def read_boxes_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, BOXES_SCHEMA)


def read_targets_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, TARGETS_CSV_SCHEMA).select("box_id", "root_id")


def load_control_tables(boxes: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid distinct targets with their box, and the count of rejected rows.

    Returns ``(targets_with_boxes, rejects)``: one row per distinct
    (box_id, root_id) whose box exists, with the box's name and bounds; and
    a one-row count of the target rows naming an unknown box.
    """
    valid = targets.where(F.col("box_id").isNotNull() & F.col("root_id").isNotNull())
    joined = valid.distinct().join(boxes, "box_id")
    rejects = (valid.join(boxes.select("box_id"), "box_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("n_rejected_rows")))
    cols = ["box_id", "root_id", "box_name", "x_min", "y_min", "z_min", "x_max", "y_max", "z_max"]
    return joined.select(*cols), rejects
