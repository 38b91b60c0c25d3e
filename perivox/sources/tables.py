"""Input tables: fixed schemas and a loader over a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOXES_SCHEMA = T.StructType([
    T.StructField("box_id", T.LongType()),
    T.StructField("box_name", T.StringType()),
    T.StructField("x_min", T.DoubleType()),
    T.StructField("y_min", T.DoubleType()),
    T.StructField("z_min", T.DoubleType()),
    T.StructField("x_max", T.DoubleType()),
    T.StructField("y_max", T.DoubleType()),
    T.StructField("z_max", T.DoubleType()),
])

TARGETS_SCHEMA = T.StructType([
    T.StructField("box_id", T.LongType()),
    T.StructField("root_id", T.LongType()),
])

POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("root_id", T.LongType()),
    T.StructField("source_root_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

CHUNKS_SCHEMA = T.StructType([
    T.StructField("root_id", T.LongType()),
    T.StructField("level2_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("size_nm3", T.LongType()),
    T.StructField("area_nm2", T.LongType()),
])

HIERARCHY_SCHEMA = T.StructType([
    T.StructField("level2_id", T.LongType()),
    T.StructField("level4_id", T.LongType()),
    T.StructField("level6_id", T.LongType()),
])

LINEAGE_SCHEMA = T.StructType([
    T.StructField("source_root_id", T.LongType()),
    T.StructField("source_version", T.IntegerType()),
    T.StructField("root_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("class_index", T.IntegerType()),
    T.StructField("class", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("box_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
])

POINT_LABELS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "boxes": BOXES_SCHEMA,
    "targets": TARGETS_SCHEMA,
    "points": POINTS_SCHEMA,
    "chunks": CHUNKS_SCHEMA,
    "hierarchy": HIERARCHY_SCHEMA,
    "lineage": LINEAGE_SCHEMA,
    "model": MODEL_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "point_labels": POINT_LABELS_SCHEMA,
    "delivered_targets": TARGETS_SCHEMA,
    "delivered_points": POINTS_SCHEMA,
    "delivered_chunks": CHUNKS_SCHEMA,
}


def _normalised(field: T.StructField) -> Column:
    """Column in its schema type.

    Columns are not wrapped in further expressions, so filters on them still
    reach the Parquet scan.  A NaN coordinate fails every in-box test and
    counts as a missing position in the nearest-chunk search.
    """
    return F.col(field.name).cast(field.dataType).alias(field.name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the schema columns of table ``name`` in their Spark types."""
    return df.select([_normalised(f) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the table's fixed schema.

    Giving the schema skips reading file footers to infer one, and makes a
    file that does not match fail instead of changing column types.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return conform(spark.read.schema(SCHEMAS[name]).parquet(path), name)


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"
