"""Input checks: rows the jobs set aside or collapse, with a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perivox.config import EMBEDDING_COMPONENTS

# (table, reason) pairs that are always reported, zero counts included.
CHECKS: tuple[tuple[str, str], ...] = (
    ("targets", "repeated_row"), ("points", "repeated_row"), ("chunks", "repeated_row"),
    ("hierarchy", "repeated_row"), ("requests", "repeated_row"),
    ("targets", "unknown_box"), ("requests", "unknown_box"),
    ("points", "null_position"), ("chunks", "null_position"),
    ("points", "bad_embedding"),
)

# Columns identifying a row's copies: the tables' promise is that rows equal in
# these columns are identical, so the extra copies are the repeated rows.
COPY_KEYS: dict[str, list[str]] = {
    "targets": ["box_id", "root_id"],
    "points": ["point_id"],
    "chunks": ["level2_id"],
    "hierarchy": ["level2_id"],
    "requests": ["request_id"],
}


def _tagged(df: DataFrame, table: str, reason: str, condition: Column) -> DataFrame:
    return df.where(condition).select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
                                      F.to_json(F.struct(*df.columns)).alias("row_json"))


def _repeats(df: DataFrame, table: str) -> DataFrame:
    """Every copy beyond the first of rows equal in the table's copy key.

    Keys held more than once are found with a narrow aggregation first, so
    only the rows of those keys are shuffled with their full contents.
    """
    keys = COPY_KEYS[table]
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(*keys))
    w = Window.partitionBy(*keys).orderBy(*[F.col(k) for k in keys])
    extra = (df.join(repeated, keys, "left_semi").withColumn("__copy", F.row_number().over(w))
             .where(F.col("__copy") > 1).drop("__copy"))
    return _tagged(extra, table, "repeated_row", F.lit(True))


def _unknown_box(df: DataFrame, table: str, boxes: DataFrame) -> DataFrame:
    return _tagged(df.join(boxes.select("box_id"), "box_id", "left_anti"), table, "unknown_box",
                   F.lit(True))


def _null_position(df: DataFrame, table: str) -> Column:
    return _tagged(df, table, "null_position",
                   F.col("x").isNull() | F.col("y").isNull() | F.col("z").isNull())


def quarantine_rows(tables, components: int = EMBEDDING_COMPONENTS) -> DataFrame:
    """All set-aside input rows: ``table_name``, ``reason`` and the row as JSON."""
    e = F.col("embedding")
    bad_embedding = (e.isNull() | (F.size(e) != components)
                     | F.exists(e, lambda v: v.isNull() | F.isnan(v)))
    parts = [_repeats(getattr(tables, t), t) for t in COPY_KEYS]
    parts += [_unknown_box(tables.targets, "targets", tables.boxes),
              _unknown_box(tables.requests, "requests", tables.boxes),
              _null_position(tables.points, "points"), _null_position(tables.chunks, "chunks"),
              _tagged(tables.points, "points", "bad_embedding", bad_embedding)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_by_reason(quarantine: DataFrame) -> DataFrame:
    """Rows per (table_name, reason), with every check listed, zeros included."""
    spark = quarantine.sparkSession
    checks = spark.createDataFrame(list(CHECKS), "table_name string, reason string")
    counts = quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    return (checks.join(counts, ["table_name", "reason"], "left")
            .select("table_name", "reason", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
