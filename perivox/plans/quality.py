"""Input validation job: quarantine the set-aside rows and count them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perivox.operators.quality import count_by_reason, quarantine_rows
from perivox.session import scratch_path
from perivox.sources.tables import Tables


def write_quarantine(tables: Tables, path: str) -> DataFrame:
    """Write the set-aside rows, partitioned by table and reason; read them back."""
    rows = quarantine_rows(tables)
    rows.write.mode("overwrite").partitionBy("table_name", "reason").parquet(path)
    return tables.spark.read.schema(rows.schema).parquet(path)


def validate_input_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of set-aside input rows by table and reason.

    The rows themselves go to a quarantine table under the checkpoint root;
    the counts are read from it, so both always agree.
    """
    t = Tables(spark, folder)
    return count_by_reason(write_quarantine(t, scratch_path(spark, "quarantine")))


VALIDATE_INPUT_TABLES_SQL = """
WITH b AS (SELECT box_id FROM boxes),
c AS (
  SELECT 'targets' AS table_name, 'repeated_row' AS reason,
         (SELECT count(*) - count(DISTINCT (box_id, root_id)) FROM targets) AS n_rows
  UNION ALL SELECT 'points', 'repeated_row', (SELECT count(*) - count(DISTINCT point_id) FROM points)
  UNION ALL SELECT 'chunks', 'repeated_row', (SELECT count(*) - count(DISTINCT level2_id) FROM chunks)
  UNION ALL SELECT 'hierarchy', 'repeated_row',
         (SELECT count(*) - count(DISTINCT level2_id) FROM hierarchy)
  UNION ALL SELECT 'requests', 'repeated_row',
         (SELECT count(*) - count(DISTINCT request_id) FROM requests)
  UNION ALL SELECT 'targets', 'unknown_box',
         (SELECT count(*) FROM targets WHERE box_id NOT IN (SELECT box_id FROM b))
  UNION ALL SELECT 'requests', 'unknown_box',
         (SELECT count(*) FROM requests WHERE box_id NOT IN (SELECT box_id FROM b))
  UNION ALL SELECT 'points', 'null_position',
         (SELECT count(*) FROM points WHERE x IS NULL OR y IS NULL OR z IS NULL)
  UNION ALL SELECT 'chunks', 'null_position',
         (SELECT count(*) FROM chunks WHERE x IS NULL OR y IS NULL OR z IS NULL)
  UNION ALL SELECT 'points', 'bad_embedding',
         (SELECT count(*) FROM points WHERE embedding IS NULL OR len(embedding) <> 64
             OR list_count(embedding) <> len(embedding)
             OR list_bool_or(list_transform(embedding, lambda e: isnan(e)))))
SELECT table_name, reason, n_rows::BIGINT AS n_rows FROM c"""
