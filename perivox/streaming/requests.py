"""The request queue read as a stream.

Requests arrive as Parquet files in a folder.  A stream of them is
de-duplicated by ``request_id`` (redelivered copies are identical) with
Spark's state store, so a copy arriving any time later is still dropped and
late requests are never lost.  State and progress live in the checkpoint
location: a stopped query restarted on the same location resumes where it
left off, neither dropping nor repeating a request.

The de-duplication state holds one key per distinct request; the request
queue is a control stream (one row per box request), so this stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.sources.tables import REQUESTS_SCHEMA


def read_request_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the request files in folder ``path``.

    ``file_glob`` restricts the files read (e.g. one table's file in a folder
    of several tables).
    """
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_requests(stream: DataFrame) -> DataFrame:
    """Each request once; identical redelivered copies are dropped."""
    return stream.dropDuplicates(["request_id"])


def utc_day(ts: str, session_tz: str) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), session_tz))


def run_request_dedup(spark: SparkSession, requests_path: str, boxes: DataFrame,
                      output_path: str, checkpoint_path: str, file_glob: str | None = None) -> DataFrame:
    """Append each distinct request once to ``output_path``; return the table.

    ``known_box`` tells whether the request names an existing box (a
    stream-static join with the box table).
    """
    known = boxes.select("box_id").distinct().withColumn("known_box", F.lit(True))
    out = (distinct_requests(read_request_stream(spark, requests_path, file_glob))
           .join(known, "box_id", "left")
           .select("request_id", "box_id", "requested_at", "attempt",
                   F.coalesce("known_box", F.lit(False)).alias("known_box")))
    query = (out.writeStream.format("parquet").option("path", output_path)
             .option("checkpointLocation", checkpoint_path)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(out.schema).parquet(output_path)


def _complete_to_table(agg: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Run a streaming aggregation; every batch rewrites the full result."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_queue_state(spark: SparkSession, requests_path: str, output_path: str,
                    checkpoint_path: str, file_glob: str | None = None) -> DataFrame:
    """Per box: distinct requests, first and last request time, highest attempt."""
    agg = (distinct_requests(read_request_stream(spark, requests_path, file_glob))
           .groupBy("box_id")
           .agg(F.count(F.lit(1)).alias("n_requests"),
                F.min("requested_at").alias("first_requested_at"),
                F.max("requested_at").alias("last_requested_at"),
                F.max("attempt").alias("max_attempt")))
    _complete_to_table(agg, output_path, checkpoint_path)
    return spark.read.parquet(output_path)


def run_daily_requests(spark: SparkSession, requests_path: str, output_path: str,
                       checkpoint_path: str, file_glob: str | None = None) -> DataFrame:
    """Distinct requests per box and UTC day of request (event time).

    Without a watermark no group is ever closed, so a request however late
    is counted in the day it was made.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    agg = (distinct_requests(read_request_stream(spark, requests_path, file_glob))
           .groupBy("box_id", utc_day("requested_at", tz).alias("day"))
           .agg(F.count(F.lit(1)).alias("n_requests")))
    _complete_to_table(agg, output_path, checkpoint_path)
    return spark.read.parquet(output_path)
