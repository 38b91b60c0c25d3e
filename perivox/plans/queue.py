"""Work-queue jobs: submitting boxes and following the request stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perivox.plans.reports import BOX_RUN_SUMMARY_SQL
from perivox.session import scratch_path
from perivox.sources.tables import Tables
from perivox.streaming import requests as RS


def enqueue_boxes(boxes: DataFrame, queue_path: str, attempt: int = 1) -> DataFrame:
    """Append one extraction request per box to the queue folder.

    Rows have the request schema plus ``box_name``; ``request_id`` is a
    hash of the box and this submission, so a retried write of the same
    submission produces the same ids.  Returns the submitted rows.
    """
    submission = uuid.uuid4().hex
    rows = (boxes.select("box_id", "box_name")
            .withColumn("request_id", F.abs(F.xxhash64(F.lit(submission), F.col("box_id"))))
            .withColumn("requested_at", F.current_timestamp())
            .withColumn("enqueued_at", F.current_timestamp())
            .withColumn("attempt", F.lit(int(attempt)))
            .withColumn("submission", F.lit(submission)))
    rows.write.mode("append").partitionBy("submission").parquet(queue_path)
    spark = boxes.sparkSession
    return (spark.read.parquet(queue_path)
            .where(F.col("submission") == submission).select("box_id", "box_name"))


def enqueue_all_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Submit one request per box to a new queue folder; the submitted boxes."""
    return enqueue_boxes(Tables(spark, folder).boxes, scratch_path(spark, "queue"))


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/state"


def _requests_path(folder: str) -> str:
    """The requests table as a stream source, be it one file or a folder of part files."""
    return f"{folder}/requests.parquet*"


def request_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request of the queue once, flagged for known boxes."""
    t = Tables(spark, folder)
    out, state = _stream_paths(spark, "request-dedup")
    return RS.run_request_dedup(spark, _requests_path(folder), t.boxes, out, state)


def request_queue_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-box request counts and times from the queue stream."""
    out, state = _stream_paths(spark, "queue-state")
    return RS.run_queue_state(spark, _requests_path(folder), out, state).select(
        "box_id", "n_requests", "first_requested_at", "last_requested_at", "max_attempt")


def daily_requests_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests per box and UTC request day from the queue stream."""
    out, state = _stream_paths(spark, "daily-requests")
    return RS.run_daily_requests(spark, _requests_path(folder), out, state).select(
        "box_id", "day", "n_requests")


REQUEST_DEDUP_STREAM_SQL = """
SELECT DISTINCT ON (request_id) request_id, box_id, requested_at, attempt,
       box_id IN (SELECT box_id FROM boxes) AS known_box
FROM requests"""

REQUEST_QUEUE_STATE_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT box_id, count(*) AS n_requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, max(attempt) AS max_attempt
FROM r GROUP BY box_id"""

DAILY_REQUESTS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT box_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_requests
FROM r GROUP BY box_id, CAST(timezone('UTC', requested_at) AS DATE)"""

ENQUEUE_ALL_BOXES_SQL = """
SELECT box_id, box_name FROM boxes"""


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk features of every requested box, produced from the request stream."""
    from perivox.functions.scoring import LinearModel
    from perivox.sources.results import CHUNK_FEATURES, read_results
    from perivox.streaming.incremental import run_incremental

    t = Tables(spark, folder)
    base = scratch_path(spark, "incremental")
    run_incremental(spark, t, _requests_path(folder), f"{base}/out", f"{base}/state")
    return read_results(spark, f"{base}/out", CHUNK_FEATURES, classes=LinearModel.from_table(t.model).classes)


def process_request_queue(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request for a known box, with the counts of the box that it had extracted."""
    from perivox.streaming.incremental import process_requests

    out, state = _stream_paths(spark, "request-queue")
    return process_requests(spark, Tables(spark, folder), _requests_path(folder), out, state)


PROCESS_REQUEST_QUEUE_SQL = """
SELECT r.request_id, r.box_id, s.n_targets, s.n_found_roots, s.n_points, s.n_chunks, s.n_labelled_chunks
FROM (SELECT DISTINCT request_id, box_id FROM requests) r
JOIN (""" + BOX_RUN_SUMMARY_SQL + """) s ON s.box_id = r.box_id"""
