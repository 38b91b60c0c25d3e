"""Queue-driven extraction: process boxes as they are requested.

Each micro-batch of requests names some boxes; the batch's distinct boxes
are extracted together and their point and chunk features are written with
dynamic partition overwrite, so a repeated request replaces that box's
output and nothing else.  The checkpoint location records which request
files were processed; after a restart the query continues from there, and a
re-run batch rewrites the same box folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perivox.operators.summaries import box_run_summary
from perivox.plans.extraction import FeatureExtraction
from perivox.session import discard, write_scratch
from perivox.sources.results import folder_exists, write_chunk_features, write_point_features
from perivox.sources.tables import Tables
from perivox.streaming.requests import distinct_requests, read_request_stream

REQUEST_COUNTS = ["n_targets", "n_found_roots", "n_points", "n_chunks", "n_labelled_chunks"]
REQUEST_LOG = "request_log"


def extract_requested_boxes(tables: Tables, requests: DataFrame, output_path: str,
                            fmt: str = "parquet") -> FeatureExtraction:
    """Extract the boxes named in a batch of requests and write their outputs."""
    wanted = requests.where(F.col("box_id").isNotNull()).select("box_id").distinct()
    boxes = tables.boxes.join(wanted, "box_id", "left_semi")
    ex = FeatureExtraction(boxes, tables.targets, tables.points, tables.chunks, tables.model)
    write_point_features(ex.point_features, output_path, fmt, boxes)
    write_chunk_features(ex.chunk_features, output_path, fmt, boxes)
    return ex


def run_incremental(spark: SparkSession, tables: Tables, requests_path: str, output_path: str,
                    checkpoint_path: str, file_glob: str | None = None,
                    fmt: str = "parquet") -> None:
    """Process all requests available now, batch by batch, then stop."""

    def process(batch: DataFrame, _batch_id: int) -> None:
        extract_requested_boxes(tables, batch, output_path, fmt)

    query = (read_request_stream(spark, requests_path, file_glob).writeStream
             .foreachBatch(process).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def process_requests(spark: SparkSession, tables: Tables, requests_path: str, output_path: str,
                     checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract the box of each distinct request once, and log what came out.

    A redelivered request is dropped by the stream's state before its batch is
    processed, however late it comes; a new request for a finished box
    replaces that box's outputs.  Every batch writes its log rows to a folder
    of its own, so a batch that is repeated after a stop replaces them.
    Requests for unknown boxes are left out.  Returns the whole log.
    """
    log = f"{output_path.rstrip('/')}/{REQUEST_LOG}"
    boxes = tables.boxes

    def process(batch: DataFrame, batch_id: int) -> None:
        requests, folder = write_scratch(
            batch.select("request_id", "box_id").join(boxes, "box_id", "left_semi"), "requests")
        if not requests.isEmpty():
            ex = extract_requested_boxes(tables, requests, output_path)
            counts = box_run_summary(ex.boxes, ex.targets, ex.point_features, ex.chunk_features,
                                     ex.threshold_nm)
            (requests.join(counts, "box_id").select("request_id", "box_id", *REQUEST_COUNTS)
             .write.mode("overwrite").parquet(f"{log}/batch={batch_id}"))
        discard(folder)

    stream = distinct_requests(read_request_stream(
        spark, requests_path, max_files_per_trigger=max_files_per_trigger))
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("request_id", "box_id", *REQUEST_COUNTS)])
    if not folder_exists(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{log}/batch=*")
