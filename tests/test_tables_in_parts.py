"""Tables stored as folders of part files, and outputs that lose their rows."""

from __future__ import annotations

from perivox.plans import queue
from perivox.sources.tables import Tables
from tests.conftest import data_dir


def test_streams_read_requests_in_one_file_and_in_parts(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("requests", "boxes"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(
            f"{tmp_path}/{name}.parquet")
    for job in (queue.request_dedup_stream, queue.request_queue_state_stream, queue.daily_requests_stream):
        whole, parts = job(spark, folder), job(spark, str(tmp_path))
        assert whole.count() > 0
        assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))
