"""Request streams: a stop and restart on the same checkpoint equals one run."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from perivox.sources.tables import read_table
from perivox.streaming import requests as RS
from tests.conftest import data_dir


def _split_requests(spark, folder):
    reqs = read_table(spark, data_dir("sf0.1"), "requests").toPandas()
    half = len(reqs) // 2
    # The second part repeats a few rows of the first: redelivered copies.
    parts = [reqs.iloc[:half], pd.concat([reqs.iloc[half:], reqs.iloc[:3]])]
    return reqs, parts


def _write_part(spark, part, folder, i):
    spark.createDataFrame(part, schema=read_table(spark, data_dir("sf0.1"), "requests").schema) \
        .coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _run_twice(spark, runner):
    base = tempfile.mkdtemp(prefix="perivox-stream-")
    src = os.path.join(base, "in")
    reqs, parts = _split_requests(spark, src)
    results = []
    for i, part in enumerate(parts):
        # Each run sees the files written so far; the same checkpoint resumes.
        _write_part(spark, part, src, i)
        results.append(runner(spark, src + "/*", os.path.join(base, "out"),
                              os.path.join(base, "state")).toPandas())
    return reqs, results[-1]


def test_dedup_restart_neither_drops_nor_repeats(spark):
    boxes = read_table(spark, data_dir("sf0.1"), "boxes")

    def runner(s, src, out, state):
        return RS.run_request_dedup(s, src, boxes, out, state)

    reqs, got = _run_twice(spark, runner)
    assert sorted(got.request_id) == sorted(reqs.request_id.unique())
    known = set(boxes.toPandas().box_id)
    assert all(r.known_box == (r.box_id in known) for r in got.itertuples())


def test_queue_state_restart_resumes_totals(spark):
    reqs, got = _run_twice(spark, RS.run_queue_state)
    d = reqs.drop_duplicates("request_id")
    want = d.groupby("box_id").agg(n=("request_id", "count"), mx=("attempt", "max"),
                                   first=("requested_at", "min"))
    got = got.set_index("box_id").sort_index()
    assert list(got.index) == list(want.index)
    assert list(got.n_requests) == list(want.n)
    assert list(got.max_attempt) == list(want.mx)


def test_daily_counts_use_request_day(spark):
    reqs, got = _run_twice(spark, RS.run_daily_requests)
    d = reqs.drop_duplicates("request_id").copy()
    d["day"] = pd.to_datetime(d.requested_at, utc=True).dt.tz_convert("UTC").dt.date
    want = d.groupby(["box_id", "day"]).size()
    got_s = got.set_index(["box_id", "day"]).n_requests.sort_index()
    assert list(got_s.index) == list(want.index)
    assert list(got_s) == list(want)
