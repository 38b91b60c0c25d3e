"""Approximate monitoring queries stay within their promised error."""

from __future__ import annotations

import numpy as np

from perivox.plans import extraction as X
from perivox.plans import reports as R
from tests.conftest import data_dir


def test_distinct_counts_within_five_percent(spark):
    folder = data_dir("sf0.1")
    exact = X.points_in_boxes(spark, folder).toPandas().groupby("box_id").agg(
        objects=("root_id", "nunique"), points=("point_id", "nunique"))
    approx = R.approx_distinct_objects_per_box(spark, folder).toPandas().set_index("box_id")
    assert sorted(approx.index) == sorted(exact.index)
    for box, row in exact.iterrows():
        assert abs(approx.loc[box, "approx_n_objects"] - row.objects) <= 0.05 * row.objects
        assert abs(approx.loc[box, "approx_n_points"] - row.points) <= 0.05 * row.points


def test_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.1")
    d = X.nearest_chunk_per_point(spark, folder).toPandas().dropna(subset=["distance_to_level2"])
    q = R.approx_distance_quantiles_per_box(spark, folder).toPandas().set_index("box_id")
    for box, grp in d.groupby("box_id"):
        values = np.sort(grp.distance_to_level2.to_numpy())
        n = len(values)
        assert q.loc[box, "n_points"] == n
        for col, p in [("p50_nm", 0.5), ("p90_nm", 0.9), ("p99_nm", 0.99)]:
            got = q.loc[box, col]
            ranks = np.nonzero(values == got)[0] + 1
            assert len(ranks) > 0
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (box, col, ranks, n)
