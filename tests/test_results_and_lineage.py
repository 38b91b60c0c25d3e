"""Output sinks round trip; lineage chains on a small hand-made history."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from perivox.operators.lineage import lineage_consistency, lineage_map, remap_point_roots, \
    resolve_lineage_chains

CF_DDL = ("box_id long, root_id long, level2_id long, x double, y double, z double, "
          "size_nm3 long, area_nm2 long, n_embedding_pts long, a_posterior double, "
          "b_posterior double, pred_label string")


def test_lineage_merges_splits_and_two_hops(spark):
    lineage = spark.createDataFrame([
        (1, 943, 10, 1010), (10, 1010, 100, 1078),           # two hops
        (2, 943, 200, 1078), (3, 943, 200, 1078),            # merge
        (4, 943, 400, 1078), (4, 943, 401, 1078),            # split
        (4, 943, 401, 1078),                                 # repeated edge
        (5, 943, 50, 1010),                                  # never reaches 1078
        (6, 943, 60, 1010), (60, 1010, 600, 1078), (6, 943, 600, 1078),  # short cut
    ], "source_root_id long, source_version int, root_id long, version int")
    chains = {(r.source_root_id, r.root_id): r.n_hops
              for r in resolve_lineage_chains(lineage).collect()}
    assert chains == {(1, 100): 2, (2, 200): 1, (3, 200): 1, (4, 400): 1, (4, 401): 1, (6, 600): 1}
    points = spark.createDataFrame([(1, 1, 100), (2, 4, 401), (3, 5, 50), (4, 9, 9), (5, None, 9)],
                                   "point_id long, source_root_id long, root_id long")
    mapping = lineage_map(lineage, resolve_lineage_chains(lineage))
    remap = sorted(tuple(r) for r in remap_point_roots(points, mapping).collect())
    assert remap == [(1, 1, 100, True), (2, 4, 400, False), (2, 4, 401, True), (4, 9, 9, True)]
    bad = [tuple(r) for r in lineage_consistency(points, mapping).collect()]
    assert bad == [(3, 5, 50, 0)]


def test_remap_points_pools_merges_and_splits(spark):
    from perivox.operators.lineage import remap_points

    lineage = spark.createDataFrame([(2, 943, 200, 1078), (3, 943, 200, 1078),
                                     (4, 943, 400, 1078), (4, 943, 401, 1078)],
                                    "source_root_id long, source_version int, root_id long, "
                                    "version int")
    points = spark.createDataFrame([(1, 2, 2), (2, 3, 3), (3, 4, 4), (4, 9, None), (5, 7, 7)],
                                   "point_id long, root_id long, source_root_id long")
    mapping = lineage_map(lineage, resolve_lineage_chains(lineage))
    got = sorted((r.point_id, r.root_id) for r in remap_points(points, mapping).collect())
    assert got == [(1, 200), (2, 200), (3, 400), (3, 401), (4, 9), (5, 7)]
