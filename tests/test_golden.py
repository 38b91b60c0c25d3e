"""A hand-worked case: seven points, four chunks, two objects, one box.

Expected values were worked out by hand from the rules: nearest chunk of the
same object, inclusive 5,000 nm threshold, unweighted (soft-vote) pooling,
first class winning ties, and node posteriors as the mean of chunk means.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perivox.operators.hierarchy import rollup_hierarchy
from perivox.operators.nearest import nearest
from perivox.operators.pooling import attach_chunk_predictions, pool_posteriors, root_summary
from perivox.operators.review import cap_per_label

CLASSES = ("axon", "dendrite")


@pytest.fixture(scope="module")
def golden(spark):
    chunks = spark.createDataFrame([
        (0, 1, 11, 0.0, 0.0, 0.0, 100, 10),
        (0, 1, 12, 20000.0, 0.0, 0.0, 200, 20),
        (0, 1, 13, 40000.0, 0.0, 0.0, 400, 40),
        (0, 2, 21, 10.0, 0.0, 0.0, 50, 5),
    ], "box_id long, root_id long, level2_id long, x double, y double, z double, "
       "size_nm3 long, area_nm2 long")
    hierarchy = spark.createDataFrame([(11, 41, 61), (12, 41, 61), (13, 42, 61), (21, 43, 62)],
                                      "level2_id long, level4_id long, level6_id long")
    points = spark.createDataFrame([
        (0, 1, 1, 10.0, 0.0, 0.0, 0.625, 0.375),
        (0, 2, 1, 0.0, 30.0, 40.0, 0.625, 0.375),
        (0, 3, 1, 3000.0, 4000.0, 0.0, 0.125, 0.875),
        (0, 4, 1, 10000.0, 0.0, 0.0, 1.0, 0.0),
        (0, 5, 1, 20000.0, 0.0, 0.0, 0.75, 0.25),
        (0, 6, 1, 40000.0, 5001.0, 0.0, 0.0, 1.0),
        (0, 7, 2, 10.0, 0.0, 0.0, 0.5, 0.5),
    ], "box_id long, point_id long, root_id long, x double, y double, z double, "
       "axon_posterior double, dendrite_posterior double")
    pf = nearest(points, chunks, "point_id", "level2_id", keys=("box_id", "root_id"),
                 distance_col="distance_to_level2", initial_edge=5000.0)
    pooled = pool_posteriors(pf, CLASSES, 5000.0)
    cf = attach_chunk_predictions(chunks, pooled)
    nodes = rollup_hierarchy(cf, hierarchy, CLASSES)
    return pf, cf, nodes, chunks, points


def test_nearest_chunks(golden):
    pf = {r.point_id: (r.level2_id, r.distance_to_level2) for r in golden[0].collect()}
    assert pf == {1: (11, 10.0), 2: (11, 50.0), 3: (11, 5000.0), 4: (11, 10000.0),
                  5: (12, 0.0), 6: (13, 5001.0), 7: (21, 0.0)}


def test_chunk_features(golden):
    cf = {r.level2_id: r for r in golden[1].collect()}
    assert cf[11].n_embedding_pts == 3
    assert cf[11].axon_posterior == pytest.approx(1.375 / 3)
    assert cf[11].pred_label == "dendrite"
    assert (cf[12].n_embedding_pts, cf[12].axon_posterior, cf[12].pred_label) == (1, 0.75, "axon")
    assert (cf[13].n_embedding_pts, cf[13].axon_posterior, cf[13].pred_label) == (None, None, None)
    assert (cf[21].n_embedding_pts, cf[21].pred_label) == (1, "axon")


def test_node_summary(golden):
    rows = golden[2].orderBy("node_rank").collect()
    got = [(r.level, r.node_id, r.size_nm3, r.n_embedding_pts, r.n_level2, r.n_level2_axon,
            r.n_level2_dendrite, r.label, r.node_rank) for r in rows]
    assert got == [
        ("root", 1, 700.0, 4, 3, 1, 1, "axon", 1),
        ("root", 2, 50.0, 1, 1, 1, 0, "axon", 2),
        ("level6", 61, 700.0, 4, 3, 1, 1, "axon", 3),
        ("level6", 62, 50.0, 1, 1, 1, 0, "axon", 4),
        ("level4", 42, 400.0, 0, 1, 0, 0, None, 5),
        ("level4", 41, 300.0, 4, 2, 1, 1, "axon", 6),
        ("level4", 43, 50.0, 1, 1, 1, 0, "axon", 7),
    ]
    by_id = {r.node_id: r for r in rows}
    assert by_id[1].axon_posterior == pytest.approx((1.375 / 3 + 0.75) / 2)
    assert by_id[42].axon_posterior is None
    assert all(0.0 <= r.random < 1.0 for r in rows)


def test_root_summary_counts_all_points(golden):
    _, _, _, chunks, points = golden
    rs = {r.root_id: r for r in root_summary(chunks, points).collect()}
    assert (rs[1].approx_size_in_box, rs[1].n_level2_ids, rs[1].n_embedding_pts) == (700, 3, 6)


def test_cap_follows_rank_order(golden):
    capped = cap_per_label(golden[2], 2).where(F.col("label") == "axon")
    assert sorted(r.node_id for r in capped.collect()) == [1, 2]
