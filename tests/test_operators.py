"""Box, scoring, ranking and review operators on small frames built here."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from perivox.functions.labels import argmax_label, normalise_label_text
from perivox.functions.scoring import LinearModel, score
from perivox.operators.boxes import box_grid, box_overlap_pairs, limit_targets, snap_boxes
from perivox.operators.ranking import split_row_number
from perivox.operators.review import sample_per_label, segment_properties
from perivox.operators.selection import box_points

BOX_DDL = ("box_id long, box_name string, x_min double, y_min double, z_min double, "
           "x_max double, y_max double, z_max double")


def test_snap_truncates_toward_zero(spark):
    b = spark.createDataFrame([(1, "a", -15.5, -15.5, -79.0, 15.5, 15.5, 79.0)], BOX_DDL)
    r = snap_boxes(b, (8.0, 8.0, 40.0)).first()
    assert (r.x_min, r.x_max, r.z_min, r.z_max) == (-8.0, 8.0, -40.0, 40.0)


def test_box_points_half_open_and_deduplicated(spark):
    boxes = spark.createDataFrame([(1, "same", 0.0, 0.0, 0.0, 80.0, 80.0, 400.0),
                                   (2, "same", 40.0, 0.0, 0.0, 160.0, 80.0, 400.0)], BOX_DDL)
    emb = [0.5] * 4
    pts = spark.createDataFrame([
        (1, 7, 0.0, 0.0, 0.0, emb),      # on the lower face: inside box 1
        (2, 7, 80.0, 10.0, 10.0, emb),   # on box 1's upper face: only box 2
        (3, 7, 50.0, 10.0, 10.0, emb),   # in both boxes
        (3, 7, 50.0, 10.0, 10.0, emb),   # a repeated row
        (4, 7, None, 1.0, 1.0, emb),     # no position: in no box
        (5, 7, 1.0, 1.0, 1.0, [0.5, None, 0.5, 0.5]),  # embedding with a hole
        (6, 8, 1.0, 1.0, 1.0, emb),      # not a target
    ], "point_id long, root_id long, x double, y double, z double, embedding array<float>")
    targets = spark.createDataFrame([(1, 7), (2, 7), (1, 7)], "box_id long, root_id long")
    grid = box_grid(snap_boxes(boxes))
    got = sorted((r.box_id, r.point_id) for r in
                 box_points(pts, targets, grid, components=4).collect())
    assert got == [(1, 1), (1, 3), (2, 2), (2, 3)]


def test_overlap_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        lo = rng.uniform(0, 1e5, 3)
        hi = lo + rng.uniform(1e3, 3e4, 3)
        rows.append((i, f"b{i % 4}", *map(float, lo), *map(float, hi)))
    boxes = snap_boxes(spark.createDataFrame(rows, BOX_DDL))
    got = {(r.box_a, r.box_b): r.overlap_nm3 for r in box_overlap_pairs(boxes).collect()}
    snapped = {r.box_id: r for r in boxes.collect()}
    want = {}
    for a in snapped.values():
        for b in snapped.values():
            if a.box_id >= b.box_id:
                continue
            ls = [min(getattr(a, f"{x}_max"), getattr(b, f"{x}_max"))
                  - max(getattr(a, f"{x}_min"), getattr(b, f"{x}_min")) for x in "xyz"]
            if all(v > 0 for v in ls):
                want[(a.box_id, b.box_id)] = ls[0] * ls[1] * ls[2]
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_limit_targets(spark):
    boxes = spark.createDataFrame([(1, "a", 0.0, 0.0, 0.0, 1.0, 1.0, 1.0)], BOX_DDL)
    targets = spark.createDataFrame([(1, r) for r in [5, 3, 9, 3, 1]] + [(9, 4)],
                                    "box_id long, root_id long")
    got = [(r.root_id, r.target_rank) for r in
           limit_targets(targets, boxes, 3).orderBy("target_rank").collect()]
    assert got == [(1, 1), (3, 2), (5, 3)]


def test_softmax_matches_numpy_and_ties_go_to_first_class(spark):
    rng = np.random.default_rng(0)
    w = rng.normal(size=(3, 8))
    b = rng.normal(size=3)
    model = LinearModel(("a", "b", "c"), tuple(b), tuple(map(tuple, w)))
    x = rng.normal(size=(20, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "id long, embedding array<float>")
    z = x.astype(np.float64) @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    for method in ("arrow", "expression"):
        got = sorted(score(df, model, method=method).collect(), key=lambda r: r.id)
        for r, row in zip(got, p):
            assert [r.a_posterior, r.b_posterior, r.c_posterior] == \
                pytest.approx(list(row), rel=1e-12)
            assert r.pred_label == "abc"[int(np.argmax(row))]
    tie = spark.createDataFrame([(0.5, 0.5, 0.1), (None, None, None)], "p double, q double, r double")
    labels = [r.l for r in tie.select(argmax_label([F.col("p"), F.col("q"), F.col("r")],
                                                   ["x", "y", "z"]).alias("l")).collect()]
    assert labels == ["x", None]


def test_split_row_number_equals_window(spark):
    rng = np.random.default_rng(9)
    rows = [(int(g), int(lv), float(s), int(i)) for i, (g, lv, s) in enumerate(zip(
        rng.choice([0, 0, 0, 0, 1, 2], 3000), rng.integers(0, 3, 3000), rng.integers(0, 50, 3000)))]
    df = spark.createDataFrame(rows, "g long, lv int, s double, id long")
    got = split_row_number(df, ["g"], ["lv"], "s", True, ["id"], "rank", n_splits=16)
    w = Window.partitionBy("g").orderBy(F.col("lv"), F.col("s").desc(), F.col("id"))
    want = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.select("id", "rank").collect())) == \
        sorted(map(tuple, want.select("id", "rank").collect()))


def _nodes(spark, n):
    rows = [(b, "level6", i, lab, float(i), i + 1)
            for b in (1, 2) for i in range(n) for lab in (["glia", "axon"][i % 2],)]
    return spark.createDataFrame(rows, "box_id long, level string, node_id long, label string, "
                                       "size_nm3 double, node_rank int")


def test_sample_is_exact_and_stable(spark):
    nodes = _nodes(spark, 50)
    a = sample_per_label(nodes, 10).collect()
    b = sample_per_label(nodes.repartition(3), 10).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = {}
    for r in a:
        counts[(r.box_id, r.label)] = counts.get((r.box_id, r.label), 0) + 1
        assert r.color == {"glia": "#2ca02c", "axon": "#ff7f0e"}[r.label]
    assert set(counts.values()) == {10}
    small = sample_per_label(_nodes(spark, 6), 10).count()
    assert small == 12


def test_property_document_is_valid_json(spark):
    capped = spark.createDataFrame(
        [(1, "glia", 5, "level6", 2, 0.5, 10.0, 3.0, 4, 2, 0.9, 0.1),
         (1, "glia", 3, "root", 1, 0.25, 20.0, 6.0, 8, 3, 0.8, 0.2)],
        "box_id long, label string, node_id long, level string, label_rank int, random double, "
        "size_nm3 double, area_nm2 double, n_embedding_pts long, n_level2 long, "
        "glia_posterior double, axon_posterior double")
    doc = segment_properties(capped, ["glia", "axon"]).first()
    parsed = json.loads(doc.document)
    assert parsed["@type"] == "neuroglancer_segment_properties"
    assert parsed["inline"]["ids"] == ["3", "5"]
    props = {p["id"]: p for p in parsed["inline"]["properties"]}
    assert props["tags"]["tags"] == ["glia", "level6", "root"]
    assert props["tags"]["values"] == [[2, 0], [1, 0]]
    assert props["size_nm3"]["values"] == [20.0, 10.0]
    assert doc.n_nodes == 2 and doc.n_bytes == len(doc.document.encode())


def test_label_text_normalisation(spark):
    # Free-text labels as annotators type them, made up for the test.
    raw = [" Thick / Myelin ", "GLIA", "thick/myelin", "\tsoma\n", "axon?", None]
    df = spark.createDataFrame([(r,) for r in raw], "label string")
    got = [r.n for r in df.select(normalise_label_text(F.col("label")).alias("n")).collect()]
    assert got == ["thick/myelin", "glia", "thick/myelin", "soma", "axon?", None]


def test_trial_targets_by_another_column(spark):
    from perivox.operators.boxes import limit_targets

    targets = spark.createDataFrame([(1, 10, 5.0), (1, 11, 2.0), (1, 12, 3.0), (1, 10, 1.0), (2, 13, 0.0)],
                                    "box_id long, root_id long, priority double")
    boxes = spark.createDataFrame([(1,)], "box_id long")
    found = limit_targets(targets, boxes, 2, order_by="priority").collect()
    assert sorted(map(tuple, found)) == [(1, 10, 1), (1, 11, 2)]
