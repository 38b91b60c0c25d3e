"""Boxes read from tables stored by position."""

from __future__ import annotations

import random

from perivox.operators.boxes import BOUND_COLUMNS
from perivox.plans.storage import BOX_CONTENT_SQL, store_by_position
from perivox.sources.by_position import PositionStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir

BOXES = "box_id long, " + ", ".join(f"{c} double" for c in BOUND_COLUMNS)


def test_boxes_hold_the_same_rows(spark, duck_sf001):
    found = store_by_position(spark, data_dir("sf0.01")).toPandas()
    expected = duck_sf001.sql(BOX_CONTENT_SQL).df()
    assert_same_rows(found[list(expected.columns)], expected, ["box_id"])
    assert (found.n_points_read >= found.n_points).all()


def test_a_small_box_opens_a_small_share(spark, tmp_path):
    draw = random.Random(3)
    # Half of all points lie in a thousandth of the space; one lies far away.
    rows = [(n, *[draw.uniform(0, 100 if n % 2 else 1000) for _ in "xyz"], str(n)) for n in range(20000)]
    rows += [(20000, 1e9, 1e9, 1e9, None), (20001, None, 1.0, 1.0, None), rows[0]]
    points = spark.createDataFrame(rows, "point_id long, x double, y double, z double, note string")
    store = PositionStore(spark, f"{tmp_path}/points")
    store.write(points, "point_id", least_rows=250)
    assert store.rows.count() == 20001
    corners = {1: (0, 200), 2: (10, 60), 3: (600, 900), 4: (2000, 3000)}
    boxes = spark.createDataFrame([(n, *[float(low)] * 3, *[float(high)] * 3)
                                   for n, (low, high) in corners.items()], BOXES)
    found = {n: set() for n in corners}
    for row in store.read_boxes(boxes).collect():
        found[row.box_id].add((row.point_id, row.note))
    for n, (low, high) in corners.items():
        assert found[n] == {(r[0], r[4]) for r in rows
                            if r[1] is not None and all(low <= c < high for c in r[1:4])}
    opened = {r.box_id: r.n for r in store.parts_of(boxes).groupBy("box_id").agg({"n_rows": "sum"})
              .toDF("box_id", "n").collect()}
    assert all(opened[n] <= len(found[n]) + 0.2 * 20001 for n in (1, 2, 3))


def test_an_empty_table(spark, tmp_path):
    points = spark.createDataFrame([], "point_id long, x double, y double, z double")
    store = PositionStore(spark, f"{tmp_path}/points")
    store.write(points, "point_id")
    boxes = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0)], BOXES)
    assert store.read_boxes(boxes).count() == 0
