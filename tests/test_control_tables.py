"""Control tables from hand-made rows: valid targets, and the count of rejected ones."""

from __future__ import annotations

from perivox.sources.control import load_control_tables


def test_rejected_targets_are_counted(spark):
    boxes = spark.createDataFrame(
        [(1, "a", *[0.0] * 6)], "box_id long, box_name string, x_min double, y_min double, z_min double, "
        "x_max double, y_max double, z_max double")
    targets = spark.createDataFrame([(1, 7), (1, 7), (9, 7), (9, 7), (8, 6)], "box_id long, root_id long")
    loaded, rejects = load_control_tables(boxes, targets)
    assert [(r.box_id, r.root_id, r.box_name) for r in loaded.collect()] == [(1, 7, "a")]
    assert rejects.first().n_rejected_rows == 3
