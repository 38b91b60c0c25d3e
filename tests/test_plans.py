"""Physical plans of the extraction: no pair-everything joins, filters pushed down."""

from __future__ import annotations

import contextlib
import io

import perivox.operators.nearest as nearest_module
from perivox.plans.extraction import FeatureExtraction
from perivox.sources.tables import Tables
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_selection_plans(spark):
    ex = FeatureExtraction.from_tables(Tables(spark, data_dir("sf0.01")))
    for df in (ex.box_points(scored=True), ex.target_chunks, ex.box_chunks):
        plan = _plan(df)
        assert not any(f in plan for f in FORBIDDEN), plan
    scan = _plan(ex.box_points(scored=False))
    assert "GreaterThanOrEqual(x," in scan and "LessThanOrEqual(z," in scan, scan


def test_nearest_levels_join_narrow_rows_on_cells(spark, monkeypatch):
    plans = {}
    real = nearest_module.materialize

    def capture(df, name):
        plans[name] = _plan(df)
        return real(df, name)

    monkeypatch.setattr(nearest_module, "materialize", capture)
    ex = FeatureExtraction.from_tables(Tables(spark, data_dir("sf0.01")))
    ex.point_features
    for plan in plans.values():
        assert not any(f in plan for f in FORBIDDEN), plan
    levels = [plan for name, plan in plans.items() if name.startswith("nearest-level")]
    assert "__cx" in levels[0] and "__cy" in levels[0] and "__cz" in levels[0]
    assert not any("posterior" in plan or "embedding" in plan for plan in levels)
