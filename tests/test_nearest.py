"""The grid nearest-neighbour join equals NumPy brute force, ties included."""

from __future__ import annotations

import numpy as np
import pytest

from perivox.operators.nearest import nearest


def _brute(points, chunks, grouped):
    out = {}
    for p in points:
        pid, g, x, y, z = p
        best = None
        if x is not None and y is not None and z is not None:
            for c in chunks:
                cid, cg, cx, cy, cz = c
                if (grouped and cg != g) or cx is None:
                    continue
                d2 = (x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz)
                if best is None or (d2, cid) < best:
                    best = (d2, cid)
        out[pid] = (best[1], float(np.sqrt(best[0]))) if best else (None, None)
    return out


def _case(seed):
    rng = np.random.default_rng(seed)
    chunks, points = [], []
    cid = 1000
    # Group 0 is the hot object: many chunks on a coarse grid (ties) spread
    # over a large region; group 1 is small and far; group 2 has no chunks.
    for _ in range(400):
        cid += 1
        chunks.append((cid, 0, *[float(v) for v in rng.integers(0, 40, 3) * 2000]))
    for _ in range(5):
        cid += 1
        chunks.append((cid, 1, *[float(v) for v in rng.uniform(5e5, 6e5, 3)]))
    chunks.append((cid + 1, 1, None, None, None))
    pid = 0
    for g, n, lo, hi in [(0, 600, -20000, 100000), (1, 50, 0, 700000), (2, 20, 0, 1000)]:
        for _ in range(n):
            pid += 1
            points.append((pid, g, *[float(v) for v in rng.integers(lo // 4, hi // 4, 3) * 4]))
    points.append((pid + 1, 0, None, 5.0, 5.0))
    return points, chunks


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("grouped", [True, False])
def test_grid_join_equals_brute_force(spark, seed, grouped):
    points, chunks = _case(seed)
    p = spark.createDataFrame(points, "point_id long, g long, x double, y double, z double")
    c = spark.createDataFrame(chunks, "level2_id long, g long, x double, y double, z double")
    keys = ("g",) if grouped else ()
    got = nearest(p, c, "point_id", "level2_id", keys=keys, initial_edge=3000.0).collect()
    want = _brute(points, chunks, grouped)
    assert len(got) == len(points)
    for r in got:
        lid, d = want[r.point_id]
        assert r.level2_id == lid, r
        assert (r.distance is None and d is None) or r.distance == pytest.approx(d, rel=1e-12)


def test_result_does_not_depend_on_partitioning(spark):
    points, chunks = _case(3)
    p = spark.createDataFrame(points, "point_id long, g long, x double, y double, z double")
    c = spark.createDataFrame(chunks, "level2_id long, g long, x double, y double, z double")
    a = nearest(p.repartition(1), c, "point_id", "level2_id", keys=("g",)).collect()
    b = nearest(p.repartition(7), c.repartition(5), "point_id", "level2_id", keys=("g",)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_a_crowded_cell_is_searched_on_finer_grids(spark, monkeypatch):
    from perivox.operators import nearest as module

    rng = np.random.default_rng(9)
    # Half of all points and most chunks lie in one cell of the first grid; ties are common.
    chunks = [(n, 0, *[float(v) for v in rng.integers(0, 150, 3) * 20]) for n in range(1500)]
    chunks += [(2000 + n, n % 2, *[float(v) for v in rng.uniform(-60000, 60000, 3)]) for n in range(60)]
    points = [(n, n % 3 // 2, *[float(v) for v in rng.integers(0, 300, 3) * 10]) for n in range(600)]
    points += [(1000 + n, n % 3, *[float(v) for v in rng.uniform(-60000, 60000, 3)]) for n in range(600)]
    points.append((5000, 0, None, 1.0, 1.0))
    written = []
    write = module.materialize
    monkeypatch.setattr(module, "materialize", lambda df, name: written.append(name) or write(df, name))
    p = spark.createDataFrame(points, "point_id long, g long, x double, y double, z double")
    c = spark.createDataFrame(chunks, "level2_id long, g long, x double, y double, z double")
    for keys in (("g",), ()):
        got = nearest(p, c, "point_id", "level2_id", keys=keys, crowded=50).collect()
        want = _brute(points, chunks, bool(keys))
        assert len(got) == len(points)
        assert {r.point_id: r.level2_id for r in got} == {k: v[0] for k, v in want.items()}
    assert "nearest-finer1" in written


def test_no_side_of_the_search_is_gathered_for_a_broadcast(spark, monkeypatch):
    from perivox.operators import nearest as module

    points, chunks = _case(5)
    plans = {}
    write = module.materialize

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(module, "materialize", kept)
    p = spark.createDataFrame(points, "point_id long, g long, x double, y double, z double")
    c = spark.createDataFrame(chunks, "level2_id long, g long, x double, y double, z double")
    bounds = ["lx", "ly", "lz", "hx", "hy", "hz"]
    p = p.selectExpr("*", *[f"{-1e6 if b[0] == 'l' else 2e6}D AS {b}" for b in bounds])
    nearest(p, c, "point_id", "level2_id", keys=("g",), initial_edge=3000.0, search_bounds=bounds)
    for level in ("nearest-level0", "nearest-level2"):
        assert "SortMergeJoin" in plans[level] and "Broadcast" not in plans[level]


def test_a_point_meets_the_chunks_of_a_cell_in_lists(spark, monkeypatch):
    from perivox.operators import nearest as module

    p = spark.range(20).selectExpr("id AS point_id", "id * 1D AS x", "0D AS y", "0D AS z")
    c = spark.range(100).selectExpr("id AS level2_id", "id % 50 * 1D AS x", "0D AS y", "0D AS z")
    monkeypatch.setattr(module, "LISTED", 30)
    sizes, write = [], module.write_scratch

    def counted(df, name):
        written = write(df, name)
        sizes.extend(len(r["__around"]) for r in written[0].collect())
        return written

    monkeypatch.setattr(module, "write_scratch", counted)
    found = {r.point_id: (r.level2_id, r.distance) for r in nearest(p, c, "point_id", "level2_id").collect()}
    assert found == {i: (i, 0.0) for i in range(20)}
    assert max(sizes) == 30


def test_search_bound_hints_give_the_same_result(spark):
    from pyspark.sql import functions as F

    points, chunks = _case(4)
    p = spark.createDataFrame(points, "point_id long, g long, x double, y double, z double")
    c = spark.createDataFrame(chunks, "level2_id long, g long, x double, y double, z double")
    # A region holding every chunk: the hint the caller may pass instead of
    # letting the search compute per-group bounds up front.
    hints = {"lx": -1e6, "ly": -1e6, "lz": -1e6, "hx": 2e6, "hy": 2e6, "hz": 2e6}
    ph = p.withColumns({k: F.lit(v) for k, v in hints.items()})
    got = nearest(ph, c, "point_id", "level2_id", keys=("g",), initial_edge=3000.0,
                  search_bounds=list(hints)).collect()
    assert set(got[0].asDict()) == {"point_id", "g", "x", "y", "z", "level2_id", "distance"}
    want = _brute(points, chunks, True)
    assert {r.point_id: r.level2_id for r in got} == {k: v[0] for k, v in want.items()}


def test_empty_inputs(spark):
    schema_p = "point_id long, g long, x double, y double, z double"
    schema_c = "level2_id long, g long, x double, y double, z double"
    one_p = spark.createDataFrame([(1, 1, 0.0, 0.0, 0.0)], schema_p)
    one_c = spark.createDataFrame([(1, 1, 0.0, 0.0, 0.0)], schema_c)
    none_p = spark.createDataFrame([], schema_p)
    none_c = spark.createDataFrame([], schema_c)
    assert nearest(none_p, one_c, "point_id", "level2_id", keys=("g",)).count() == 0
    for keys in [("g",), ()]:
        rows = nearest(one_p, none_c, "point_id", "level2_id", keys=keys).collect()
        assert [(r.point_id, r.level2_id, r.distance) for r in rows] == [(1, None, None)]
