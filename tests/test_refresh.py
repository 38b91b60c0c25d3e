"""Stored sums and nearest chunks that are brought up to date after a delivery."""

from __future__ import annotations

import math
import random

from perivox.operators.nearest import outdated_matches
from perivox.operators.pooling import means_of_sums, pool_posteriors, pooled_sums, update_sums

CLASSES = ["a", "b"]
FEATURES = ("box_id long, root_id long, level2_id long, distance_to_level2 double, "
            "a_posterior double, b_posterior double")


def _features(n: int, seed: int) -> list[tuple]:
    """Points of five chunks, each with its mirror image, so that both classes tie exactly."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        p, chunk = draw.random() ** 8, draw.randrange(5)
        rows += [(1, 1, chunk, 10.0, p, 1 - p), (1, 1, chunk, 10.0, 1 - p, p)]
    return rows


def test_means_and_ties_do_not_depend_on_partitions(spark):
    rows = _features(3000, 1)
    results = []
    for seed, parts in ((1, 1), (2, 7), (3, 40)):
        random.Random(seed).shuffle(rows)
        frame = spark.createDataFrame(rows, FEATURES).repartition(parts)
        results.append(sorted(pool_posteriors(frame, CLASSES, 5000.0).collect()))
    assert results[0] == results[1] == results[2]
    assert {r.pred_label for r in results[0]} == {"a"}


def test_points_can_be_added_and_withdrawn(spark):
    first, gone, new = _features(50, 2), _features(20, 3), _features(30, 4)
    only_gone = [(1, 2, 99, 0.0, 0.5, 0.5)]
    odd = [(1, 3, 7, 1.0, math.nan, math.nan), (1, 3, 7, 1.0, 0.25, 0.75), (1, 3, 8, 1.0, None, None),
           (1, 3, 7, 6000.0, 0.5, 0.5), (1, 3, None, None, 0.5, 0.5)]

    def sums(rows):
        return pooled_sums(spark.createDataFrame(rows, FEATURES), CLASSES, 5000.0)

    updated = update_sums(sums(first + gone + only_gone + odd), sums(new), sums(gone + only_gone + odd[:1]))
    found = sorted(means_of_sums(updated, CLASSES).collect())
    assert found == sorted(means_of_sums(sums(first + new + odd[1:]), CLASSES).collect())
    values = {r.level2_id: r for r in found if r.root_id == 3}
    assert (values[7].n_embedding_pts, values[7].b_posterior, values[7].pred_label) == (1, 0.75, "b")
    assert (values[8].n_embedding_pts, values[8].b_posterior, values[8].pred_label) == (1, None, None)
    with_nan = means_of_sums(sums(odd), CLASSES).where("level2_id = 7").first()
    assert with_nan.n_embedding_pts == 2 and math.isnan(with_nan.a_posterior)


def test_outdated_points_are_those_that_brute_force_finds(spark):
    draw = random.Random(5)

    def place():
        return tuple(float(draw.randrange(0, 40) * 500) for _ in "xyz")

    chunks = {(root, 10 * root + n): place() for root in (1, 2) for n in range(8)}
    arrived = {(1, 5): place(), (1, 12): place(), (3, 30): place()}
    points = []
    for n in range(300):
        root, at = draw.choice([1, 1, 2, 3, 4]), place()
        own = min(((math.dist(at, c), i) for (r, i), c in chunks.items() if r == root), default=(None, None))
        points.append((1, n, root, *at, own[1], own[0]))
    expected = {p[1] for p in points if p[6] == 12 or any(
        r == p[2] and (p[7] is None or math.dist(p[3:6], at) <= p[7]) for (r, _), at in arrived.items())}
    found = outdated_matches(
        spark.createDataFrame(points, "box_id long, point_id long, root_id long, x double, y double, z double, "
                                      "level2_id long, distance_to_level2 double"),
        spark.createDataFrame([(12,), (12,), (None,)], "level2_id long"),
        spark.createDataFrame([(1, r, i, *at) for (r, i), at in arrived.items()],
                              "box_id long, root_id long, level2_id long, x double, y double, z double"))
    ids = [r.point_id for r in found.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == expected and 0 < len(expected) < len(points)
