"""Ancestors found by pointer doubling equal a walk along the links."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from perivox.operators.ancestors import ancestors_at_levels, chunk_ancestors_at_levels
from perivox.sources.tables import Tables
from tests.conftest import data_dir

LINKS = "level int, node_id long, parent_level int, parent_id long"


def test_equals_a_walk_in_a_deep_hierarchy_with_skipped_levels(spark):
    draw = random.Random(5)
    parent = {}
    for level in range(2, 40):
        for node in range(30 if level == 2 else 6):
            if level == 2 or draw.random() < 0.9:
                parent[level, node] = (level + draw.choice((1, 1, 1, 2, 3)), draw.randrange(6))
    levels = (3, 4, 11, 30, 40)
    expected = set()
    for node in parent:
        at = node
        while at in parent:
            at = parent[at]
            if at[0] in levels:
                expected.add((*node, *at))
    rows = [(*node, *up) for node, up in parent.items()]
    # A repeated link changes nothing; one that leads down is ignored.
    links = spark.createDataFrame([*rows, rows[0], (50, 1, 3, 1)], LINKS)
    assert {tuple(r) for r in ancestors_at_levels(links, levels).collect()} == expected
    alone = {tuple(r) for r in ancestors_at_levels(links, [11]).collect()}
    assert alone == {r for r in expected if r[2] == 11}
    assert ancestors_at_levels(links.limit(0), levels).count() == 0


def test_equals_the_ancestry_table(spark):
    table = Tables(spark, data_dir("sf0.001")).hierarchy.distinct()
    links = table.select(F.lit(2).alias("level"), F.col("level2_id").alias("node_id"),
                         F.lit(4).alias("parent_level"), F.col("level4_id").alias("parent_id")).union(
        table.select(F.lit(4), "level4_id", F.lit(6), "level6_id"))
    found = chunk_ancestors_at_levels(links, (4, 6)).collect()
    rows = table.collect()
    assert {(r.level2_id, r.level): r.ancestor_id for r in found} == {
        **{(r.level2_id, 4): r.level4_id for r in rows}, **{(r.level2_id, 6): r.level6_id for r in rows}}
    below = {}
    for r in rows:
        below.setdefault(r.level6_id, []).append(r.level2_id)
    assert all((r.first_level2_id, r.n_level2) == (min(below[r.ancestor_id]), len(below[r.ancestor_id]))
               for r in found if r.level == 6)
