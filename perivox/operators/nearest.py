"""Exact 1-nearest-neighbour join on x, y, z, optionally within key groups.

The join never pairs a source with every target of its group.  Both sides are
placed on a cubic grid of edge ``h``; a source meets only the targets of the
3 x 3 x 3 cells around its own.  Every target within ``h`` of the source lies
in those cells, so a best match at distance <= h is exact, ties included.  A
source is also settled when the cells cover its group's whole bounding box.
The rest are retried on a grid ``growth`` times coarser, until none is left.

Level 0 replicates the (usually smaller) target side to the 27 cells and
keeps each source in one partition; later levels, which carry only the few
unsettled sources, replicate those instead.  Each level is checkpointed to
the session's checkpoint folder, which cuts the lineage of the loop and lets
a lost executor recompute only the current level.

Both sides are shuffled by cell, never broadcast: Spark estimates a side from
the size of its files, which does not show that each row stands for 27 cells,
and would gather all of them in the driver's memory.

A source meets the targets of a cell as lists and keeps the nearest of each.  A
row for every pair would have to be sorted to find the minimum, and pairs grow
with the square of the density.

Where targets crowd in a cell, the sources around it start on finer grids, so
that most of them meet only the few targets next to them.  A cell that holds
many sources is split between tasks while a level is joined.

The search carries ids and positions only.  Other columns of the sources are
written once and joined back to the result.

Ties go to the lowest target id.  Sources without a position, or whose group
has no target, get NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

import logging
from math import ceil, log

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from perivox.session import checkpoint_root, discard, materialize, setting, write_scratch

_log = logging.getLogger(__name__)

# Settle only within this fraction of the cell edge, so rounding in floor(c/h)
# can never hide a target that is exactly one edge away.
_SAFETY = 1.0 - 1e-9

# Targets of a cell that a source meets in one row.
LISTED = 1000


def _located(*coords: str) -> Column:
    """All coordinates present and not NaN."""
    cond = F.lit(True)
    for c in coords:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def _cells(prefix: str, edge: float) -> dict[str, Column]:
    e = F.lit(float(edge))
    return {f"__c{a}": F.floor(F.col(f"{prefix}{a}") / e).cast("long") for a in "xyz"}


_NEIGHBOUR_OFFSETS = "array(" + ", ".join(
    f"named_struct('x', {dx}, 'y', {dy}, 'z', {dz})"
    for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)) + ")"


def _explode_neighbours(df: DataFrame) -> DataFrame:
    """Each row once for every cell of the 3 x 3 x 3 block around its own."""
    df = df.withColumn("__off", F.explode(F.expr(_NEIGHBOUR_OFFSETS)))
    return df.withColumns({f"__c{a}": F.col(f"__c{a}") + F.col(f"__off.{a}")
                           for a in "xyz"}).drop("__off")


def _listed(targets: DataFrame, cell: list[str]) -> DataFrame:
    """The targets of each cell in lists ``__around`` of ``LISTED`` at most."""
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("__tid"))
    return (targets.withColumn("__list", F.floor((place - 1) / LISTED)).groupBy(*cell, "__list")
            .agg(F.collect_list(F.struct("__tid", "__tx", "__ty", "__tz")).alias("__around")).drop("__list"))


def _squared_distance(target: Column) -> Column:
    """Between a source and a listed target, with the target's id to settle ties."""
    dx, dy, dz = (F.col(f"__p{a}") - target[f"__t{a}"] for a in "xyz")
    return F.struct((dx * dx + dy * dy + dz * dz).alias("d2"), target["__tid"].alias("tid"))


def nearest(sources: DataFrame, targets: DataFrame, source_id: str, target_id: str,
            keys: Sequence[str] = (), coords: Sequence[str] = ("x", "y", "z"),
            distance_col: str = "distance", initial_edge: float = 5000.0,
            growth: float = 4.0, search_bounds: Sequence[str] | None = None,
            crowded: int = 2000) -> DataFrame:
    """For every source row, the nearest target row and its distance.

    Returns the columns of ``sources`` plus ``target_id`` and ``distance_col``,
    one row per source row.  Only the id and position of the targets are
    used; join further target columns afterwards on ``target_id``.

    Source rows equal in ``keys`` and ``source_id`` are taken as copies of
    one source and give one output row.

    ``search_bounds`` optionally names six source columns (x, y, z minimum,
    then maximum) of a region known to hold every target the source could
    match, such as the box both lie in.  They replace a join with the
    bounding boxes of the groups' targets, and are not returned.

    Sources beside a cell of more than ``crowded`` targets start on finer
    grids; this never changes the result.
    """
    keys = list(keys)
    spark = sources.sparkSession
    checkpoint_root(spark)
    xs, ys, zs = coords
    hint_cols = list(search_bounds or [])
    src_cols = [c for c in sources.columns if c not in hint_cols]
    if target_id in src_cols or distance_col in src_cols:
        raise ValueError("sources already hold the output columns")

    ids = [*keys, source_id]
    carried = [c for c in src_cols if c in (*ids, *coords)]
    whole = None
    if len(carried) < len(src_cols):
        sources = materialize(sources, "nearest-sources")
        whole = sources.select(*src_cols).dropDuplicates(ids)

    has_pos = _located(xs, ys, zs)
    payload = F.struct(*[F.col(c) for c in carried]).alias("__row")
    located = sources.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col(source_id).alias("__sid"),
        F.when(has_pos, F.col(xs)).alias("__px"), F.when(has_pos, F.col(ys)).alias("__py"),
        F.when(has_pos, F.col(zs)).alias("__pz"), payload,
        *[F.col(c).alias(f"__{'lo' if i < 3 else 'hi'}{'xyz'[i % 3]}")
          for i, c in enumerate(hint_cols)])

    tgt = targets.where(_located(xs, ys, zs)).select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col(target_id).alias("__tid"),
        F.col(xs).alias("__tx"), F.col(ys).alias("__ty"), F.col(zs).alias("__tz"))
    kcols = [f"__k_{k}" for k in keys]
    # The narrow target side is read by every level; materialise it once.
    tgt = materialize(tgt, "nearest-targets")

    # Bounding box of each group's targets: how far a source may have to look.
    bounds_aggs = [F.min(f"__t{a}").alias(f"__lo{a}") for a in "xyz"] + \
                  [F.max(f"__t{a}").alias(f"__hi{a}") for a in "xyz"]
    if hint_cols:
        pass
    elif kcols:
        bounds = tgt.groupBy(*kcols).agg(*bounds_aggs)
        located = located.join(bounds, kcols, "left")
    else:
        b = tgt.agg(*bounds_aggs).first()
        located = located.withColumns(
            {c: F.lit(b[c]).cast("double") for c in b.asDict()})
    reach = F.greatest(*[F.greatest(F.abs(F.col(f"__p{a}") - F.col(f"__lo{a}")),
                                    F.abs(F.col(f"__p{a}") - F.col(f"__hi{a}")))
                         for a in "xyz"])
    # A source without a position, or whose group has no target, has nothing
    # to look for: reach -1 settles it with NULL at the first level.
    searchable = F.col("__px").isNotNull() & F.col("__lox").isNotNull()
    remaining = located.select(*kcols, "__sid", "__px", "__py", "__pz", "__row",
                               F.when(searchable, reach).otherwise(F.lit(-1.0))
                               .alias("__reach"))

    settled: list[DataFrame] = []

    def search(pts: DataFrame, edge: float, spread_targets: bool, name: str) -> tuple[DataFrame, int]:
        """Match sources on one grid; those that are not settled, and their number."""
        pts = pts.withColumns(_cells("__p", edge))
        cands = tgt.withColumns(_cells("__t", edge))
        on = kcols + ["__cx", "__cy", "__cz"]
        if spread_targets:
            cands = _explode_neighbours(cands)
            group = on + ["__sid"]
        else:
            pts = _explode_neighbours(pts)
            needed = pts.select(*on).distinct()
            cands = cands.join(needed.hint("merge"), on, "left_semi")
            group = kcols + ["__sid"]
        # Written first, so that Spark can still split the join at a cell with many sources.
        cands, folder = write_scratch(_listed(cands, on), f"{name}-around")
        best = (pts.join(cands.hint("merge"), on, "left")
                .withColumn("__near", F.array_min(F.transform("__around", _squared_distance)))
                .groupBy(*group)
                .agg(F.min("__near").alias("__best"),
                     F.any_value("__px").alias("__px"), F.any_value("__py").alias("__py"),
                     F.any_value("__pz").alias("__pz"), F.any_value("__row").alias("__row"),
                     F.any_value("__reach").alias("__reach"))
                .select(*kcols, "__sid", "__px", "__py", "__pz", "__row", "__reach", "__best"))
        radius = edge * _SAFETY
        done = (F.col("__reach") <= F.lit(radius)) | (
            F.col("__best").isNotNull() & (F.col("__best.d2") <= F.lit(radius * radius)))
        # The count of unsettled sources is observed while the level is
        # written, so deciding whether to go on costs no extra job.
        progress = Observation(name)
        best = best.withColumn("__done", done).observe(
            progress, F.count_if(~F.col("__done")).alias("unsettled"))
        # The grouping would keep Spark from splitting a cell with many sources.
        with setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"):
            best = materialize(best, name)
        discard(folder)
        unsettled = progress.get["unsettled"]
        _log.debug("%s: cell edge %.0f, %d unsettled", name, edge, unsettled)
        settled.append(best.where(F.col("__done")))
        return best.where(~F.col("__done")).drop("__best", "__done"), unsettled

    edge = float(initial_edge)
    cell = kcols + ["__cx", "__cy", "__cz"]
    crowds = (tgt.withColumns(_cells("__t", edge)).groupBy(*cell).agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > crowded))
    most = crowds.agg(F.max("__n")).first()[0]
    if most:
        around = materialize(_explode_neighbours(crowds).select(*cell).distinct(), "nearest-crowds")
        placed = materialize(remaining.withColumns(_cells("__p", edge)).join(
            around.withColumn("__crowd", F.lit(True)), cell, "left").drop("__cx", "__cy", "__cz"), "nearest-placed")
        close = placed.where(F.col("__crowd")).drop("__crowd")
        # Targets may lie on a surface, so a finer grid thins them by the square of its step at least.
        for finer in range(ceil(log(most / crowded) / log(growth ** 2)), 0, -1):
            close, _ = search(close, edge / growth ** finer, True, f"nearest-finer{finer}")
        remaining = placed.where(F.col("__crowd").isNull()).drop("__crowd").unionByName(close)

    level = 0
    while True:
        if level == 1 and hint_cols and kcols:
            # The few sources still unsettled learn their group's target
            # bounds: a group without targets settles now, and a tighter
            # bound than the hint settles the others sooner.
            group_bounds = tgt.groupBy(*kcols).agg(*bounds_aggs)
            group_reach = F.greatest(*[F.greatest(F.abs(F.col(f"__p{a}") - F.col(f"__lo{a}")),
                                                  F.abs(F.col(f"__p{a}") - F.col(f"__hi{a}")))
                                       for a in "xyz"])
            remaining = (remaining.join(group_bounds, kcols, "left")
                         .withColumn("__reach", F.when(F.col("__lox").isNull(), F.lit(-1.0))
                                     .otherwise(F.least(F.col("__reach"), group_reach)))
                         .drop(*[f"__{e}{a}" for e in ("lo", "hi") for a in "xyz"]))
        remaining, unsettled = search(remaining, edge, level == 0, f"nearest-level{level}")
        if unsettled == 0:
            break
        edge *= growth
        level += 1

    tid_type = targets.schema[target_id].dataType
    out = [s.select("__row.*", F.col("__best.tid").cast(tid_type).alias(target_id),
                    F.sqrt(F.col("__best.d2")).alias(distance_col)) for s in settled]
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    if whole is None:
        return result
    found = result.select(*[F.col(c).alias(f"__found_{i}") for i, c in enumerate(ids)],
                          target_id, distance_col)
    same = [F.col(c).eqNullSafe(F.col(f"__found_{i}")) for i, c in enumerate(ids)]
    return whole.join(found.hint("merge"), same).select(*src_cols, target_id, distance_col)


def outdated_matches(points: DataFrame, replaced: DataFrame, arrived: DataFrame) -> DataFrame:
    """The rows of ``points`` whose nearest chunk can have changed.

    ``points`` have been matched before: they hold ``level2_id`` and
    ``distance_to_level2``.  Outdated are those of a chunk in ``replaced``,
    those without a chunk whose object now has one in ``arrived``, and those
    that are as close to an arrived chunk as to their own, or closer.  Each is
    looked for no further away than its own chunk.
    """
    group, own = ["box_id", "root_id"], F.col("distance_to_level2")
    lost = points.join(replaced.select("level2_id"), "level2_id", "left_semi")
    others = (points.join(replaced.select("level2_id"), "level2_id", "left_anti")
              .join(arrived, group, "left_semi"))
    bounds = {f"{side}_{a}": F.col(a) + sign * own for side, sign in (("from", -1), ("to", 1)) for a in "xyz"}
    around = others.where(own.isNotNull()).select(
        *group, "point_id", "x", "y", "z", *[c.alias(name) for name, c in bounds.items()])
    found = nearest(around, arrived, "point_id", "level2_id", keys=group, distance_col="found_distance",
                    search_bounds=list(bounds)).select(*group, "point_id", "found_distance")
    closer = (others.join(found, [*group, "point_id"]).where(F.col("found_distance") <= own)
              .drop("found_distance"))
    return (lost.unionByName(others.where(own.isNull())).unionByName(closer)).select(*points.columns)
