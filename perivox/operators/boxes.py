"""Box control-table operators: lookup, snapping, corners, targets, overlaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perivox.config import DEFAULT_RESOLUTION
from perivox.functions.geometry import AXES, snap

BOUND_COLUMNS = [f"{a}_{s}" for s in ("min", "max") for a in AXES]


def select_boxes(boxes: DataFrame, box_ids: Sequence[int]) -> DataFrame:
    """Rows of the listed box ids; unknown ids give no row."""
    return boxes.where(F.col("box_id").isin([int(b) for b in box_ids]))


def snap_boxes(boxes: DataFrame,
               resolution: Sequence[float] = DEFAULT_RESOLUTION) -> DataFrame:
    """Snap both bounds of every box to the voxel grid (truncate toward zero)."""
    res = dict(zip(AXES, resolution))
    return boxes.withColumns({c: snap(c, res[c[0]]) for c in BOUND_COLUMNS})


def box_corners(boxes: DataFrame) -> DataFrame:
    """Lower and upper corner vectors of the original, unsnapped bounds."""
    return boxes.select(
        "box_id",
        F.array(*[F.col(f"{a}_min") for a in AXES]).alias("corner_min"),
        F.array(*[F.col(f"{a}_max") for a in AXES]).alias("corner_max"))


def targets_for_boxes(targets: DataFrame, boxes: DataFrame) -> DataFrame:
    """Distinct (box_id, root_id) target pairs of boxes that exist."""
    return (targets.where(F.col("box_id").isNotNull() & F.col("root_id").isNotNull())
            .join(boxes.select("box_id"), "box_id", "left_semi")
            .select("box_id", "root_id").distinct())


def limit_targets(targets: DataFrame, boxes: DataFrame, n: int,
                  order_by: str = "root_id") -> DataFrame:
    """Trial mode: the first ``n`` distinct targets of each box, ranked by ``order_by``.

    Any column of ``targets`` can give the order; of repeated targets the
    lowest value counts, and nulls come first.  ``row_number() <= n`` lets
    Spark keep at most ``n`` rows per box on each side of the shuffle.
    """
    rows = (targets.where(F.col("box_id").isNotNull() & F.col("root_id").isNotNull())
            .join(boxes.select("box_id"), "box_id", "left_semi")
            .groupBy("box_id", "root_id").agg(F.min(order_by).alias("__order")))
    w = Window.partitionBy("box_id").orderBy(F.col("__order").asc(), F.col("root_id").asc())
    return (rows.withColumn("target_rank", F.row_number().over(w))
            .where(F.col("target_rank") <= n)
            .select("box_id", "root_id", F.col("target_rank").cast("int")))


def box_target_counts(targets: DataFrame, boxes: DataFrame) -> DataFrame:
    """Distinct target objects per box; boxes without targets count 0."""
    counts = (targets.where(F.col("root_id").isNotNull())
              .groupBy("box_id").agg(F.count_distinct("root_id").alias("n_targets")))
    return (boxes.select("box_id").join(counts, "box_id", "left")
            .select("box_id", F.coalesce("n_targets", F.lit(0)).cast("long").alias("n_targets")))


@dataclass(frozen=True)
class BoxGrid:
    """A coarse grid over space used to find the boxes near a position.

    Each box is listed in every grid cell it touches, so an in-box test is an
    equi-join on the cell followed by the exact bounds check, instead of a
    comparison of every row with every box.
    """

    edge: float
    cells: DataFrame
    envelope: dict[str, float]


def box_grid(snapped: DataFrame, max_cells_per_axis: int = 16) -> BoxGrid:
    """Grid cells of the snapped boxes, plus the envelope of all boxes.

    The cell edge is the median box extent, raised where needed so that no
    box spans more than ``max_cells_per_axis`` cells along an axis.  Only
    seven numbers are read back to the driver.
    """
    extent = F.greatest(*[F.col(f"{a}_max") - F.col(f"{a}_min") for a in AXES])
    stats = snapped.agg(
        F.percentile_approx(extent, 0.5).alias("median_extent"),
        F.max(extent).alias("max_extent"),
        *[F.min(f"{a}_min").alias(f"{a}_min") for a in AXES],
        *[F.max(f"{a}_max").alias(f"{a}_max") for a in AXES],
    ).first()
    if stats is None or stats["median_extent"] is None:
        edge = 1.0
        envelope = {c: 0.0 for c in BOUND_COLUMNS}
    else:
        edge = max(float(stats["median_extent"]),
                   float(stats["max_extent"]) / max_cells_per_axis, 1.0)
        envelope = {c: float(stats[c]) for c in BOUND_COLUMNS}
    e = F.lit(edge)
    cells = snapped
    for a in AXES:
        lo = F.floor(F.col(f"{a}_min") / e)
        hi = F.floor(F.col(f"{a}_max") / e)
        cells = cells.withColumn(f"g{a}", F.explode(F.sequence(lo, hi)))
    return BoxGrid(edge, cells, envelope)


def grid_cell_columns(grid: BoxGrid, prefix: str = "") -> dict[str, "F.Column"]:
    e = F.lit(grid.edge)
    return {f"g{a}": F.floor(F.col(f"{prefix}{a}") / e) for a in AXES}


def envelope_filter(grid: BoxGrid, prefix: str = ""):
    """Literal bounds of all boxes, so the Parquet scan can skip row groups."""
    cond = F.lit(True)
    for a in AXES:
        c = F.col(f"{prefix}{a}")
        cond = cond & (c >= F.lit(grid.envelope[f"{a}_min"])) & (c <= F.lit(grid.envelope[f"{a}_max"]))
    return cond


def box_overlap_pairs(snapped: DataFrame) -> DataFrame:
    """Pairs of boxes whose half-open snapped regions share positive volume.

    Candidate pairs come from boxes sharing a grid cell, so the number of
    comparisons follows the overlap, not the square of the box count.
    """
    grid = box_grid(snapped)
    a = grid.cells.select("box_id", "gx", "gy", "gz", *BOUND_COLUMNS)
    b = a.select([F.col(c).alias(f"b_{c}") for c in a.columns])
    pairs = (a.join(b, (a.gx == b.b_gx) & (a.gy == b.b_gy) & (a.gz == b.b_gz)
                    & (a.box_id < b.b_box_id))
             .select(F.col("box_id").alias("box_a"), F.col("b_box_id").alias("box_b"),
                     *BOUND_COLUMNS, *[f"b_{c}" for c in BOUND_COLUMNS])
             .dropDuplicates(["box_a", "box_b"]))
    lengths = [F.least(F.col(f"{x}_max"), F.col(f"b_{x}_max"))
               - F.greatest(F.col(f"{x}_min"), F.col(f"b_{x}_min")) for x in AXES]
    return (pairs.where(lengths[0] > 0).where(lengths[1] > 0).where(lengths[2] > 0)
            .select("box_a", "box_b",
                    (lengths[0] * lengths[1] * lengths[2]).alias("overlap_nm3")))
