"""In-box selection of embedding points and chunks, for all boxes at once.

Each row is tagged with every box that holds it: the box's grid cell gives an
equi-join against a broadcast list of (cell, box), and the exact half-open
bounds are the residual condition.  Then the object must be a target of that
box (points) or have returned points there (chunks).  ``box_id`` joins the key
of everything derived, so overlapping boxes never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.config import EMBEDDING_COMPONENTS
from perivox.functions.geometry import in_box
from perivox.functions.labels import argmax_label, posterior_column
from perivox.functions.scoring import LinearModel, score, valid_embedding
from perivox.operators.boxes import BOUND_COLUMNS, BoxGrid, envelope_filter, grid_cell_columns

POINT_COLUMNS = ["box_id", "point_id", "root_id", "x", "y", "z"]
CHUNK_COLUMNS = ["box_id", "root_id", "level2_id", "x", "y", "z", "size_nm3", "area_nm2"]


def _tag_boxes(rows: DataFrame, grid: BoxGrid, closed: bool = False,
               keep_bounds: bool = False) -> DataFrame:
    """Rows joined to every box that contains their x, y, z position.

    With ``keep_bounds`` the snapped box bounds stay as ``b_{axis}_{min,max}``.
    """
    boxes = grid.cells.select("box_id", "gx", "gy", "gz",
                              *[F.col(c).alias(f"b_{c}") for c in BOUND_COLUMNS])
    located = (rows.where(F.col("x").isNotNull() & F.col("y").isNotNull()
                          & F.col("z").isNotNull())
               .where(envelope_filter(grid))
               .withColumns(grid_cell_columns(grid)))
    return (located.join(boxes, ["gx", "gy", "gz"])
            .where(in_box(box_prefix="b_", closed=closed))
            .drop("gx", "gy", "gz", *([] if keep_bounds else [f"b_{c}" for c in BOUND_COLUMNS])))


def box_points(points: DataFrame, targets: DataFrame, grid: BoxGrid,
               model: LinearModel | None = None,
               components: int = EMBEDDING_COMPONENTS,
               keep_embedding: bool = True, closed: bool = False,
               keep_bounds: bool = False, deduplicate: bool = True,
               stored_components: int | None = None) -> DataFrame:
    """Embedding points of each box's target objects inside the snapped box.

    One row per (box_id, point_id): repeated point rows collapse, a point in
    two boxes gives two rows.  Points whose embedding is not exactly
    ``stored_components`` long (by default ``components``) or has nulls are left
    out; of the others the first ``components`` values are used.  With a ``model`` the rows are scored in the same
    stage (``{class}_posterior``, ``pred_label``); ``keep_bounds`` adds the
    snapped bounds of the box as ``b_{axis}_{min,max}``.  With
    ``deduplicate=False`` repeated rows are kept, for a consumer that
    collapses them itself.
    """
    cols = ["point_id", "root_id", "x", "y", "z", "embedding"]
    pts = points.select(*cols).where(valid_embedding("embedding", stored_components or components))
    if stored_components not in (None, components):
        pts = pts.withColumn("embedding", F.slice("embedding", 1, components))
    tagged = _tag_boxes(pts, grid, closed, keep_bounds)
    wanted = targets.select("box_id", "root_id")
    if deduplicate:
        # Copies share point_id.  They go before the join with the targets, so
        # that no shuffle by object follows it and Spark can split a large one.
        tagged = tagged.dropDuplicates(["box_id", "root_id", "point_id"])
    tagged = tagged.join(wanted, ["box_id", "root_id"], "left_semi")
    out_cols = ["box_id", "point_id", "root_id", "x", "y", "z"]
    if keep_embedding or model is None:
        out_cols.append("embedding")
    out_cols += [f"b_{c}" for c in BOUND_COLUMNS] if keep_bounds else []
    label = None
    if model is not None:
        tagged = score(tagged, model, "embedding", keep_embedding=True)
        names = [posterior_column(c) for c in model.classes]
        out_cols += names
        label = argmax_label([F.col(n) for n in names], model.classes)
    tagged = tagged.select(*out_cols)
    if label is not None:
        tagged = tagged.withColumn("pred_label", label)
    if not keep_embedding and "embedding" in tagged.columns:
        tagged = tagged.drop("embedding")
    return tagged


def found_roots(box_pts: DataFrame) -> DataFrame:
    """Distinct (box_id, root_id) objects that returned at least one box point."""
    return box_pts.select("box_id", "root_id").distinct()


def chunks_in_boxes_of(chunks: DataFrame, objects: DataFrame, grid: BoxGrid,
                       closed: bool = False) -> DataFrame:
    """Chunks inside each box whose (box_id, root_id) is listed in ``objects``.

    One row per (box_id, level2_id); repeated chunk rows collapse.  Chunks
    without a position are in no box.
    """
    tagged = _tag_boxes(chunks.select("root_id", "level2_id", "x", "y", "z",
                                      "size_nm3", "area_nm2"), grid, closed)
    tagged = tagged.join(objects.select("box_id", "root_id"), ["box_id", "root_id"], "left_semi")
    return (tagged.dropDuplicates(["box_id", "root_id", "level2_id"])
            .select(*CHUNK_COLUMNS))


def box_chunks(chunks: DataFrame, roots: DataFrame, grid: BoxGrid,
               closed: bool = False) -> DataFrame:
    """Chunks inside each box, only for objects that returned points there."""
    return chunks_in_boxes_of(chunks, roots, grid, closed)
