"""Geometry expressions over scalar x, y, z columns (nanometres)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")


def snap(bound: Column | str, resolution: float) -> Column:
    """Snap a bound to the voxel grid: divide, truncate toward zero, multiply.

    Both the lower and the upper bound are truncated; neither is rounded
    outward, so -15.5 at 8 nm gives -8 and 15.5 gives 8.
    """
    c = F.col(bound) if isinstance(bound, str) else bound
    return (c / F.lit(float(resolution))).cast("long").cast("double") * F.lit(float(resolution))


def in_box(prefix: str = "", box_prefix: str = "", closed: bool = False) -> Column:
    """Whether ``{prefix}x, y, z`` lie inside ``{box_prefix}{axis}_min/max``.

    Boxes are half-open, ``min <= c < max``, unless ``closed``.  A NULL
    coordinate is in no box.
    """
    cond = F.lit(True)
    for a in AXES:
        c = F.col(f"{prefix}{a}")
        lo = F.col(f"{box_prefix}{a}_min")
        hi = F.col(f"{box_prefix}{a}_max")
        upper = (c <= hi) if closed else (c < hi)
        cond = cond & c.isNotNull() & (c >= lo) & upper
    return cond


def squared_distance(a: Sequence[str], b: Sequence[str]) -> Column:
    """Squared Euclidean distance between two coordinate column lists."""
    total = None
    for ca, cb in zip(a, b):
        d = F.col(ca) - F.col(cb)
        term = d * d
        total = term if total is None else total + term
    return total


def distance(a: Sequence[str], b: Sequence[str]) -> Column:
    """Euclidean distance between two coordinate column lists."""
    return F.sqrt(squared_distance(a, b))


def cell(coord: Column | str, edge: float) -> Column:
    """Index of the grid cell of edge ``edge`` holding a coordinate."""
    c = F.col(coord) if isinstance(coord, str) else coord
    return F.floor(c / F.lit(float(edge))).cast("long")
