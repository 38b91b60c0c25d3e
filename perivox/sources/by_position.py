"""Tables stored by position, so that a box reads only the parts around it.

Rows are ordered along a Z-order curve and cut into parts of equally many
rows, each in its own folder.  A small index keeps the bounds and the size of
every part.  A box is read by finding the parts that its bounds overlap in the
index and then opening only these.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perivox.functions.geometry import AXES, in_box
from perivox.operators.boxes import BOUND_COLUMNS, box_grid
from perivox.session import materialize

# Bits per axis of a place on the curve; three axes fill a signed 64-bit integer.
CURVE_BITS = 21
# A table is cut into this many parts, but a part has neither fewer nor more rows than these.
PARTS, LEAST_ROWS, MOST_ROWS = 256, 1000, 500_000


def order_on_curve(rows: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """``rows`` with their place ``curve`` on the Z-order curve through ``bounds``.

    The place takes the bits of x, y and z in turn.  What lies outside the
    bounds is placed at their edge.
    """
    last = 2 ** CURVE_BITS - 1
    cells = {}
    for name in AXES:
        low, high = bounds[name]
        step = max(high - low, 1e-9) / last
        cells[f"cell_{name}"] = F.floor(F.greatest(F.lit(0.0), F.least(
            F.lit(float(last)), (F.col(name) - low) / step))).cast("long")
    bits = [f"shiftleft(shiftright(cell_{name}, {bit}) & 1L, {3 * bit + axis})"
            for axis, name in enumerate(AXES) for bit in range(CURVE_BITS)]
    return rows.withColumns(cells).withColumn("curve", F.expr(" | ".join(bits))).drop(*cells)


def _with_part(rows: DataFrame) -> T.StructType:
    return T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType())])


class PositionStore:
    """One table stored by position under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, id_column: str, least_rows: int = LEAST_ROWS) -> None:
        """Store every distinct id with a position once, with all its columns.

        The folder must be new.  Rows without x, y or z are in no box and are
        left out.
        """
        located = rows.where(" AND ".join(f"{a} IS NOT NULL AND NOT isnan({a})" for a in AXES))
        # A few far rows must not stretch the curve until all others share a place on it.
        found = located.agg(F.count(F.lit(1)).alias("n"), *[
            F.percentile_approx(a, [0.001, 0.999]).alias(a) for a in AXES]).first()
        bounds = {a: tuple(found[a] or (0.0, 0.0)) for a in AXES}
        parts = max(1, ceil(found.n / MOST_ROWS), min(PARTS, found.n // least_rows))
        (order_on_curve(located.dropDuplicates([id_column]), bounds)
         .repartitionByRange(parts, "curve").withColumn("part", F.spark_partition_id())
         .sortWithinPartitions("part", "curve").drop("curve")
         .write.partitionBy("part").parquet(f"{self.path}/rows"))
        schema = _with_part(rows)
        (self.spark.read.schema(schema).parquet(f"{self.path}/rows").groupBy("part")
         .agg(F.count(F.lit(1)).alias("n_rows"), *[F.min(a).alias(f"{a}_min") for a in AXES],
              *[F.max(a).alias(f"{a}_max") for a in AXES])
         .coalesce(1).write.parquet(f"{self.path}/index"))
        rows.limit(0).write.parquet(f"{self.path}/columns")

    @property
    def index(self) -> DataFrame:
        """Per part its number of rows and the bounds of their positions."""
        return self.spark.read.parquet(f"{self.path}/index")

    @property
    def rows(self) -> DataFrame:
        """All rows with their ``part``; filters on it skip whole folders."""
        schema = _with_part(self.spark.read.parquet(f"{self.path}/columns"))
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows")

    def parts_of(self, boxes: DataFrame) -> DataFrame:
        """``box_id, part, n_rows`` of every part whose bounds overlap a box's.

        Boxes and parts meet in the cells of a grid that suits both.  Parts are
        cut to the region of all boxes first, so a wide one does not coarsen it.
        """
        around = boxes.agg(*[F.min(f"{a}_min").alias(f"{a}_min") for a in AXES],
                           *[F.max(f"{a}_max").alias(f"{a}_max") for a in AXES]).first()
        parts = self.index
        for a in AXES:
            low, high = F.lit(around[f"{a}_min"]), F.lit(around[f"{a}_max"])
            parts = parts.where((F.col(f"{a}_min") < high) & (F.col(f"{a}_max") >= low)).withColumns({
                f"{a}_min": F.greatest(f"{a}_min", low), f"{a}_max": F.least(f"{a}_max", high)})
        both = boxes.select("box_id", F.lit(None).cast("int").alias("part"),
                            F.lit(None).cast("long").alias("n_rows"), *BOUND_COLUMNS).unionByName(
            parts.withColumn("box_id", F.lit(None).cast("long")))
        cells = box_grid(both).cells
        wanted = cells.where(F.col("box_id").isNotNull()).select(
            "box_id", "gx", "gy", "gz", *[F.col(c).alias(f"b_{c}") for c in BOUND_COLUMNS])
        overlap = [condition for a in AXES for condition in (
            F.col(f"{a}_min") < F.col(f"b_{a}_max"), F.col(f"{a}_max") >= F.col(f"b_{a}_min"))]
        found = cells.where(F.col("part").isNotNull()).drop("box_id").join(wanted, ["gx", "gy", "gz"])
        for condition in overlap:
            found = found.where(condition)
        return found.select("box_id", "part", "n_rows").distinct()

    def read_boxes(self, boxes: DataFrame) -> DataFrame:
        """The rows in each box (half-open, as snapped) with its ``box_id``; other parts stay closed."""
        parts = materialize(self.parts_of(boxes).drop("n_rows").join(
            boxes.select("box_id", *[F.col(c).alias(f"b_{c}") for c in BOUND_COLUMNS]), "box_id"), "box-parts")
        return (self.rows.join(parts, "part").where(in_box(box_prefix="b_"))
                .drop("part", *[f"b_{c}" for c in BOUND_COLUMNS]))
