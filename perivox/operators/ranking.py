"""Exact row numbers within groups that may be very large.

``row_number()`` over a window sorts each whole group in one task.  Here a
group is first cut into contiguous ranges of its ordering value at
approximate quantiles; each range is numbered in its own task, and the sizes
of the earlier ranges (a small table) are added as an offset.  The ranges
follow the ordering, so the numbers equal those of a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_row_number(df: DataFrame, partition_by: Sequence[str], order_prefix: Sequence[str],
                     split_col: str, descending: bool, tiebreak: Sequence[str],
                     out: str, n_splits: int = 64, accuracy: int = 10_000) -> DataFrame:
    """Add ``out``: 1-based row number within ``partition_by``.

    Rows are ordered by ``order_prefix`` ascending (a few distinct values),
    then ``split_col`` (ascending or ``descending``; it must not be NULL),
    then ``tiebreak`` ascending.
    """
    part = list(partition_by)
    grp = part + list(order_prefix)
    fractions = [i / n_splits for i in range(1, n_splits)]
    bounds = (df.groupBy(*grp)
              .agg(F.array_distinct(F.percentile_approx(split_col, fractions, accuracy))
                   .alias("__bounds")))
    bucket = F.size(F.filter(F.col("__bounds"), lambda b: b <= F.col(split_col)))
    keyed = (df.join(bounds, grp, "left")
             .withColumn("__bucket", bucket if not descending else -bucket)
             .drop("__bounds"))
    counts = keyed.groupBy(*grp, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_prefix],
                                                F.col("__bucket"))
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    split_order = F.col(split_col).desc() if descending else F.col(split_col).asc()
    inner = Window.partitionBy(*grp, "__bucket").orderBy(split_order,
                                                          *[F.col(c).asc() for c in tiebreak])
    return (keyed.join(offsets.drop("__n"), grp + ["__bucket"], "left")
            .withColumn(out, (F.col("__offset") + F.row_number().over(inner)).cast("int"))
            .drop("__bucket", "__offset"))
