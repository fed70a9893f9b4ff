"""Consecutive numbering of a whole DataFrame in a total order, without a single-partition window over its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, slices: list[Column], order: list[Column], name: str = "row_num",
                start: Column | int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... by ``slices`` (ascending, NULLs last), then by ``order``.

    Rows are numbered within each slice, which is computed from the row alone,
    and the sizes of all earlier slices are added from a table with one row
    per slice. Choose slices that are few and that fit one task each.
    Together with ``order`` they must order the rows totally.
    """
    keys = [f"_slice{i}" for i in range(len(slices))]
    sliced = df.withColumns(dict(zip(keys, slices, strict=True)))
    in_turn = Window.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"{k}_of") for k in keys], F.coalesce(F.sum("_n").over(in_turn), F.lit(0)).alias("_before"))
    numbered = sliced.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_of"))
    first = start if isinstance(start, Column) else F.lit(start)
    return numbered.join(before, same).select(*df.columns, (first + F.col("_before") + F.col("_pos") - 1).alias(name))
