"""Per-key running values over an ordered sequence, without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SLICE = 100_000


def last_valid_before(df: DataFrame, key: str, order: list[str], value: str, valid: Column,
                      name: str = "previous", slice_width: int = SLICE) -> DataFrame:
    """Add ``name``: per ``key``, the ``value`` of the last earlier row (by ``order``) where ``valid``.

    ``order`` must make rows of one key totally ordered and start with a
    number. A window partitioned by ``key`` would sort all rows of a key in one
    task, so a key holding a large share of the rows would stall the job. Instead:

    1. the first order column is cut into ranges of ``slice_width``, computed
       from the row alone, so every use of the rows agrees on them;
    2. within each (range, key) slice, a window finds the last valid value
       before each row;
    3. each slice's last valid value goes to a summary table with one row per
       (range, key), and a window over it hands each slice the last valid
       value of the key's earlier slices.
    """
    ranked = df.withColumn("_valid", F.coalesce(valid, F.lit(False))).withColumn(
        "_part", F.floor(F.col(order[0]) / slice_width))
    ordering = F.struct(*[F.col(c) for c in order])
    in_slice = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranked.withColumn("_local", F.last(F.when(F.col("_valid"), F.col(value)), ignorenulls=True).over(in_slice))
    slices = ranked.groupBy("_part", key).agg(
        F.max_by(F.when(F.col("_valid"), F.col(value)), F.when(F.col("_valid"), ordering)).alias("_slice_last"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(F.col("_part").alias("_of_part"), F.col(key).alias("_of_key"),
                            F.last("_slice_last", ignorenulls=True).over(earlier).alias("_carry"))
    same = F.col("_part").eqNullSafe(F.col("_of_part")) & F.col(key).eqNullSafe(F.col("_of_key"))
    return (
        local.join(carried, same, "left")
        .withColumn(name, F.coalesce("_local", "_carry"))
        .drop("_valid", "_part", "_local", "_carry", "_of_part", "_of_key")
    )
