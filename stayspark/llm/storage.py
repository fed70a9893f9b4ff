"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayspark.session import new_run_dir


class Workspace:
    """The intermediate tables of one run, written under the shared root.

    Writing a table cuts the lineage, so a lost executor costs a re-read and
    not a recomputation of everything before it.
    """

    def __init__(self, spark, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back."""
        self._count += 1
        path = os.path.join(self.path, f"{self._count:03d}_{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; else leave the join to shuffle.

    Meant for narrow written tables: the count reads only Parquet footers.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def set_apart(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``df`` with all columns but ``used`` in a single one, and a function that restores them.

    An operator that names columns of its own then clashes with none of its caller's. The function takes the
    operator's result and any columns to add, which replace those of the same name.
    """
    others = [c for c in df.columns if c not in used]
    packed = df.select(*[c for c in df.columns if c in used], F.struct(F.lit(0).alias("_"), *[df[f"`{c}`"].alias(f"{i}") for i, c in enumerate(others)]).alias("_others"))

    def restore(result: DataFrame, *added: str) -> DataFrame:
        kept = [F.col(c) if c in used else F.col("_others")[f"{others.index(c)}"].alias(c) for c in df.columns if c not in added]
        return result.select(*kept, *added)

    return packed, restore
