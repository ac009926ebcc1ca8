"""Running totals over a whole table in a given order, without one task that sees it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.batches import broadcast_if_small

SLICE_ROWS = 100_000
_HASH_RANGE = 2.0**63


def running_totals(
    rows: DataFrame, within: list[str], order: list[str], key: str, weight: Column, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add ``before``: the weight of all rows that come earlier.

    Rows are ordered by ``order``, then by ``key``, a non-negative 63-bit hash that
    makes the order total.  Totals start anew for each value of ``within``; nulls
    are values of their own.

    Rows that agree on ``within`` and ``order`` are cut into ranges of ``key`` of
    about ``slice_rows`` rows.  Only the ranges' sums are added up in order, so a
    group that holds most of the table is spread over many tasks, and nothing
    depends on how the table was partitioned.
    """
    cell = [*within, *order]
    rows = rows.withColumn("_weight", weight.cast("long"))
    cells = rows.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / slice_rows).alias("_slices"))
    rows = _join(rows, cells, cell)
    rows = rows.withColumn("_slice", F.floor(F.col(key) / _HASH_RANGE * F.col("_slices"))).drop("_slices")

    sliced = [*cell, "_slice"]
    sums = rows.groupBy(*sliced).agg(F.sum("_weight").alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy(*[F.col(c).asc_nulls_last() for c in [*order, "_slice"]])
    sums = sums.withColumn("_offset", F.sum("_sum").over(earlier) - F.col("_sum")).drop("_sum")
    inside = Window.partitionBy(*sliced).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_inside", F.sum("_weight").over(inside) - F.col("_weight"))
    rows = _join(rows, sums, sliced)
    return rows.withColumn("before", F.col("_offset") + F.col("_inside")).drop("_slice", "_offset", "_inside", "_weight")


def _join(rows: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Join on columns where null equals null; ``table`` has each combination once."""
    keys = [f"_r{i}" for i in range(len(columns))]
    table = broadcast_if_small(table.withColumnsRenamed(dict(zip(columns, keys))))
    same = F.lit(True)
    for column, key in zip(columns, keys):
        same = same & F.col(column).eqNullSafe(F.col(key))
    return rows.join(table, same).drop(*keys)
