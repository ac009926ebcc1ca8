"""What held at a moment: the state that earlier changes left for each probe.

Changes and probes of one key are ordered by time.  A window over the key would put a hot
key into one task.  Instead the rows are range-partitioned by (key, time), so that such a
key spans many tasks; each partition works out its own part, and only what a key's
earlier partitions end with is handed on.  That table has a row per partition and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.session import work_dir

#: A time before every request.
START = -(2**62)


def _placed(probes: DataFrame, changes: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """Probes and changes in one frame, spread by (key, time) and stored, so that both later reads see the same partitions."""
    work_dir(probes.sparkSession)
    kinds = dict(changes.dtypes)
    asked = probes.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_side"), F.struct("*").alias("_row"),
        *[F.lit(None).cast(kinds[v]).alias(v) for v in values],
    )
    made = changes.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"), F.lit(None).alias("_row"), *values)
    parts = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = asked.unionByName(made.where(F.col("_key").isNotNull())).repartitionByRange(parts, "_key", "_at", "_side")
    return rows.withColumn("_part", F.spark_partition_id()).checkpoint()


def _with_earlier(rows: DataFrame, values: list[str], within: list[Column], ends: list[Column], carry, join) -> DataFrame:
    """The probes, with ``join(value in their own partition, value carried on from earlier ones)``."""
    ahead = Window.partitionBy("_part", "_key").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.select("_part", "_key", "_side", "_row", *[w.over(ahead).alias(v) for v, w in zip(values, within)])
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("_part", "_key").agg(*[e.alias(v) for v, e in zip(values, ends)])
    carried = last.select(F.col("_part").alias("_p"), F.col("_key").alias("_k"), *[carry(v).over(before).alias(f"_{v}") for v in values])
    # Only keys that span several partitions have anything to hand on.
    carried = carried.where(" or ".join(f"_{v} is not null" for v in values))
    both = inside.where("_side = 0").join(carried, (F.col("_part") == F.col("_p")) & (F.col("_key") == F.col("_k")), "left")
    return both.select("_row.*", *[join(F.col(v), F.col(f"_{v}")).alias(v) for v in values])


def as_of(probes: DataFrame, changes: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """Add to each probe the latest non-null value of each column among earlier changes of its key.

    Both frames have ``key`` and ``at``.  A change counts for probes of a later time only, so
    a request does not see its own effect.  Wrap a value in a struct where null is a value.
    Changes of one key at one time must not set the same column.
    """
    rows = _placed(probes, changes, key, at, values)
    return _with_earlier(
        rows,
        values,
        [F.last(v, ignorenulls=True) for v in values],
        [F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_at"))) for v in values],
        lambda v: F.last(v, ignorenulls=True),
        lambda own, carried: F.coalesce(own, carried),
    )


def sum_before(probes: DataFrame, changes: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Add to each probe the sum of ``value`` over earlier changes of its key, 0 if there are none."""
    rows = _placed(probes, changes, key, at, [value])
    none = F.lit(0).cast("long")
    return _with_earlier(
        rows, [value], [F.sum(value)], [F.sum(value)], F.sum, lambda own, carried: F.coalesce(own, none) + F.coalesce(carried, none)
    )
