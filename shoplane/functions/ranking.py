"""Ranks and dense ids that stay balanced when one group holds most rows.

A window ``row_number().over(partitionBy(g).orderBy(o))`` sends every row of a
group to one task; when a single user or product holds a third of a table, that
task does a third of the work.  ``rank_within`` instead range-partitions on
(group, order), so the sampler splits a hot group over several partitions,
numbers rows inside each sorted partition, and adds the count of the group's
rows in earlier partitions.  The per-(partition, group) count table has at most
(partitions + groups) rows and is the only thing that is aggregated.

The range-sorted frame is written once with ``checkpoint()`` to the shared
work folder: both the count table and the final join read that one copy, so
the partition a row landed in is fixed even if an executor is lost (range
bounds come from sampling and would differ if the exchange ran twice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based row number of each row inside its ``by`` group.

    ``order`` must make the order total (end it with a unique column) so the
    result does not depend on how the input was split.  ``by = []`` numbers the
    whole frame, which is how dense ids are assigned.
    """
    n = _partitions(df, partitions)
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    group_alias = [f"_g{i}" for i in range(len(by))]
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftrightunsigned("_mid", _LOCAL_BITS))
        .withColumn("_loc", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    work_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid", *[F.col(c).alias(a) for c, a in zip(by, group_alias)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_lo")
    )
    earlier = Window.partitionBy(*group_alias).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumnRenamed(
        "_pid", "_cpid"
    )
    cond = [F.col("_pid") == F.col("_cpid")] + [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(by, group_alias)]
    joined = ordered.join(counts, cond, "inner")
    rank = (F.col("_before") + F.col("_loc") - F.col("_lo") + F.lit(1)).cast("bigint")
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(name))


def total_before(df: DataFrame, by: str, order: list[Column], value: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in the row's ``by`` group, 0 for the first.

    ``order`` must make the order total.  As in ``rank_within``, a hot group spans several
    partitions, and only one sum for each partition and group is handed on.
    """
    keys = [F.col(by).asc_nulls_first(), *order]
    spread = df.repartitionByRange(_partitions(df, None), *keys).withColumn("_pid", F.spark_partition_id())
    work_dir(df.sparkSession)
    spread = spread.checkpoint(eager=True)
    whole = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = spread.groupBy(F.col("_pid").alias("_part"), F.col(by).alias("_group")).agg(F.sum(value).alias("_sum"))
    carried = sums.select("_part", "_group", F.sum("_sum").over(whole).alias("_carried")).where("_carried is not null")
    within = Window.partitionBy("_pid", by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = spread.withColumn("_inside", F.sum(value).over(within))
    same = (F.col("_pid") == F.col("_part")) & F.col(by).eqNullSafe(F.col("_group"))
    total = F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return inside.join(carried, same, "left").select(*df.columns, total.alias(name))


def assign_ids(
    df: DataFrame,
    order: list[Column],
    base: Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Give every row a new id ``base + rank`` in ``order``: dense, distinct, above ``base``.

    ``base`` is normally a scalar subquery of the existing maximum key, so ids
    stay above every stored one without a driver round trip.
    """
    ranked = rank_within(df, [], order, "_new_rank", partitions)
    return ranked.withColumn(name, (base + F.col("_new_rank")).cast("bigint")).drop("_new_rank")


def max_key(table: DataFrame, key: str) -> Column:
    """Scalar subquery: the largest ``key`` of ``table``, 0 when it is empty."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
