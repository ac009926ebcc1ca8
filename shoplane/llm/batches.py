"""Limits on what one task holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.session import fresh_path, work_dir

BATCH_BYTES = 32 << 20
BROADCAST_ROWS = 200_000


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes, so that many long texts in a row do not fill a worker's memory.

    Spark only bounds their rows unless told otherwise; a smaller limit already set is left alone.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key, str(2**31 - 1)).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Store a table of narrow rows, and mark it for broadcast if it has at most BROADCAST_ROWS."""
    work_dir(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def numbered(docs: DataFrame) -> DataFrame:
    """Store the rows, each as ``row`` with a ``number`` of its own that every later read agrees on."""
    spark = docs.sparkSession
    path = fresh_path(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered rows whose number is not among ``dropped``, as they were before they were numbered."""
    return rows.join(broadcast_if_small(dropped.select("number")), "number", "left_anti").select("row.*")
