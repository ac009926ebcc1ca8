"""Payment notices applied to the orders as they arrive.

The state store keeps each payment with its amount, so repeats, copies and late notices
find the payment they belong to however long ago it came.  A micro-batch writes only the
payments it changed; the latest row of a payment holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators.reports import completed_payments, paid_per_order
from shoplane.sources.tables import SCHEMAS
from shoplane.streaming.batches import read_sink, run_available, stream_table, write_batch

PAYMENT = ["_oid", "pf_payment_id", "_notice"]
PAYMENT_SCHEMA = "_oid BIGINT, pf_payment_id STRING, _notice BIGINT, amount DECIMAL(12,2), version BIGINT"


def known_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every payment received so far, once, with the amount that holds now."""
    rows = read_sink(spark, out_dir, PAYMENT_SCHEMA)
    return rows.groupBy(*PAYMENT).agg(F.max_by("amount", "version").alias("amount"))


def run_payment_stream(
    spark: SparkSession, root: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all notices that have arrived and return the known payments."""

    def process(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.withColumn("version", F.lit(batch_id).cast("long")), out_dir, batch_id, F.lit("payments"))

    notices = stream_table(spark, root, "payment_notice", SCHEMAS["payment_notice"], max_files_per_trigger)
    run_available(completed_payments(notices), process, checkpoint, mode="update")
    return known_payments(spark, out_dir)


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The orders after their payments: one paid in full is complete and, if it was pending, in processing.

    Adds payments, paid and is_paid.  An order without a total is never paid in full.
    """
    tally = paid_per_order(payments).drop("unreadable")
    joined = orders.join(tally, F.col("OrderId") == F.col("_oid"), "left").drop("_oid")
    counted = joined.withColumns({
        "payments": F.coalesce("payments", F.lit(0)).cast("long"),
        "paid": F.coalesce("paid", F.lit(0)).cast("decimal(22,2)"),
    }).withColumn("is_paid", F.coalesce((F.col("payments") > 0) & (F.col("paid") >= F.col("TotalAmount")), F.lit(False)))
    moves_on = F.col("is_paid") & (F.lower(F.trim("OrderStatus")) == "pending")
    return counted.withColumns({
        "OrderStatus": F.when(moves_on, "Processing").otherwise(F.col("OrderStatus")),
        "PaymentStatus": F.when(F.col("is_paid"), "COMPLETE").otherwise(F.col("PaymentStatus")),
    })
