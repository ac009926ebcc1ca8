"""Confirmation outbox fed by the stream of confirmation-mail requests.

Each micro-batch records its valid requests (once per request_id) and appends to the
outbox every pending order it names that the outbox does not hold yet, with the rendered
document.  The outbox never holds an order twice, whatever replays or restarts happen, and
late requests are never dropped.  ``catch_up`` does the same for requests that the stream
never saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions import jsonbody as J
from shoplane.operators.confirmations import OUTBOX_COLUMNS, outbox_rows, render_confirmations
from shoplane.sources import requests as R
from shoplane.sources.tables import SCHEMAS, Shop
from shoplane.streaming.batches import day, read_sink, run_available, stream_table, unanswered, write_batch

REQUEST_SCHEMA = "request_id BIGINT, request_ts TIMESTAMP_NTZ, OrderId BIGINT"
OUTBOX_SCHEMA = "OrderId BIGINT, recipient STRING, subject STRING, html STRING"
#: Orders with neighbouring ids share a part of the outbox.
ORDERS_PER_PART = 100_000


def valid_confirmation_requests(batch: DataFrame) -> DataFrame:
    reqs = R.with_body(R.requests_of(batch, R.CONFIRMATION_MAIL))
    order_id = J.whole(F.col("v"), "orderId")
    return reqs.select("request_id", "request_ts", F.when(order_id > 0, order_id).alias("OrderId")).filter(
        F.col("OrderId").isNotNull()
    )


def outbox_batch_processor(root: str, out_dir: str):
    """The ``foreachBatch`` function that records requests and appends missing orders."""
    requests, outbox = f"{out_dir}/requests", f"{out_dir}/outbox"

    def process(batch: DataFrame, batch_id: int) -> None:
        sent, orders = day("request_ts"), F.floor(F.col("OrderId") / ORDERS_PER_PART).cast("string")
        asked = valid_confirmation_requests(batch).persist()
        write_batch(unanswered(asked, requests, REQUEST_SCHEMA, "request_id", sent, batch_id), requests, batch_id, sent)
        # Repeated requests count here too: an earlier run may have recorded them and ended before it wrote the order.
        shop = Shop(batch.sparkSession, root)
        named = outbox_rows(shop, asked).select("OrderId").persist()
        missing = unanswered(named, outbox, OUTBOX_SCHEMA, "OrderId", orders, batch_id)
        chosen = shop.shop_order.join(missing, "OrderId", "left_semi")
        lines = shop.order_items.join(missing.withColumnRenamed("OrderId", "OrderID"), "OrderID", "left_semi")
        write_batch(render_confirmations(shop.with_tables(shop_order=chosen, order_items=lines)), outbox, batch_id, orders)
        named.unpersist()
        asked.unpersist()

    return process


def outbox_result(spark: SparkSession, root: str, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """One row per order that the outbox holds, with its request tally; only what one batch added if it is named."""
    requests = read_sink(spark, f"{out_dir}/requests", REQUEST_SCHEMA)
    held = read_sink(spark, f"{out_dir}/outbox", OUTBOX_SCHEMA).select("OrderId")
    if batch_id is not None:
        held = held.join(read_sink(spark, f"{out_dir}/outbox", OUTBOX_SCHEMA, besides=batch_id), "OrderId", "left_anti")
    return outbox_rows(Shop(spark, root), requests).join(held, "OrderId", "left_semi").select(*OUTBOX_COLUMNS)


def catch_up(spark: SparkSession, root: str, out_dir: str, run: int) -> DataFrame:
    """Append what the log asks for and the outbox lacks, and return those rows.

    ``run`` numbers the catch-up runs from 0.  A run that was cut off is repeated under its
    number and replaces what it had written; any later run finds nothing left to add.
    """
    batch_id = -1 - run  # never the id of a micro-batch
    outbox_batch_processor(root, out_dir)(Shop(spark, root).api_request, batch_id)
    return outbox_result(spark, root, out_dir, batch_id)


def run_outbox_stream(
    spark: SparkSession, root: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = stream_table(spark, root, "api_request", SCHEMAS["api_request"], max_files_per_trigger).filter(
        F.col("route") == R.CONFIRMATION_MAIL
    )
    run_available(stream, outbox_batch_processor(root, out_dir), checkpoint)
    return outbox_result(spark, root, out_dir)
