"""Payment-gateway notices answered as a stream.

A notice is accepted only when its status is exactly 'COMPLETE'.  No order is
changed: the answer is recorded, nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.sources.tables import SCHEMAS
from shoplane.streaming.batches import day, read_sink, run_available, stream_table, unanswered, write_batch

ANSWER_SCHEMA = "notice_id BIGINT, received_at TIMESTAMP_NTZ, custom_int1 BIGINT, accepted BOOLEAN, response STRING"


def classify_notices(notices: DataFrame) -> DataFrame:
    """One answer per distinct notice_id (exact replays count once)."""
    accepted = F.coalesce(F.col("payment_status") == "COMPLETE", F.lit(False))
    return notices.dropDuplicates(["notice_id"]).select(
        "notice_id",
        "received_at",
        "custom_int1",
        accepted.alias("accepted"),
        F.when(accepted, F.lit("OK")).otherwise(F.lit("Invalid ITN")).alias("response"),
    )


def notice_batch_processor(out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        received = day("received_at")
        fresh = unanswered(classify_notices(batch), out_dir, ANSWER_SCHEMA, "notice_id", received, batch_id)
        write_batch(fresh, out_dir, batch_id, received)

    return process


def run_notice_stream(spark: SparkSession, root: str, out_dir: str, checkpoint: str) -> DataFrame:
    stream = stream_table(spark, root, "payment_notice", SCHEMAS["payment_notice"])
    run_available(stream, notice_batch_processor(out_dir), checkpoint)
    return read_sink(spark, out_dir, ANSWER_SCHEMA)
