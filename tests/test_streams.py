"""Streaming jobs equal their batch form, and replays or restarts add nothing."""

import tempfile
from pyspark.sql import functions as F
from shoplane.operators.reports import completed_payments
from shoplane.sources.tables import  read_table
from shoplane.streaming import notices as SN
from shoplane.streaming import payments as SP
from tests.compare import folder_root

FOLDER = "odd"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_notice_stream_answers_each_notice_once(spark, data_dir):
    root = folder_root(data_dir, FOLDER)
    base = tempfile.mkdtemp(prefix="notices-")
    got = SN.run_notice_stream(spark, root, f"{base}/out", f"{base}/ck")
    SN.notice_batch_processor(f"{base}/out")(read_table(spark, root, "payment_notice"), 99)
    answers = SN.read_sink(spark, f"{base}/out", SN.ANSWER_SCHEMA)
    assert answers.count() == got.count() == read_table(spark, root, "payment_notice").select("notice_id").distinct().count()


def test_a_batch_reads_only_the_days_of_its_requests(spark, data_dir):
    root = folder_root(data_dir, FOLDER)
    out = tempfile.mkdtemp(prefix="days-")
    log = read_table(spark, root, "payment_notice")
    SN.notice_batch_processor(out)(log, 0)
    late = log.orderBy("received_at").limit(3)
    fresh = SN.unanswered(SN.classify_notices(late), out, SN.ANSWER_SCHEMA, "notice_id", SN.day("received_at"), 1)
    days = {str(r.received_at.date()) for r in late.collect()}
    read = {f.split("part=")[1].split("/")[0] for f in fresh.inputFiles() if "part=" in f}
    assert fresh.count() == 0 and read == days


def test_payments_count_once_over_batches_and_restarts(spark, data_dir):
    root = folder_root(data_dir, FOLDER)
    base = tempfile.mkdtemp(prefix="payments-")
    notices, tables = read_table(spark, root, "payment_notice"), f"{base}/tables"
    # One file for each micro-batch; all notices come again after a restart.
    for low, high in ((2, 3), (0, 2)):
        notices.where(F.col("notice_id") % 3 >= low).where(F.col("notice_id") % 3 < high).coalesce(1).write.mode("append").parquet(
            f"{tables}/payment_notice.parquet"
        )
    SP.run_payment_stream(spark, tables, f"{base}/out", f"{base}/ck", max_files_per_trigger=1)
    notices.coalesce(1).write.mode("append").parquet(f"{tables}/payment_notice.parquet")
    found = SP.run_payment_stream(spark, tables, f"{base}/out", f"{base}/ck", max_files_per_trigger=1)
    assert spark.read.parquet(f"{base}/out").select("batch_id").distinct().count() > 1
    want = completed_payments(notices)
    cols = [*SP.PAYMENT, "amount"]
    assert found.count() == want.count()
    assert found.select(cols).exceptAll(want.select(cols)).isEmpty()
