"""Column expressions on hand-built values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplane.functions import scalars as X


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_money_text_has_two_decimals_and_no_separator(spark):
    assert one(spark, X.money_text("c"), "c decimal(22,2)", Decimal("1234567.5")) == "1234567.50"
    assert one(spark, X.money_text("c"), "c decimal(22,2)", None) == ""


def test_long_date(spark):
    assert one(spark, X.long_date("c"), "c timestamp_ntz", dt.datetime(2025, 6, 3, 10, 0)) == "June 03, 2025"


def test_parse_amount_reads_the_leading_number(spark):
    assert one(spark, X.parse_amount("c"), "c string", "12.5kg") == Decimal("12.5")
    assert one(spark, X.parse_amount("c"), "c string", "abc") is None
    assert one(spark, X.parse_amount("c"), "c string", "") is None


def test_asset_public_id_keeps_the_version_segment(spark):
    url = "https://img.example/demo/image/upload/v17/products/a.b.png"
    assert one(spark, X.asset_public_id("c"), "c string", url) == "v17/products/a"
    assert one(spark, X.asset_public_id("c"), "c string", "folder/pic.jpg") == "folder/pic"


def test_address_line2_keeps_separators_around_empty_parts(spark):
    e = F.lit("")
    assert spark.range(1).select(X.address_line2(e, e, e, e, e).alias("x")).first().x == ",  , "


def test_face_image_path(spark):
    ts = dt.datetime(2024, 1, 1, 0, 0, 0, 123999)
    df = spark.createDataFrame([("ID photo.PNG", ts), ("noext", ts), (None, ts)], "f string, ts timestamp_ntz")
    got = [r.x for r in df.select(X.face_image_path(F.col("f"), F.col("ts")).alias("x")).collect()]
    assert got == ["/ID_uploads/1704067200123.PNG", "/ID_uploads/1704067200123", None]


def test_path_key(spark):
    df = spark.createDataFrame([(" 12",), ("12.0",), ("0",), ("abc",), (None,)], "p string")
    assert [r.k for r in df.select(X.path_key("p").alias("k")).collect()] == [12, None, None, None, None]


def test_audit_time_cuts_to_seconds(spark):
    ts = dt.datetime(2024, 3, 10, 2, 30, 5, 999999)
    assert one(spark, X.audit_time("c"), "c timestamp_ntz", ts) == dt.datetime(2024, 3, 10, 2, 30, 5)
