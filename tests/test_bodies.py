"""Which request bodies count as one JSON object, read as a batch and as a stream."""

import pytest
from pyspark.sql import functions as F

from shoplane.operators.intake import BODY_SCHEMAS, needs_body, parse_requests, typed_requests
from shoplane.sources import requests as R
from shoplane.sources.tables import SCHEMAS

# Deliberately damaged bodies among sound ones, made up for the test.
SOUND = ['{"a":1}', ' \t{"a":[1,{"b":2}]}\n', "{}", '{"a":"}{"}', '{"a":1,"a":2}', '{"a":"}]"}', '{"a":[{"b":[{}]}]}']
BROKEN = [
    '{"a":1}{"b":2}', '{"a":1} x }', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1}],[{"b":1}', '{"a":1}],"v":[{"b":1}',
    '{"a":1},"v":{"b":2}', '[{"a":1}]', "null", "1", '"a"', "{", "{'a':1}", "{a:1}", '{"a":1},', '{"a":1}//x', '{"a":1}]}',
]


@pytest.fixture(scope="module")
def log_folder(spark, tmp_path_factory):
    rows = [(i, R.BRAND_CREATE, body) for i, body in enumerate(SOUND + BROKEN)]
    log = spark.createDataFrame(rows, "request_id long, route string, body string")
    log = log.select("request_id", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz").alias("request_ts"), "route", F.lit(None).cast("string").alias("path_id"), "body")
    folder = str(tmp_path_factory.mktemp("log"))
    log.write.mode("overwrite").parquet(folder)
    return folder


def answers(frame):
    return {r.request_id: r.reason for r in frame.collect()}


WANT = {i: None if i < len(SOUND) else "malformed_body" for i in range(len(SOUND + BROKEN))}


def test_batch(spark, log_folder):
    assert answers(parse_requests(spark.read.parquet(log_folder))) == WANT


def test_stream(spark, log_folder, tmp_path):
    stream = parse_requests(spark.readStream.schema(SCHEMAS["api_request"]).parquet(log_folder))
    query = stream.writeStream.format("memory").queryName("checked").option("checkpointLocation", str(tmp_path)).trigger(availableNow=True).start()
    query.awaitTermination()
    assert answers(spark.table("checked")) == WANT


def test_a_repeated_field_has_its_last_value(spark):
    body = spark.createDataFrame([('{"a":1,"a":2}',)], "body string")
    assert R.with_body(body).select(F.to_json("v")).first()[0] == '{"a":2}'


def test_every_route_with_a_body_is_typed(spark, log_folder):
    routes = [r for name, r in vars(R).items() if name.isupper() and isinstance(r, str)]
    carrying = spark.createDataFrame([(r,) for r in routes], "route string").where(needs_body(F.col("route"))).collect()
    log = spark.read.parquet(log_folder)
    for (route,) in carrying:
        typed = typed_requests(log, route)
        assert typed.schema["body"].dataType.typeName() == "struct" if route in BODY_SCHEMAS else "patch" in typed.columns, route
