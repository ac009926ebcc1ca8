"""Odd request rows, made up for the test, must neither stop a job nor change what others get."""

import json

from pyspark.sql import functions as F

from shoplane.operators import registration
from shoplane.sources import requests as R
from shoplane.sources.tables import Shop

FIRST_ID = 4_000_000_000


def with_requests(spark, root, rows):
    """The shop with only these (route, path_id, body) requests."""
    log = Shop(spark, root).api_request
    added = [(FIRST_ID + i, route, path, body) for i, (route, path, body) in enumerate(rows)]
    made = spark.createDataFrame(added, "request_id long, route string, path_id string, body string")
    made = made.withColumn("request_ts", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz")).select(log.columns)
    return Shop(spark, root, {"api_request": made})


def test_sign_ups_with_an_email_that_is_no_text_are_invalid(spark, data_dir):
    made_up = {"Name": "A", "PasswordHash": "x"}
    emails = [{"a": 1}, ["b@example.com"], "new.person@example.com", "new.person@example.com"]
    rows = [(R.USER_REGISTER, None, json.dumps(made_up | {"Email": e})) for e in emails]
    got = registration.register_users(with_requests(spark, f"{data_dir}/sf0.001", rows)).outcomes
    assert [r.status for r in got.orderBy("request_id").collect()] == ["invalid", "invalid", "ok", "conflict"]
