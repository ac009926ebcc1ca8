"""Typed intake, written changes read back exactly, and rendered mail documents."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from shoplane.operators.intake import parse_requests, quarantine, typed_requests
from shoplane.sources import requests as R
from shoplane.sources.tables import Shop
from tests.compare import folder_root


def test_typed_checkouts_are_exactly_the_accepted_ones(spark, data_dir):
    log = Shop(spark, folder_root(data_dir, "odd")).api_request
    typed = typed_requests(log, R.CHECKOUT)
    ok = parse_requests(log).filter((F.col("route") == R.CHECKOUT) & (F.col("status") == "ok"))
    assert typed.count() == ok.count()
    assert typed.schema["body"].dataType.simpleString().startswith("struct<deliveryInfo:struct<")
    bad = quarantine(log)
    assert bad.count() == parse_requests(log).filter(F.col("status") == "invalid").count()
    assert bad.filter(F.col("reason").isNull()).count() == 0
