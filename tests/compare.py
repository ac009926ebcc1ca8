"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

SHOP_TABLES = [
    "shop_order", "order_items", "product", "product_image", "category", "product_type", "product_brand",
    "address", "user_tb", "admin_tb", "api_request", "payment_notice",
]


def canon(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, Decimal):
        n = v.normalize()
        return ("D", format(n if n != 0 else Decimal(0), "f"))
    if isinstance(v, float):
        return ("F", round(v, 6))
    if isinstance(v, bool):
        return ("B", v)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("T", v.isoformat())
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(canon(r[c]) for c in cols) for r in df.collect()]
    return cols, rows


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(canon(x) for x in r) for r in cur.fetchall()]
    return cols, rows


def assert_same(df: DataFrame, sql: str, root: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, root)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    key = repr
    srows.sort(key=key)
    drows.sort(key=key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, f"\nspark:  {a}\nduckdb: {b}"


def folder_root(data_dir: str, folder: str) -> str:
    """The table folder of one test data set; the test is skipped when the set is absent."""
    import os

    import pytest

    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no test data set {folder}")
    return root
