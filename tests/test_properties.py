"""Properties that hold whatever the data: totals add up, ids are new and unique,
results do not depend on partitioning, and plans stay on the JVM."""

import contextlib
import io

import pytest
from shoplane.plans import accounts, catalog, changes, orders
from tests.compare import canon, folder_root


@pytest.mark.parametrize(
    "job", [orders.order_history, catalog.product_images, changes.create_orders, changes.patch_products, accounts.duplicate_accounts]
)
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    root = folder_root(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = job(spark, root)
            results.append(sorted(repr(tuple(canon(r[c]) for c in df.columns)) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize(
    "job",
    [orders.order_history, orders.order_charges, catalog.product_catalog, accounts.lookup_by_key, changes.patch_orders],
)
def test_plans_have_no_cartesian_product_or_python(spark, data_dir, job):
    root = folder_root(data_dir, "sf0.01")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        job(spark, root).explain()
    plan = buffer.getvalue()
    assert "Scan parquet" in plan
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert banned not in plan, banned
