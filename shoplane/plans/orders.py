"""Order jobs over a folder of shop tables.

Each job takes a session and the folder holding the tables and returns the
result as a lazy DataFrame; nothing is computed until the caller writes or
collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import orders as O
from shoplane.operators import reports
from shoplane.sources.tables import Shop


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return O.order_history(Shop(spark, root))


def order_history_requests(spark: SparkSession, root: str) -> DataFrame:
    return O.order_history_requests(Shop(spark, root))


def order_charges(spark: SparkSession, root: str) -> DataFrame:
    return O.order_charges(Shop(spark, root))


def order_charges_fanout(spark: SparkSession, root: str) -> DataFrame:
    return O.order_charges_fanout(Shop(spark, root))


def order_customers(spark: SparkSession, root: str) -> DataFrame:
    return O.order_customers(Shop(spark, root))


def order_delivery_info(spark: SparkSession, root: str) -> DataFrame:
    return O.order_delivery_info(Shop(spark, root))


def orders_by_user(spark: SparkSession, root: str) -> DataFrame:
    return O.orders_by_user(Shop(spark, root))


def items_by_order(spark: SparkSession, root: str) -> DataFrame:
    return O.items_by_order(Shop(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sales(Shop(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_summary(Shop(spark, root))


def order_detail_requests(spark: SparkSession, root: str) -> DataFrame:
    return O.order_detail_requests(Shop(spark, root))


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    return reports.reconcile_payments(Shop(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_sales(Shop(spark, root))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return reports.bought_together(Shop(spark, root))


def order_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_audit(Shop(spark, root))


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    return reports.allocate_stock(Shop(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_cohorts(Shop(spark, root))
