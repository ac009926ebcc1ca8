"""Table-change jobs over a folder of shop tables.

Insert jobs return one outcome row per request (status, reason, new id and the
stored values); patch and replacement jobs return the table's next state.
``shoplane.sources.sinks.write_change`` writes a full ``Change`` (next table
states plus outcomes) to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import changes as M
from shoplane.operators import intake
from shoplane.operators.registration import register_users as _register_users
from shoplane.sources.tables import Shop, columns


def create_orders(spark: SparkSession, root: str) -> DataFrame:
    return M.create_orders(Shop(spark, root)).outcomes


def create_order_items(spark: SparkSession, root: str) -> DataFrame:
    return M.create_order_items(Shop(spark, root)).outcomes


def create_addresses(spark: SparkSession, root: str) -> DataFrame:
    return M.create_addresses(Shop(spark, root)).outcomes


def create_categories(spark: SparkSession, root: str) -> DataFrame:
    return M.create_categories(Shop(spark, root)).outcomes


def create_types(spark: SparkSession, root: str) -> DataFrame:
    return M.create_types(Shop(spark, root)).outcomes


def create_brands(spark: SparkSession, root: str) -> DataFrame:
    return M.create_brands(Shop(spark, root)).outcomes


def create_products(spark: SparkSession, root: str) -> DataFrame:
    return M.create_products(Shop(spark, root)).outcomes


def create_admins(spark: SparkSession, root: str) -> DataFrame:
    return M.create_admins(Shop(spark, root)).outcomes


def register_users(spark: SparkSession, root: str) -> DataFrame:
    return _register_users(Shop(spark, root)).outcomes


def patch_orders(spark: SparkSession, root: str) -> DataFrame:
    return M.patch_orders(Shop(spark, root)).tables["shop_order"]


def patch_order_items(spark: SparkSession, root: str) -> DataFrame:
    return M.patch_order_items(Shop(spark, root)).tables["order_items"]


def patch_addresses(spark: SparkSession, root: str) -> DataFrame:
    return M.patch_addresses(Shop(spark, root)).tables["address"]


def patch_categories(spark: SparkSession, root: str) -> DataFrame:
    return M.patch_categories(Shop(spark, root)).tables["category"]


def patch_types(spark: SparkSession, root: str) -> DataFrame:
    return M.patch_types(Shop(spark, root)).tables["product_type"]


def patch_brands(spark: SparkSession, root: str) -> DataFrame:
    return M.patch_brands(Shop(spark, root)).tables["product_brand"]


def patch_products(spark: SparkSession, root: str) -> DataFrame:
    return M.patch_products(Shop(spark, root)).tables["product"]


def replace_users(spark: SparkSession, root: str) -> DataFrame:
    table = M.replace_users(Shop(spark, root)).tables["user_tb"]
    return table.select(*[c for c in columns("user_tb") if c != "Password"])


def set_home_address(spark: SparkSession, root: str) -> DataFrame:
    return M.set_home_address(Shop(spark, root)).tables["user_tb"].select("UserId", "HomeAddressID")


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    return M.delete_rows(Shop(spark, root)).outcomes


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    return intake.parse_requests(Shop(spark, root).api_request)


def apply_change_log(spark: SparkSession, root: str) -> DataFrame:
    from shoplane.operators.changelog import apply_change_log as replay

    return replay(Shop(spark, root)).outcomes
