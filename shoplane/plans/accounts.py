"""Account read jobs and integrity reports over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import accounts as A
from shoplane.operators import audits
from shoplane.sources.sinks import write_change
from shoplane.sources.tables import Shop


def list_users(spark: SparkSession, root: str) -> DataFrame:
    return A.list_users(Shop(spark, root))


def resolve_accounts(spark: SparkSession, root: str) -> DataFrame:
    return A.resolve_accounts(Shop(spark, root))


def account_status(spark: SparkSession, root: str) -> DataFrame:
    return A.account_status(Shop(spark, root))


def email_exists(spark: SparkSession, root: str) -> DataFrame:
    return A.email_exists(Shop(spark, root))


def id_number_exists(spark: SparkSession, root: str) -> DataFrame:
    return A.id_number_exists(Shop(spark, root))


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_accounts(Shop(spark, root))


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    return A.lookup_by_key(Shop(spark, root))


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_report(Shop(spark, root))


def merge_accounts(spark: SparkSession, root: str) -> DataFrame:
    return A.merge_accounts(Shop(spark, root))[0]


def merge_accounts_and_write(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Merge accounts and write the orders and addresses that now belong to the surviving ones."""
    return write_change(A.merge_accounts(Shop(spark, root))[1], out_dir)
