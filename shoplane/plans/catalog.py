"""Catalog and gallery read jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import catalog as C
from shoplane.sources.tables import Shop


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.product_catalog(Shop(spark, root))


def bestsellers(spark: SparkSession, root: str) -> DataFrame:
    return C.bestsellers(Shop(spark, root))


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    return C.product_detail(Shop(spark, root))


def product_detail_requests(spark: SparkSession, root: str) -> DataFrame:
    return C.product_detail_requests(Shop(spark, root))


def product_images(spark: SparkSession, root: str) -> DataFrame:
    return C.product_images(Shop(spark, root))


def cover_images(spark: SparkSession, root: str) -> DataFrame:
    return C.cover_images(Shop(spark, root))


def gallery_audit(spark: SparkSession, root: str) -> DataFrame:
    return C.gallery_audit(Shop(spark, root))


def image_asset_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.image_asset_ids(Shop(spark, root))


def product_images_requests(spark: SparkSession, root: str) -> DataFrame:
    return C.product_images_requests(Shop(spark, root))


def export_listings(spark: SparkSession, root: str) -> DataFrame:
    return C.export_listings(Shop(spark, root))


def export_listings_and_write(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write each listing's JSON documents, one a line, to its own folder ``listing=<table>``."""
    export_listings(spark, root).select("listing", "document").write.partitionBy("listing").text(out_dir)
