"""Gallery-change jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import gallery as G
from shoplane.sources.tables import Shop


def add_images(spark: SparkSession, root: str) -> DataFrame:
    return G.add_images(Shop(spark, root)).outcomes


def set_cover(spark: SparkSession, root: str) -> DataFrame:
    return G.set_cover(Shop(spark, root)).tables["product_image"]


def delete_images(spark: SparkSession, root: str) -> DataFrame:
    return G.delete_images(Shop(spark, root)).tables["product_image"]


def apply_gallery_changes(spark: SparkSession, root: str) -> DataFrame:
    return G.apply_gallery_changes(Shop(spark, root)).tables["product_image"]
