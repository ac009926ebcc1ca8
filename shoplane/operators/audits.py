"""Integrity reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.sources.tables import Shop, columns

# Stored references: (child table, column, parent table).  The parent key is the
# parent's first column.
REFERENCES = [
    ("order_items", "OrderID", "shop_order"),
    ("order_items", "ProductID", "product"),
    ("product_image", "ProductID", "product"),
    ("product", "CategoryID", "category"),
    ("product_type", "CategoryID", "category"),
    ("category", "ParentCategoryId", "category"),
    ("shop_order", "UserID", "user_tb"),
    ("shop_order", "ShippingAddrID", "address"),
    ("address", "UserID", "user_tb"),
    ("user_tb", "HomeAddressID", "address"),
]


def dangling(child: DataFrame, child_key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-null, non-zero ``column`` matches no ``parent_key``."""
    refs = child.select(F.col(child_key).alias("child_id"), F.col(column).alias("missing_id")).filter(
        F.col("missing_id").isNotNull() & (F.col("missing_id") != 0)
    )
    keys = parent.select(F.col(parent_key).alias("_pk"))
    return refs.join(keys, F.col("missing_id") == F.col("_pk"), "left_anti")


def orphan_report(shop: Shop) -> DataFrame:
    """Every stored reference that points at a missing parent row."""
    parts = []
    for child, column, parent in REFERENCES:
        rows = dangling(shop.table(child), columns(child)[0], column, shop.table(parent), columns(parent)[0])
        parts.append(rows.select(F.lit(f"{child}.{column}").alias("relation"), "child_id", "missing_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
