"""Declared schemas of the shop tables and their readers.

Every table is read with an explicit schema, never an inferred one, so a
column that changes type in storage fails loudly instead of silently
changing results.  Reads are lazy: Catalyst prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column lists of the shop tables, key first.  Money is DECIMAL(12,2);
# timestamps are UTC wall-clock values without a zone.
SCHEMAS: dict[str, str] = {
    "shop_order": (
        "OrderId BIGINT, UserID BIGINT, OrderNumber STRING, OrderDate TIMESTAMP_NTZ, "
        "ShippingAddrID BIGINT, BillingAddrID BIGINT, TotalAmount DECIMAL(12,2), OrderStatus STRING, "
        "PaymentStatus STRING, confirmation_email_sent BOOLEAN, email_sent_at TIMESTAMP_NTZ, "
        "CreatedAt TIMESTAMP_NTZ, UpdatedAt TIMESTAMP_NTZ"
    ),
    "order_items": (
        "ItemId BIGINT, OrderID BIGINT, ProductID BIGINT, ProductName STRING, ProductDescription STRING, "
        "PricePerItem DECIMAL(12,2), Quantity INT, SubTotal DECIMAL(12,2), ItemStatus STRING, "
        "ShippingTrackerNumber STRING, CreatedAt TIMESTAMP_NTZ, UpdatedAt TIMESTAMP_NTZ"
    ),
    "product": (
        "ProductId BIGINT, CategoryID BIGINT, ProductName STRING, ProductDescription STRING, "
        "Price DECIMAL(12,2), BrandID BIGINT, TypeID BIGINT, Dimensions STRING, Weight DECIMAL(10,2), "
        "IsAvailable BOOLEAN, IsBestSeller BOOLEAN, StockQuantity INT, CreatedAt TIMESTAMP_NTZ, "
        "UpdatedAt TIMESTAMP_NTZ"
    ),
    "product_image": (
        "ImageId BIGINT, ProductID BIGINT, Image_url STRING, SortOrder BIGINT, UploadedAt TIMESTAMP_NTZ"
    ),
    "category": (
        "CategoryId BIGINT, Name STRING, Description STRING, Image STRING, ParentCategoryId BIGINT, "
        "CreatedAt TIMESTAMP_NTZ, UpdatedAt TIMESTAMP_NTZ"
    ),
    "product_type": (
        "TypeId BIGINT, CategoryID BIGINT, TypeName STRING, CreatedAt TIMESTAMP_NTZ, UpdatedAt TIMESTAMP_NTZ"
    ),
    "product_brand": "BrandId BIGINT, BrandName STRING, CreatedAt TIMESTAMP_NTZ, UpdatedAt TIMESTAMP_NTZ",
    "address": (
        "AddressId BIGINT, UserID BIGINT, AddressType STRING, Label STRING, MeantFor STRING, "
        "Address1 STRING, Address2 STRING, CityOrSuburb STRING, Province STRING, ZipCode STRING, "
        "Country STRING, CreatedAt TIMESTAMP_NTZ"
    ),
    "user_tb": (
        "UserId BIGINT, Name STRING, Surname STRING, IdNumber STRING, Gender STRING, Email STRING, "
        "PhoneNumber STRING, FaceImage STRING, Password STRING, Role STRING, ConfirmedUser BOOLEAN, "
        "DateOfBirth DATE, HomeAddressID BIGINT"
    ),
    "admin_tb": (
        "AdminId BIGINT, AdminUsername STRING, AdminPassword STRING, AdminName STRING, "
        "AdminSurname STRING, AdminEmail STRING, Role STRING, AccountCreatedDate TIMESTAMP_NTZ, "
        "AdminLastLogin TIMESTAMP_NTZ"
    ),
    "api_request": (
        "request_id BIGINT, request_ts TIMESTAMP_NTZ, route STRING, path_id STRING, body STRING"
    ),
    "payment_notice": (
        "notice_id BIGINT, received_at TIMESTAMP_NTZ, payment_status STRING, custom_int1 BIGINT, "
        "amount_gross STRING, pf_payment_id STRING"
    ),
}

# Primary key of every keyed table (its first column).
KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}

# Columns that never leave the library in a read result.
CREDENTIAL_COLUMNS = {"user_tb": ("Password",), "admin_tb": ("AdminPassword",)}


def columns(name: str) -> list[str]:
    """Column names of a table in declared order."""
    return [part.strip().split(" ", 1)[0] for part in re.split(r",(?![^()]*\))", SCHEMAS[name])]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Shop:
    """Lazy bundle of the shop's tables in one folder.

    ``shop.product`` reads ``product`` on first use; every DataFrame is lazy,
    so a bundle costs nothing until a plan runs.  ``with_tables`` swaps in new
    table states (for example the output of a change) without touching files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(f"table {name} is not loaded")
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Shop":
        merged = dict(self._tables)
        merged.update(tables)
        return Shop(self.spark, self.root, merged)

    def stored_keys(self, names: Iterable[str]) -> DataFrame:
        """Primary keys of several tables in one frame: (resource, key)."""
        keys = [self.table(n).select(F.lit(n).alias("resource"), F.col(KEYS[n]).alias("key")) for n in dict.fromkeys(names)]
        return reduce(DataFrame.unionByName, keys)
