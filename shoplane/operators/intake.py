"""Intake of the raw request log: typed request rows and a quarantine.

Every distinct request is checked once for a usable path id and body and is
either passed on, typed by its route's declared schema, or quarantined with
the first failing reason.  All steps are row-wise expressions plus one
de-duplication, so the same code runs on the log as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.scalars import path_key
from shoplane.sources import requests as R

# Declared body schemas of the request kinds that carry a body.
CHECKOUT_SCHEMA = (
    "deliveryInfo STRUCT<userID: BIGINT, selectedAddressId: BIGINT, firstName: STRING, lastName: STRING, "
    "email: STRING, phone: STRING, streetAddress: STRING>, items ARRAY<STRUCT<productId: BIGINT, quantity: STRING>>, "
    "paymentMethod STRING, deliveryFee STRING, return_Url STRING"
)
ACCOUNT_FIELDS = "Name STRING, Surname STRING, IdNumber STRING, Gender STRING, Email STRING, PhoneNumber STRING, PasswordHash STRING"
CATEGORY_SCHEMA = "Name STRING, Description STRING, Image STRING, ParentCategoryId BIGINT"
BODY_SCHEMAS = {
    R.ORDER_CREATE: (
        "UserID BIGINT, ShippingAddrID BIGINT, BillingAddrID BIGINT, TotalAmount DECIMAL(12,2), OrderStatus STRING, PaymentStatus STRING"
    ),
    R.ITEM_CREATE: (
        "OrderID BIGINT, ProductID BIGINT, ProductName STRING, ProductDescription STRING, PricePerItem DECIMAL(12,2), "
        "Quantity INT, SubTotal DECIMAL(12,2), ItemStatus STRING, ShippingTrackerNumber STRING"
    ),
    R.ADDRESS_CREATE: (
        "UserID BIGINT, AddressType STRING, Label STRING, MeantFor STRING, Address1 STRING, Address2 STRING, "
        "Province STRING, ZipCode STRING, Country STRING"
    ),
    R.CATEGORY_CREATE: CATEGORY_SCHEMA,
    R.CATEGORY_CREATE_STRICT: CATEGORY_SCHEMA,
    R.TYPE_CREATE: "CategoryID BIGINT, TypeName STRING",
    R.BRAND_CREATE: "BrandName STRING",
    R.PRODUCT_CREATE: (
        "CategoryID BIGINT, ProductName STRING, ProductDescription STRING, Price DECIMAL(12,2), BrandID BIGINT, TypeID BIGINT, "
        "Dimensions STRING, Weight DECIMAL(10,2), IsAvailable BOOLEAN, IsBestSeller BOOLEAN, StockQuantity INT"
    ),
    R.ADMIN_CREATE: (
        "AdminUsername STRING, AdminName STRING, AdminSurname STRING, AdminEmail STRING, Role STRING, AdminPasswordHash STRING"
    ),
    R.USER_REPLACE: f"{ACCOUNT_FIELDS}, FaceImage STRING, Role STRING, ConfirmedUser BOOLEAN, HomeAddressID BIGINT",
    R.USER_HOME_ADDRESS: "HomeAddressID BIGINT",
    R.CHECKOUT: CHECKOUT_SCHEMA,
    R.IMAGE_UPLOAD: "files ARRAY<STRING>",
    R.CONFIRMATION_MAIL: "orderId BIGINT",
    R.EMAIL_PROBE: "Email STRING",
    R.ID_NUMBER_PROBE: "IdNumber STRING",
    R.LOGIN: "Email STRING",
    R.LOGIN_OLD: "Email STRING",
    R.USER_REGISTER: f"{ACCOUNT_FIELDS}, DateOfBirth STRING, FaceImageName STRING",
}
PATCH_SCHEMA = "MAP<STRING, STRING>"


def needs_body(route):
    return (route.startswith("POST") | route.startswith("PUT")) & ~route.isin(list(R.BODYLESS_WRITE_ROUTES))


def has_numeric_path(route):
    return route.contains(":") & ~route.isin(list(R.TEXT_PATH_ROUTES))


def parse_requests(log: DataFrame) -> DataFrame:
    """Sort every distinct request into 'ok' or 'invalid' with the first failing reason."""
    reqs = R.with_body(log.dropDuplicates(["request_id"]))
    route, body = F.col("route"), F.col("body")
    bad_path = has_numeric_path(route) & path_key("path_id").isNull()
    missing = needs_body(route) & (body.isNull() | body.rlike(r"^\s*$"))
    malformed = needs_body(route) & F.col("v").isNull()
    reason = F.when(bad_path, F.lit("bad_path_id")).when(missing, F.lit("missing_body")).when(
        malformed, F.lit("malformed_body")
    )
    status = F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("invalid"))
    return reqs.select("request_id", "request_ts", "route", status.alias("status"), reason.alias("reason"))


def quarantine(log: DataFrame) -> DataFrame:
    """The rejected requests with their reason and raw content, for inspection."""
    checked = parse_requests(log).filter(F.col("status") == "invalid").select("request_id", "reason")
    return log.dropDuplicates(["request_id"]).join(checked, "request_id", "inner")


def typed_requests(log: DataFrame, route: str) -> DataFrame:
    """Accepted requests of one route, with the path id as ``key`` and the body typed.

    Routes with a declared body schema get a ``body`` struct; patch routes get a
    ``patch`` map of field to raw text (present keys only).
    """
    ok = parse_requests(log).filter((F.col("status") == "ok") & (F.col("route") == route)).select("request_id")
    reqs = R.requests_of(log, route).join(ok, "request_id", "left_semi")
    reqs = reqs.withColumn("key", path_key("path_id"))
    if route in BODY_SCHEMAS:
        return reqs.withColumn("body", F.from_json("body", BODY_SCHEMAS[route]))
    if route.startswith("PUT") and route not in R.BODYLESS_WRITE_ROUTES:
        return reqs.withColumn("patch", F.from_json("body", PATCH_SCHEMA))
    return reqs.drop("body")
