"""Validated table changes: inserts, field-by-field patches, replacements and deletes.

Parquet tables cannot be updated in place, so every change is a join that
produces the table's next state plus one outcome row per request.  Requests
for the same key are resolved as if applied one by one in request_id order:
for patches the last value per (row, field) wins (``max_by`` over a struct so
an explicit null can win), for deletes the first request for a key succeeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions import jsonbody as J
from shoplane.functions.ranking import max_key, rank_within
from shoplane.functions.scalars import audit_time, order_number
from shoplane.sources import requests as R
from shoplane.sources.tables import Shop, columns

OK, INVALID, NOT_FOUND, CONFLICT = "ok", "invalid", "not_found", "conflict"


@dataclass
class Change:
    """The next state of the changed tables and one outcome row per request."""

    tables: dict[str, DataFrame] = dc_field(default_factory=dict)
    outcomes: DataFrame | None = None
    added: dict[str, DataFrame] = dc_field(default_factory=dict)


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols, F.lit(True))


# --------------------------------------------------------------------------- inserts


@dataclass
class InsertSpec:
    """How one route's bodies become rows of one table.

    ``required`` fields must be truthy (not absent, null, '', 0 or false), in
    order; ``present`` fields must be present and not null (0 allowed);
    ``falsy_null`` fields are stored as NULL when falsy; every other stored
    field is stored as sent.  ``stored`` lists (field, column type) in output order.
    """

    table: str
    route: str
    stored: list[tuple[str, str]]
    required: list[str] = dc_field(default_factory=list)
    present: list[str] = dc_field(default_factory=list)
    falsy_null: list[str] = dc_field(default_factory=list)
    defaults_true: list[str] = dc_field(default_factory=list)


def _insert_values(reqs: DataFrame, spec: InsertSpec) -> tuple[DataFrame, dict[str, Column], Column]:
    """Typed values of the stored fields, each computed once, and their readability."""
    v = J.P
    reqs = J.read_fields(reqs, spec.stored)
    truthy = {n: J.is_truthy(v, n) for n, _ in spec.stored if n in spec.falsy_null}
    reqs = reqs.select("*", *[t.alias(f"_truthy_{n}") for n, t in truthy.items()])
    values, readable = {}, []
    for name, dtype in spec.stored:
        value, ok = F.col(f"_v_{name}"), F.col(f"_ok_{name}")
        if name in spec.falsy_null:
            value = F.when(F.col(f"_truthy_{name}"), value)
            ok = ~F.col(f"_truthy_{name}") | ok
        if name in spec.defaults_true:
            value = F.when(J.is_null_or_absent(v, name), F.lit(True)).otherwise(value)
        values[name] = value.cast(dtype)
        readable.append(ok)
    return reqs, values, _all(readable)


def validate_inserts(
    reqs: DataFrame,
    spec: InsertSpec,
    extra: list[tuple[Column, str]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Typed insert candidates with ``reason`` (NULL when the row may be inserted).

    Checks run in order and the first failure names the reason: a body that is
    not one JSON object, a missing required field, a value of the wrong kind,
    then any ``extra`` checks.  ``keep`` carries further request columns along.
    """
    v = J.P
    reqs = J.prepare(reqs, [n for n, _ in spec.stored] + spec.required + spec.present)
    reqs, values, readable = _insert_values(reqs, spec)
    checks = [(F.col("v").isNull(), "malformed_body")]
    checks += [(~J.is_truthy(v, f), "missing_field") for f in spec.required]
    checks += [(J.is_null_or_absent(v, f), "missing_field") for f in spec.present]
    checks += [(~readable, "bad_value")]
    checks += extra or []
    return reqs.select(
        "request_id",
        "request_ts",
        *(keep or []),
        *[values[n].alias(n) for n, _ in spec.stored],
        first_reason(checks).alias("reason"),
    )


def number_new_rows(candidates: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Give accepted candidates (``reason`` NULL) new keys above the table's maximum, in request_id order.

    Accepted and rejected rows are ranked as two groups of one frame rather
    than split by a filter: the rank is materialised once, so the validation
    expression is evaluated once per row and never copied into a predicate.
    """
    flagged = candidates.withColumn("_rejected", F.col("reason").isNotNull())
    ranked = rank_within(flagged, ["_rejected"], [F.col("request_id").asc()], "_new_rank")
    new_key = F.when(~F.col("_rejected"), (max_key(table, key) + F.col("_new_rank")).cast("bigint"))
    return ranked.withColumn(key, new_key).drop("_rejected", "_new_rank")


def outcome_columns(numbered: DataFrame, key: str, stored: list[str], lead: list[str] | None = None) -> DataFrame:
    """Outcome rows in output order: every column after reason is NULL for rejects."""
    ok = F.col("reason").isNull()
    cols = [F.col(c) for c in (lead or [])]
    cols += [
        F.when(ok, F.lit(OK)).otherwise(F.lit(INVALID)).alias("status"),
        F.col("reason"),
        F.col(key),
    ]
    cols += [F.when(ok, F.col(c)).alias(c) for c in stored]
    return numbered.select("request_id", *cols)


def append_rows(table: DataFrame, name: str, new_rows: DataFrame, fill: dict[str, Column] | None = None) -> DataFrame:
    """The table's next state: stored rows plus accepted new rows (missing columns from ``fill`` or NULL)."""
    fill = fill or {}
    cols = []
    for c, dtype in zip(columns(name), [f.dataType for f in table.schema.fields]):
        if c in fill:
            cols.append(fill[c].cast(dtype).alias(c))
        elif c in new_rows.columns:
            cols.append(F.col(c).cast(dtype).alias(c))
        else:
            cols.append(F.lit(None).cast(dtype).alias(c))
    return table.unionByName(new_rows.select(*cols))


def _stamped(candidates: DataFrame, *names: str) -> DataFrame:
    """Candidates with the request time as these columns."""
    return candidates.withColumns({name: F.col("request_ts") for name in names})


def insert_rows(shop: Shop, table: str, candidates: DataFrame, output: list[str], lead: list[str] | None = None) -> Change:
    """Number the accepted candidates, append them to the table, and report ``output`` for every request."""
    key = columns(table)[0]
    numbered = number_new_rows(candidates, shop.table(table), key)
    outcomes = outcome_columns(numbered, key, output, lead)
    accepted = numbered.filter(F.col("reason").isNull())
    return Change({table: append_rows(shop.table(table), table, accepted)}, outcomes)


ORDER_INSERT = InsertSpec(
    table="shop_order",
    route=R.ORDER_CREATE,
    stored=[
        ("UserID", "bigint"),
        ("ShippingAddrID", "bigint"),
        ("BillingAddrID", "bigint"),
        ("TotalAmount", "decimal(12,2)"),
        ("OrderStatus", "string"),
        ("PaymentStatus", "string"),
    ],
    required=["UserID", "ShippingAddrID", "TotalAmount", "OrderStatus", "PaymentStatus"],
)


def order_candidates(shop: Shop) -> DataFrame:
    reqs = R.with_body(R.requests_of(shop.api_request, ORDER_INSERT.route))
    reqs = reqs.withColumn("OrderNumber", order_number("request_ts"))
    return _stamped(validate_inserts(reqs, ORDER_INSERT, keep=["OrderNumber"]), "OrderDate", "CreatedAt", "UpdatedAt")


def create_orders(shop: Shop) -> Change:
    """Insert every logged direct order creation with an order number assigned."""
    output = [n for n, _ in ORDER_INSERT.stored] + ["OrderNumber", "OrderDate", "CreatedAt"]
    return insert_rows(shop, "shop_order", order_candidates(shop), output)


ITEM_INSERT = InsertSpec(
    table="order_items",
    route=R.ITEM_CREATE,
    stored=[
        ("OrderID", "bigint"),
        ("ProductID", "bigint"),
        ("ProductName", "string"),
        ("ProductDescription", "string"),
        ("PricePerItem", "decimal(12,2)"),
        ("Quantity", "int"),
        ("SubTotal", "decimal(12,2)"),
        ("ItemStatus", "string"),
        ("ShippingTrackerNumber", "string"),
    ],
    required=["OrderID", "ProductID", "ProductName", "PricePerItem", "Quantity", "SubTotal"],
)


def item_candidates(shop: Shop) -> DataFrame:
    reqs = R.with_body(R.requests_of(shop.api_request, ITEM_INSERT.route))
    return _stamped(validate_inserts(reqs, ITEM_INSERT), "CreatedAt", "UpdatedAt")


def create_order_items(shop: Shop) -> Change:
    """Insert every logged direct order-line creation; nothing is recomputed."""
    return insert_rows(shop, "order_items", item_candidates(shop), [n for n, _ in ITEM_INSERT.stored] + ["CreatedAt"])


ADDRESS_INSERT = InsertSpec(
    table="address",
    route=R.ADDRESS_CREATE,
    stored=[
        ("UserID", "bigint"),
        ("AddressType", "string"),
        ("Label", "string"),
        ("MeantFor", "string"),
        ("Address1", "string"),
        ("Address2", "string"),
        ("Province", "string"),
        ("ZipCode", "string"),
        ("Country", "string"),
    ],
    required=["UserID", "AddressType", "Label", "MeantFor", "Address1", "Country", "Province", "ZipCode"],
)
ADDRESS_OUTPUT = [
    "UserID", "AddressType", "Label", "MeantFor", "Address1", "Address2", "CityOrSuburb", "Province", "ZipCode",
    "Country", "CreatedAt",
]


def address_candidates(shop: Shop) -> DataFrame:
    reqs = R.with_body(R.requests_of(shop.api_request, ADDRESS_INSERT.route))
    return _stamped(validate_inserts(reqs, ADDRESS_INSERT), "CreatedAt").withColumn("CityOrSuburb", F.lit(None).cast("string"))


def create_addresses(shop: Shop) -> Change:
    """Insert every logged address creation; CityOrSuburb is never written."""
    return insert_rows(shop, "address", address_candidates(shop), ADDRESS_OUTPUT)


CATEGORY_FIELDS = [("Name", "string"), ("Description", "string"), ("Image", "string"), ("ParentCategoryId", "bigint")]


def category_candidates(shop: Shop) -> DataFrame:
    plain = InsertSpec("category", R.CATEGORY_CREATE, CATEGORY_FIELDS, required=["Name"])
    strict = InsertSpec(
        "category",
        R.CATEGORY_CREATE_STRICT,
        CATEGORY_FIELDS,
        required=["Name", "Description"],
        falsy_null=["Image", "ParentCategoryId"],
    )
    parts = []
    for variant, spec in (("plain", plain), ("strict", strict)):
        reqs = R.with_body(R.requests_of(shop.api_request, spec.route))
        parts.append(validate_inserts(reqs, spec).withColumn("variant", F.lit(variant)))
    return _stamped(parts[0].unionByName(parts[1]), "CreatedAt", "UpdatedAt")


def create_categories(shop: Shop) -> Change:
    """Insert category creations from both routes; the strict route also needs a Description
    and stores a falsy Image or parent as NULL."""
    return insert_rows(shop, "category", category_candidates(shop), [n for n, _ in CATEGORY_FIELDS], lead=["variant"])


TYPE_INSERT = InsertSpec(
    "product_type", R.TYPE_CREATE, [("CategoryID", "bigint"), ("TypeName", "string")], required=["CategoryID", "TypeName"]
)
BRAND_INSERT = InsertSpec("product_brand", R.BRAND_CREATE, [("BrandName", "string")], required=["BrandName"])


def type_candidates(shop: Shop) -> DataFrame:
    reqs = R.with_body(R.requests_of(shop.api_request, TYPE_INSERT.route))
    return _stamped(validate_inserts(reqs, TYPE_INSERT), "CreatedAt", "UpdatedAt")


def create_types(shop: Shop) -> Change:
    """Insert every logged product-type creation; the category is not checked."""
    return insert_rows(shop, "product_type", type_candidates(shop), ["CategoryID", "TypeName"])


def brand_candidates(shop: Shop) -> DataFrame:
    reqs = R.with_body(R.requests_of(shop.api_request, BRAND_INSERT.route))
    return _stamped(validate_inserts(reqs, BRAND_INSERT), "CreatedAt", "UpdatedAt")


def create_brands(shop: Shop) -> Change:
    """Insert every logged brand creation; names equal in another case are still accepted."""
    return insert_rows(shop, "product_brand", brand_candidates(shop), ["BrandName"])


PRODUCT_INSERT = InsertSpec(
    table="product",
    route=R.PRODUCT_CREATE,
    stored=[
        ("CategoryID", "bigint"),
        ("ProductName", "string"),
        ("ProductDescription", "string"),
        ("Price", "decimal(12,2)"),
        ("BrandID", "bigint"),
        ("TypeID", "bigint"),
        ("Dimensions", "string"),
        ("Weight", "decimal(10,2)"),
        ("IsAvailable", "boolean"),
        ("IsBestSeller", "boolean"),
        ("StockQuantity", "int"),
    ],
    required=["CategoryID", "ProductName"],
    present=["Price", "StockQuantity"],
    falsy_null=["ProductDescription", "BrandID", "TypeID", "Dimensions", "Weight"],
    defaults_true=["IsAvailable", "IsBestSeller"],
)


def product_candidates(shop: Shop) -> DataFrame:
    """Product creations whose category is still to be checked."""
    reqs = R.with_body(R.requests_of(shop.api_request, PRODUCT_INSERT.route))
    return _stamped(validate_inserts(reqs, PRODUCT_INSERT), "CreatedAt", "UpdatedAt")


def create_products(shop: Shop) -> Change:
    """Insert product creations: zero prices allowed, flags default to true, category checked last."""
    known = shop.category.select(F.col("CategoryId").alias("_known_cat")).distinct()
    checked = product_candidates(shop).join(known, F.col("CategoryID") == F.col("_known_cat"), "left")
    unknown = F.when(F.col("_known_cat").isNull(), F.lit("unknown_category"))
    candidates = checked.withColumn("reason", F.coalesce(F.col("reason"), unknown)).drop("_known_cat")
    return insert_rows(shop, "product", candidates, [n for n, _ in PRODUCT_INSERT.stored])


ADMIN_FIELDS = ["AdminUsername", "AdminName", "AdminSurname", "AdminEmail", "Role"]


def admin_candidates(shop: Shop) -> DataFrame:
    reqs = J.prepare(R.with_body(R.requests_of(shop.api_request, R.ADMIN_CREATE)), ADMIN_FIELDS + ["AdminPasswordHash"])
    v = J.P
    hash_text = J.read_as(v, "AdminPasswordHash", "string")[0]
    missing = F.col("v").isNull() | hash_text.isNull() | (hash_text == "")
    stamp = audit_time("request_ts")
    return reqs.select(
        "request_id",
        "request_ts",
        F.when(missing, F.lit("missing_field")).alias("reason"),
        *[J.read_as(v, f, "string")[0].alias(f) for f in ADMIN_FIELDS],
        stamp.alias("AccountCreatedDate"),
        stamp.alias("AdminLastLogin"),
        hash_text.alias("AdminPassword"),
    )


def create_admins(shop: Shop) -> Change:
    """Create admin accounts; only a password hash is required.  The hash is stored, never returned."""
    return insert_rows(shop, "admin_tb", admin_candidates(shop), ADMIN_FIELDS + ["AccountCreatedDate", "AdminLastLogin"])


# --------------------------------------------------------------------------- patches


@dataclass
class PatchSpec:
    """Which fields a route may change and how.

    ``stamp``: set UpdatedAt to the request time (cut to seconds) of the row's
    last applying patch.  ``zero_is_null``: fields whose 0 or '' is stored as NULL.
    ``needs_any_truthy``: the patch must carry one of these fields not null or ''.
    ``needs_text``: fields that, when present, must be a non-empty string.
    """

    table: str
    routes: tuple[str, ...]
    allowed: list[tuple[str, str]]
    stamp: bool = False
    zero_is_null: list[str] = dc_field(default_factory=list)
    needs_any_truthy: list[str] = dc_field(default_factory=list)
    needs_text: list[str] = dc_field(default_factory=list)


def patch_requests(shop: Shop, spec: PatchSpec) -> DataFrame:
    """One row per patch request: key, whether it is ``invalid`` by itself, and the typed values."""
    reqs = R.with_body(R.with_key(R.requests_of(shop.api_request, *spec.routes)))
    reqs = J.prepare(reqs, [n for n, _ in spec.allowed])
    v = J.P
    reqs = J.read_fields(reqs, spec.allowed)
    cols, present, unreadable = [], [], []
    for name, dtype in spec.allowed:
        value, ok = F.col(f"_v_{name}"), F.col(f"_ok_{name}")
        if name in spec.zero_is_null:
            t = J.jtype(v, name)
            blank = ((t == "STRING") & (J.text(v, name) == "")) | (
                J.is_number(v, name) & (J.text(v, name).try_cast("double") == 0)
            )
            value = F.when(~blank, value)
            ok = ok | blank
        if name in spec.needs_text:
            ok = ok & J.is_string(v, name) & (J.text(v, name) != "")
        has = ~J.is_absent(v, name)
        cols.append(value.cast(dtype).alias(f"_val_{name}"))
        cols.append(has.alias(f"_has_{name}"))
        present.append(has)
        unreadable.append(has & ~ok)
    invalid = F.col("v").isNull() | ~_any(present) | _any(unreadable)
    if spec.needs_any_truthy:
        invalid = invalid | ~_any(
            [~J.is_null_or_absent(v, f) & ~(J.is_string(v, f) & (J.text(v, f) == "")) for f in spec.needs_any_truthy]
        )
    return reqs.select("request_id", "request_ts", "route", "key", invalid.alias("invalid"), *cols)


def _patch_rows(shop: Shop, spec: PatchSpec) -> DataFrame:
    """Patch requests with their ``status``, which also depends on whether the table has the row."""
    rows = patch_requests(shop, spec)
    keys = R.asked_rows(rows, shop.table(spec.table).select(F.col(columns(spec.table)[0]).alias("_exists")), "_exists")
    rows = rows.join(keys, F.col("key") == F.col("_exists"), "left")
    status = F.when(F.col("invalid"), F.lit(INVALID)).when(F.col("_exists").isNull(), F.lit(NOT_FOUND)).otherwise(F.lit(OK))
    return rows.withColumn("status", status).drop("invalid", "_exists")


def apply_patches(table: DataFrame, name: str, patches: DataFrame, spec: PatchSpec, stamp_routes=None) -> DataFrame:
    """The table after applying the 'ok' patch rows field by field in request order."""
    key = columns(name)[0]
    applying = patches.filter(F.col("status") == OK)
    aggs = []
    for f, _ in spec.allowed:
        order = F.when(F.col(f"_has_{f}"), F.col("request_id"))
        aggs.append(F.max_by(F.struct(F.col(f"_val_{f}").alias("x")), order).alias(f"_new_{f}"))
    if spec.stamp:
        stamping = F.lit(True) if stamp_routes is None else F.col("route").isin(list(stamp_routes))
        aggs.append(F.max_by(F.col("request_ts"), F.when(stamping, F.col("request_id"))).alias("_stamp"))
    latest = applying.groupBy(F.col("key").alias("_pkey")).agg(*aggs)
    joined = table.join(latest, F.col(key) == F.col("_pkey"), "left")
    allowed = {f for f, _ in spec.allowed}
    out = []
    for c in columns(name):
        if c in allowed:
            out.append(F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.x")).otherwise(F.col(c)).alias(c))
        elif c == "UpdatedAt" and spec.stamp:
            out.append(F.coalesce(audit_time("_stamp"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def patch_table(shop: Shop, spec: PatchSpec) -> Change:
    patches = _patch_rows(shop, spec)
    table = apply_patches(shop.table(spec.table), spec.table, patches, spec)
    outcomes = patches.select("request_id", "key", "status")
    return Change({spec.table: table}, outcomes)


ORDER_PATCH = PatchSpec(
    "shop_order",
    (R.ORDER_PATCH,),
    [
        ("UserID", "bigint"),
        ("ShippingAddrID", "bigint"),
        ("BillingAddrID", "bigint"),
        ("TotalAmount", "decimal(12,2)"),
        ("OrderStatus", "string"),
        ("PaymentStatus", "string"),
    ],
    stamp=True,
)
ITEM_PATCH = PatchSpec(
    "order_items",
    (R.ITEM_PATCH,),
    [
        ("OrderID", "bigint"),
        ("ProductID", "bigint"),
        ("ProductName", "string"),
        ("ProductDescription", "string"),
        ("PricePerItem", "decimal(12,2)"),
        ("Quantity", "int"),
        ("SubTotal", "decimal(12,2)"),
        ("ItemStatus", "string"),
        ("ShippingTrackerNumber", "string"),
    ],
    stamp=True,
)
ADDRESS_PATCH = PatchSpec(
    "address",
    (R.ADDRESS_PATCH,),
    [
        ("UserID", "bigint"),
        ("AddressType", "string"),
        ("Label", "string"),
        ("MeantFor", "string"),
        ("Address1", "string"),
        ("Address2", "string"),
        ("Country", "string"),
        ("Province", "string"),
        ("ZipCode", "string"),
    ],
)
TYPE_PATCH = PatchSpec("product_type", (R.TYPE_PATCH,), [("CategoryID", "bigint"), ("TypeName", "string")], stamp=True)
BRAND_PATCH = PatchSpec("product_brand", (R.BRAND_PATCH,), [("BrandName", "string")], stamp=True, needs_text=["BrandName"])
PRODUCT_PATCH = PatchSpec(
    "product",
    (R.PRODUCT_PATCH,),
    [
        ("CategoryID", "bigint"),
        ("ProductName", "string"),
        ("ProductDescription", "string"),
        ("Price", "decimal(12,2)"),
        ("BrandID", "bigint"),
        ("TypeID", "bigint"),
        ("Dimensions", "string"),
        ("Weight", "decimal(10,2)"),
        ("IsAvailable", "boolean"),
        ("IsBestSeller", "boolean"),
        ("StockQuantity", "int"),
    ],
)


def patch_orders(shop: Shop) -> Change:
    return patch_table(shop, ORDER_PATCH)


def patch_order_items(shop: Shop) -> Change:
    return patch_table(shop, ITEM_PATCH)


def patch_addresses(shop: Shop) -> Change:
    return patch_table(shop, ADDRESS_PATCH)


def patch_types(shop: Shop) -> Change:
    return patch_table(shop, TYPE_PATCH)


def patch_brands(shop: Shop) -> Change:
    return patch_table(shop, BRAND_PATCH)


def patch_products(shop: Shop) -> Change:
    """Product patches; a patch moving a product to an unknown category does not apply."""
    known = shop.category.select(F.col("CategoryId").alias("_cat"))
    spec = PRODUCT_PATCH
    patches = _patch_rows(shop, spec)
    patches = patches.join(known, F.col("_val_CategoryID") == F.col("_cat"), "left")
    unknown = F.col("_val_CategoryID").isNotNull() & F.col("_cat").isNull()
    patches = patches.withColumn(
        "status", F.when((F.col("status") == OK) & unknown, F.lit(INVALID)).otherwise(F.col("status"))
    ).drop("_cat")
    table = apply_patches(shop.product, "product", patches, spec)
    return Change({"product": table}, patches.select("request_id", "key", "status"))


CATEGORY_PATCH = PatchSpec("category", (R.CATEGORY_PATCH,), CATEGORY_FIELDS, stamp=True, needs_any_truthy=["Name", "Description", "Image"])
CATEGORY_PATCH_PARENT = PatchSpec("category", (R.CATEGORY_PATCH_PARENT,), CATEGORY_FIELDS, zero_is_null=["ParentCategoryId"])


def patch_categories(shop: Shop) -> Change:
    """Category patches from both routes.

    The first route needs a Name, Description or Image that is not null or ''
    and stamps UpdatedAt; the second may carry only a parent, stores a 0 or ''
    parent as NULL and stamps nothing.
    """
    patches = _patch_rows(shop, CATEGORY_PATCH).unionByName(_patch_rows(shop, CATEGORY_PATCH_PARENT))
    table = apply_patches(shop.category, "category", patches, CATEGORY_PATCH, stamp_routes=CATEGORY_PATCH.routes)
    return Change({"category": table}, patches.select("request_id", "key", "status"))


# --------------------------------------------------------------------------- account replacement


USER_REPLACED = [
    ("Name", "string"),
    ("Surname", "string"),
    ("IdNumber", "string"),
    ("Gender", "string"),
    ("Email", "string"),
    ("PhoneNumber", "string"),
    ("FaceImage", "string"),
    ("Role", "string"),
    ("ConfirmedUser", "boolean"),
    ("HomeAddressID", "bigint"),
]


def _typed_exact(v: Column, name: str, dtype: str) -> Column:
    """The field when its JSON type matches the column, else NULL."""
    if dtype == "string":
        return F.when(J.is_string(v, name), J.text(v, name))
    if dtype == "boolean":
        return F.when(J.jtype(v, name) == "BOOLEAN", F.try_variant_get(J.field(v, name), "$", "boolean"))
    return J.whole(v, name)


def _last_object_request(shop: Shop, route: str) -> DataFrame:
    reqs = R.with_body(R.with_key(R.requests_of(shop.api_request, route))).filter(F.col("v").isNotNull())
    return reqs


def replace_users(shop: Shop) -> Change:
    """Full account replacements: the last request per user overwrites eleven columns."""
    reqs = J.prepare(_last_object_request(shop, R.USER_REPLACE), [n for n, _ in USER_REPLACED] + ["PasswordHash"])
    v = J.P
    values = [_typed_exact(v, n, t).alias(n) for n, t in USER_REPLACED]
    values.append(_typed_exact(v, "PasswordHash", "string").alias("Password"))
    latest = reqs.filter(F.col("key").isNotNull()).groupBy(F.col("key").alias("_ukey")).agg(
        F.max_by(F.struct(*values), F.col("request_id")).alias("_new")
    )
    users = shop.user_tb
    joined = users.join(latest, F.col("UserId") == F.col("_ukey"), "left")
    replaced = {n for n, _ in USER_REPLACED} | {"Password"}
    out = [
        F.when(F.col("_ukey").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in columns("user_tb")
    ]
    table = joined.select(*out)
    all_reqs = R.with_body(R.with_key(R.requests_of(shop.api_request, R.USER_REPLACE)))
    outcomes = _key_outcomes(all_reqs, users, "UserId")
    return Change({"user_tb": table}, outcomes)


ACCOUNT_PATCH = PatchSpec("user_tb", (R.USER_REPLACE, R.USER_HOME_ADDRESS), [*USER_REPLACED, ("Password", "string")])


def account_patches(shop: Shop) -> DataFrame:
    """Account replacements and home-address changes in the form of patch requests.

    A replacement sets every field, also those it leaves out.
    """
    sent = {name: "PasswordHash" if name == "Password" else name for name, _ in ACCOUNT_PATCH.allowed}
    reqs = J.prepare(R.with_body(R.with_key(R.requests_of(shop.api_request, *ACCOUNT_PATCH.routes))), list(sent.values()))
    cols = []
    for name, dtype in ACCOUNT_PATCH.allowed:
        has = F.lit(True) if name == "HomeAddressID" else F.col("route") == R.USER_REPLACE
        cols += [_typed_exact(J.P, sent[name], dtype).alias(f"_val_{name}"), has.alias(f"_has_{name}")]
    return reqs.select("request_id", "request_ts", "route", "key", F.col("v").isNull().alias("invalid"), *cols)


def _key_outcomes(reqs: DataFrame, table: DataFrame, key: str) -> DataFrame:
    known = R.asked_rows(reqs, table.select(F.col(key).alias("_k")), "_k")
    joined = reqs.join(known, F.col("key") == F.col("_k"), "left")
    status = F.when(F.col("v").isNull(), F.lit(INVALID)).when(F.col("_k").isNull(), F.lit(NOT_FOUND)).otherwise(F.lit(OK))
    return joined.select("request_id", "key", status.alias("status"))


def set_home_address(shop: Shop) -> Change:
    """Home-address changes: the last request per user sets HomeAddressID (unchecked)."""
    reqs = _last_object_request(shop, R.USER_HOME_ADDRESS)
    latest = reqs.filter(F.col("key").isNotNull()).groupBy(F.col("key").alias("_ukey")).agg(
        F.max_by(F.struct(J.whole(F.col("v"), "HomeAddressID").alias("x")), F.col("request_id")).alias("_new")
    )
    users = shop.user_tb
    joined = users.join(latest, F.col("UserId") == F.col("_ukey"), "left")
    out = [
        F.when(F.col("_ukey").isNotNull(), F.col("_new.x")).otherwise(F.col(c)).alias(c) if c == "HomeAddressID" else F.col(c)
        for c in columns("user_tb")
    ]
    all_reqs = R.with_body(R.with_key(R.requests_of(shop.api_request, R.USER_HOME_ADDRESS)))
    return Change({"user_tb": joined.select(*out)}, _key_outcomes(all_reqs, users, "UserId"))


# --------------------------------------------------------------------------- deletes


DELETE_ROUTES = {
    R.ORDER_DELETE: "shop_order",
    R.ITEM_DELETE: "order_items",
    R.ADDRESS_DELETE: "address",
    R.CATEGORY_DELETE: "category",
    R.TYPE_DELETE: "product_type",
    R.BRAND_DELETE: "product_brand",
    R.PRODUCT_DELETE: "product",
}


def delete_rows(shop: Shop) -> Change:
    """Apply every logged delete without cascading; the first request for a key succeeds."""
    reqs = R.with_resource(R.requests_of(shop.api_request, *DELETE_ROUTES), DELETE_ROUTES)
    first = reqs.where("key is not null").groupBy("resource", "key").agg(F.min("request_id").alias("_first"))
    deleted = shop.stored_keys(DELETE_ROUTES.values()).join(first, ["resource", "key"])
    joined = reqs.join(deleted.select("_first"), F.col("request_id") == F.col("_first"), "left")
    status = (
        F.when(F.col("key").isNull(), F.lit(INVALID)).when(F.col("_first").isNotNull(), F.lit(OK)).otherwise(F.lit(NOT_FOUND))
    )
    outcomes = joined.select("request_id", "resource", "key", status.alias("status"))
    tables = {}
    for table in DELETE_ROUTES.values():
        # A delete of a row that isn't there removes nothing, so the asked keys are enough.
        gone = first.where(F.col("resource") == table).select(F.col("key").alias("_gone"))
        tables[table] = shop.table(table).join(gone, F.col(columns(table)[0]) == F.col("_gone"), "left_anti")
    return Change(tables, outcomes)
