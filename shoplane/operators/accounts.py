"""Account reads: lookups by email, login resolution, existence probes, duplicates.

Credentials never leave these functions: stored password hashes are only
tested for being unset, and the password sent with a login is never read.
Account tables are pre-aggregated per match key before joining the requests,
so a key shared by many accounts costs one row on the probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions import jsonbody as J
from shoplane.functions.components import connected_components
from shoplane.functions.scalars import normalize_email
from shoplane.operators.changes import Change
from shoplane.session import work_dir
from shoplane.sources import requests as R
from shoplane.sources.tables import Shop, columns

RESOLVED_COLUMNS = ["request_id", "source", "account_id", "Name", "Surname", "Email", "Role"]


def list_users(shop: Shop) -> DataFrame:
    """The customer account listing without the password column."""
    return shop.user_tb.select(*[c for c in columns("user_tb") if c != "Password"])


def resolve_accounts(shop: Shop) -> DataFrame:
    """Every account-by-email lookup: matching users, else matching admins, else not found."""
    reqs = R.requests_of(shop.api_request, R.USER_BY_EMAIL).select(
        "request_id", normalize_email("path_id").alias("_probe")
    )
    users = shop.user_tb.select(
        normalize_email("Email").alias("_ukey"),
        F.col("UserId").alias("account_id"),
        "Name",
        "Surname",
        "Email",
        "Role",
    )
    admins = shop.admin_tb.select(
        normalize_email("AdminEmail").alias("_akey"),
        F.col("AdminId").alias("account_id"),
        F.col("AdminName").alias("Name"),
        F.col("AdminSurname").alias("Surname"),
        F.col("AdminEmail").alias("Email"),
        "Role",
    )
    user_rows = reqs.join(users, F.col("_probe") == F.col("_ukey"), "inner").select(
        "request_id", F.lit("user").alias("source"), "account_id", "Name", "Surname", "Email", "Role"
    )
    user_keys = users.select(F.col("_ukey")).filter(F.col("_ukey").isNotNull()).distinct()
    no_user = reqs.join(user_keys, F.col("_probe") == F.col("_ukey"), "left_anti")
    admin_rows = no_user.join(admins, F.col("_probe") == F.col("_akey"), "inner").select(
        "request_id", F.lit("admin").alias("source"), "account_id", "Name", "Surname", "Email", "Role"
    )
    admin_keys = admins.select(F.col("_akey")).filter(F.col("_akey").isNotNull()).distinct()
    missing = no_user.join(admin_keys, F.col("_probe") == F.col("_akey"), "left_anti").select(
        "request_id",
        F.lit("not_found").alias("source"),
        F.lit(None).cast("bigint").alias("account_id"),
        *[F.lit(None).cast("string").alias(c) for c in ("Name", "Surname", "Email", "Role")],
    )
    return user_rows.unionByName(admin_rows).unionByName(missing)


def _unset_password(c):
    return c.isNull() | (c == "") | (c == "null")


def account_status(shop: Shop) -> DataFrame:
    """Resolve every login attempt to an account and a state, without checking a password."""
    reqs = R.with_body(R.requests_of(shop.api_request, R.LOGIN, R.LOGIN_OLD))
    email = F.when(J.is_string(F.col("v"), "Email"), J.text(F.col("v"), "Email"))
    reqs = reqs.select("request_id", F.when(email != "", email).alias("_email"))
    users = (
        shop.user_tb.filter(F.col("Email").isNotNull())
        .groupBy(normalize_email("Email").alias("_ukey"))
        .agg(F.min(F.struct("UserId", _unset_password(F.col("Password")).alias("unset"), "Role")).alias("_u"))
    )
    admins = (
        shop.admin_tb.filter(F.col("AdminEmail").isNotNull())
        .groupBy(normalize_email("AdminEmail").alias("_akey"))
        .agg(F.min(F.struct("AdminId", "Role")).alias("_a"))
    )
    probe = normalize_email("_email")
    joined = reqs.join(users, probe == F.col("_ukey"), "left").join(admins, probe == F.col("_akey"), "left")
    state = (
        F.when(F.col("_email").isNull(), "invalid")
        .when(F.col("_u").isNotNull() & F.col("_u.unset"), "must_set_password")
        .when(F.col("_u").isNotNull(), "user")
        .when(F.col("_a").isNotNull(), "admin")
        .otherwise("not_found")
    )
    account = F.when(F.col("_email").isNull(), None).when(F.col("_u").isNotNull(), F.col("_u.UserId")).otherwise(
        F.col("_a.AdminId")
    )
    role = F.when(F.col("_email").isNull(), None).when(F.col("_u").isNotNull(), F.col("_u.Role")).otherwise(
        F.col("_a.Role")
    )
    return joined.select("request_id", state.alias("state"), account.alias("account_id"), role.alias("Role"))


def email_exists(shop: Shop) -> DataFrame:
    """Answer every 'is this email registered' probe against customer accounts (case-insensitive)."""
    reqs = R.with_body(R.requests_of(shop.api_request, R.EMAIL_PROBE))
    email = F.when(J.is_string(F.col("v"), "Email"), J.text(F.col("v"), "Email"))
    reqs = reqs.select("request_id", email.alias("Email"))
    known = shop.user_tb.select(normalize_email("Email").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    joined = reqs.join(known, normalize_email("Email") == F.col("_k"), "left")
    return joined.select("request_id", "Email", F.col("_k").isNotNull().alias("exists"))


def id_number_exists(shop: Shop) -> DataFrame:
    """Answer every 'is this identity number registered' probe; exact match, NULL never matches."""
    reqs = R.with_body(R.requests_of(shop.api_request, R.ID_NUMBER_PROBE))
    number = F.when(J.is_string(F.col("v"), "IdNumber"), J.text(F.col("v"), "IdNumber"))
    reqs = reqs.select("request_id", number.alias("IdNumber"))
    known = shop.user_tb.select(F.col("IdNumber").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    joined = reqs.join(known, F.col("IdNumber") == F.col("_k"), "left")
    return joined.select("request_id", "IdNumber", F.col("_k").isNotNull().alias("exists"))


def duplicate_accounts(shop: Shop) -> DataFrame:
    """Accounts sharing an email (ignoring case) or an identity number with another account."""
    users = shop.user_tb.select("UserId", normalize_email("Email").alias("email_key"), F.col("IdNumber").alias("id_key"))
    by_email = (
        users.filter(F.col("email_key").isNotNull())
        .groupBy(F.col("email_key").alias("_ek"))
        .agg(F.count(F.lit(1)).alias("_en"), F.min("UserId").alias("_efirst"))
    )
    by_id = (
        users.filter(F.col("id_key").isNotNull())
        .groupBy(F.col("id_key").alias("_ik"))
        .agg(F.count(F.lit(1)).alias("_in"), F.min("UserId").alias("_ifirst"))
    )
    joined = users.join(by_email, F.col("email_key") == F.col("_ek"), "left").join(
        by_id, F.col("id_key") == F.col("_ik"), "left"
    )
    email_dupes = F.coalesce(F.col("_en") - 1, F.lit(0)).cast("bigint")
    id_dupes = F.coalesce(F.col("_in") - 1, F.lit(0)).cast("bigint")
    first = F.when(email_dupes > 0, F.col("_efirst")).otherwise(F.col("_ifirst"))
    out = joined.select(
        "UserId",
        "email_key",
        email_dupes.alias("email_dupes"),
        id_dupes.alias("id_dupes"),
        first.cast("bigint").alias("first_user_id"),
    )
    return out.filter((F.col("email_dupes") > 0) | (F.col("id_dupes") > 0))


def surviving_accounts(shop: Shop) -> DataFrame:
    """The account that stays for each customer account: (UserId, survivor_id).

    Accounts belong to one person when a chain of shared emails or identity
    numbers connects them; the lowest UserId stays.  Blank keys connect nothing.
    Every account is linked to the first with its key only, so a key shared by very
    many accounts makes no more links than accounts.
    """
    keys = F.explode(F.create_map(F.lit("email"), normalize_email("Email"), F.lit("id"), F.col("IdNumber")))
    users = shop.user_tb.select("UserId", keys.alias("kind", "value")).where(F.col("value").rlike(r"(?U)\S"))
    first = users.groupBy("kind", "value").agg(F.min("UserId").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = users.join(first, ["kind", "value"]).select("UserId", "first")
    people = connected_components(links, "UserId", "first").withColumnRenamed("id", "UserId")
    return shop.user_tb.select("UserId").join(people, "UserId", "left").select(
        "UserId", F.coalesce("component", "UserId").alias("survivor_id")
    )


def merge_accounts(shop: Shop) -> tuple[DataFrame, Change]:
    """Merge the accounts of each person.

    Returns one row per account (survivor, and how many accounts, orders and
    addresses the person has), and the orders and addresses moved to the survivors.
    Rows without a known account stay as they are.
    """
    work_dir(shop.spark)
    accounts = surviving_accounts(shop).checkpoint()
    owned = accounts
    for table, count in (("shop_order", "order_count"), ("address", "address_count")):
        per_user = shop.table(table).groupBy(F.col("UserID").alias("_uid")).agg(F.count(F.lit(1)).alias(count))
        owned = owned.join(per_user, F.col("UserId") == F.col("_uid"), "left").drop("_uid")
    people = owned.groupBy("survivor_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("order_count", "address_count")],
    )
    merged = accounts.join(people, "survivor_id").select(
        "UserId", "survivor_id", "account_count", "order_count", "address_count"
    )
    # Few accounts give way to another, so mostly this side is small.
    moved = accounts.where("UserId != survivor_id").select(F.col("UserId").alias("_from"), "survivor_id")
    tables = {}
    for table in ("shop_order", "address"):
        rows = shop.table(table).join(moved, F.col("UserID") == F.col("_from"), "left")
        owner = F.coalesce("survivor_id", "UserID").alias("UserID")
        tables[table] = rows.select(*[owner if c == "UserID" else c for c in columns(table)])
    return merged, Change(tables, merged)


# Read-by-id routes and the table each one reads.
LOOKUP_ROUTES = {
    R.ITEM_GET: "order_items",
    R.ADDRESS_GET: "address",
    R.CATEGORY_GET: "category",
    R.TYPE_GET: "product_type",
    R.BRAND_GET: "product_brand",
    R.PRODUCT_GET: "product",
    R.USER_GET: "user_tb",
    R.ADMIN_GET: "admin_tb",
}


def lookup_by_key(shop: Shop) -> DataFrame:
    """Answer every logged read-by-id with found or not found.

    The asked keys are read from the log once and matched against all tables
    together; where they are few, Spark sends them to the tables.
    """
    reqs = R.with_resource(R.requests_of(shop.api_request, *LOOKUP_ROUTES), LOOKUP_ROUTES)
    asked = reqs.select("resource", "key").where("key is not null").distinct()
    found = shop.stored_keys(LOOKUP_ROUTES.values()).join(asked, ["resource", "key"], "left_semi").withColumn("_found", F.lit(True))
    answers = reqs.join(found, ["resource", "key"], "left")
    return answers.select("request_id", "resource", "key", F.col("_found").isNotNull().alias("found"))
