"""The whole request log replayed in order against all shop tables, with one outcome per request.

Whether a request succeeds depends on what the requests before it left: a patch needs its
row to exist at that moment, a new product needs its category, a checkout takes the prices
of its time, and a sign-up must not use an email that someone holds just then.  None of
this needs a loop over requests.  A row exists from the request that creates it (stored
rows from the start) until its delete, and a value holds from the request that sets it
until the next.  ``as_of`` looks up what held when a request came.

Tables are settled in the order in which they depend on each other: categories and other
plain tables, products, orders with their lines, accounts, galleries.  Each table's next
state is its stored and new rows without the deleted ones, patched once.  New ids follow
the order of the requests that create rows, whatever their route, and are never used again.

Reads, probes, logins and confirmation requests change nothing and are answered 'ok'.
Requests with a bad path id or without a usable body are 'invalid' with that reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.asof import START, as_of, sum_before
from shoplane.functions.ranking import max_key, rank_within
from shoplane.functions.scalars import normalize_email, path_key
from shoplane.operators import changes as M
from shoplane.operators import checkout as K
from shoplane.operators import gallery as G
from shoplane.operators.intake import parse_requests
from shoplane.operators.registration import new_account, signup_requests
from shoplane.session import work_dir
from shoplane.sources import requests as R
from shoplane.sources.tables import Shop, columns

OUTCOME = ["request_id", "status", "reason"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _row(table: str, key: str | Column) -> Column:
    """Names a row of any table."""
    return F.struct(F.lit(table).alias("table"), (F.col(key) if isinstance(key, str) else key).cast("long").alias("key"))


@dataclass
class Events:
    """What the log does to one table: its new rows, its patches, and later each patch's and delete's status."""

    table: str
    new: DataFrame  # numbered rows with their request_id, in the table's columns
    patches: DataFrame
    spec: M.PatchSpec
    stamp_routes: tuple[str, ...] | None = None
    deleted: DataFrame | None = None
    outcomes: list[DataFrame] = field(default_factory=list)


class Replay:
    """Collects outcomes and next table states while tables are settled."""

    def __init__(self, shop: Shop):
        self.shop = shop
        self.tables: dict[str, DataFrame] = {}
        self.outcomes: list[DataFrame] = []
        deletes = R.requests_of(shop.api_request, *M.DELETE_ROUTES)
        self.deletes = R.with_resource(deletes, M.DELETE_ROUTES).withColumnRenamed("resource", "table").checkpoint()

    def answer(self, rows: DataFrame, status: Column, reason: Column | None = None) -> None:
        reason = F.lit(None) if reason is None else reason
        self.outcomes.append(rows.select("request_id", status.alias("status"), reason.cast("string").alias("reason")))

    def insert(self, table: str, candidates: DataFrame) -> DataFrame:
        """Number the accepted candidates, answer all, and return the new rows."""
        numbered = M.number_new_rows(candidates, self.shop.table(table), columns(table)[0])
        self.answer_inserts(numbered)
        return numbered.where("reason is null")

    def answer_inserts(self, rows: DataFrame) -> None:
        self.answer(rows, F.when(F.col("reason").isNull(), F.lit(M.OK)).otherwise(F.lit(M.INVALID)), F.col("reason"))

    def existence(self, table: str, new: DataFrame, asked: DataFrame) -> DataFrame:
        """(row, at, exists) for the rows of a table that requests ask for."""
        key = columns(table)[0]
        stored = R.asked_rows(asked, self.shop.table(table).select(key), key)
        gone = self.deletes.where(F.col("table") == table)
        return _union(
            [
                stored.select(_row(table, key).alias("row"), F.lit(START).alias("at"), F.lit(True).alias("exists")),
                new.select(_row(table, key).alias("row"), F.col("request_id").alias("at"), F.lit(True).alias("exists")),
                gone.select(_row(table, "key").alias("row"), F.col("request_id").alias("at"), F.lit(False).alias("exists")),
            ]
        )

    def settle(self, all_events: list[Events], more: dict[str, DataFrame] | None = None) -> DataFrame:
        """Decide patches and deletes of some tables, and build the tables' next states.

        ``more`` has further questions by table, as (request_id, key).  Returns those whose row existed.
        """
        more = more or {}
        probes, changes = [], []
        for events in all_events:
            table = events.table
            asked = [
                events.patches.select("request_id", "key", F.lit("patch").alias("kind")),
                self.deletes.where(F.col("table") == table).select("request_id", "key", F.lit("delete").alias("kind")),
            ]
            if table in more:
                asked.append(more[table].select("request_id", "key", F.lit("more").alias("kind")))
            asked = _union(asked)
            probes.append(asked.select("request_id", "kind", "key", _row(table, "key").alias("row"), F.col("request_id").alias("at")))
            changes.append(self.existence(table, events.new, asked))
        found = as_of(_union(probes), _union(changes), "row", "at", ["exists"])
        found = found.select("request_id", "kind", "key", F.col("row.table").alias("table"), F.coalesce("exists", F.lit(False)).alias("exists")).checkpoint()

        deletes = found.where("kind = 'delete'")
        known = F.when(F.col("exists"), F.lit(M.OK)).otherwise(F.lit(M.NOT_FOUND))
        self.answer(deletes, F.when(F.col("key").isNull(), F.lit(M.INVALID)).otherwise(known))
        for events in all_events:
            live = found.where((F.col("kind") == "patch") & (F.col("table") == events.table) & F.col("exists")).select("request_id", "exists")
            patches = events.patches.join(live, "request_id", "left")
            if "unknown_category" not in patches.columns:
                patches = patches.withColumn("unknown_category", F.lit(False))
            status = (
                F.when(F.col("invalid"), F.lit(M.INVALID))
                .when(F.col("exists").isNull(), F.lit(M.NOT_FOUND))
                .when(F.col("unknown_category"), F.lit(M.INVALID))
                .otherwise(F.lit(M.OK))
            )
            patches = patches.withColumn("status", status)
            self.answer(patches, F.col("status"))
            gone = deletes.where((F.col("table") == events.table) & F.col("exists")).select(F.col("key").alias("_gone"))
            rows = M.append_rows(self.shop.table(events.table), events.table, events.new)
            rows = rows.join(gone, F.col(columns(events.table)[0]) == F.col("_gone"), "left_anti")
            self.tables[events.table] = M.apply_patches(rows, events.table, patches, events.spec, events.stamp_routes)
        return found.where("kind = 'more' and exists").select("request_id")


def _plain_tables(replay: Replay, products: DataFrame, product_patches: DataFrame) -> DataFrame:
    """Settle categories, types, brands and addresses.  Returns the product requests whose category existed."""
    shop = replay.shop
    categories = M.patch_requests(shop, M.CATEGORY_PATCH).unionByName(M.patch_requests(shop, M.CATEGORY_PATCH_PARENT)).checkpoint()
    families = [
        Events("category", replay.insert("category", M.category_candidates(shop)), categories, M.CATEGORY_PATCH, M.CATEGORY_PATCH.routes)
    ]
    for table, candidates, spec in (
        ("product_type", M.type_candidates, M.TYPE_PATCH),
        ("product_brand", M.brand_candidates, M.BRAND_PATCH),
        ("address", M.address_candidates, M.ADDRESS_PATCH),
    ):
        families.append(Events(table, replay.insert(table, candidates(shop)), M.patch_requests(shop, spec).checkpoint(), spec))
    named = products.select("request_id", F.col("CategoryID").alias("key"))
    named = named.unionByName(product_patches.select("request_id", F.col("_val_CategoryID").alias("key")))
    return replay.settle(families, {"category": named.where("key is not null")})


def _prices(replay: Replay, new: DataFrame, patches: DataFrame) -> Callable[[DataFrame, Shop], DataFrame]:
    """Looks cart lines up in the catalog as it was when their checkout came."""
    fields = {"ProductName": "cat_name", "ProductDescription": "cat_desc", "Price": "cat_price"}
    held = [F.struct(F.col(c).alias("x")).alias(name) for c, name in fields.items()]
    stored = replay.shop.product.select(F.col("ProductId").alias("ProductID"), F.lit(START).alias("at"), F.lit(True).alias("exists"), *held)
    added = new.select(F.col("ProductId").alias("ProductID"), F.col("request_id").alias("at"), F.lit(True).alias("exists"), *held)
    gone = replay.deletes.where("table = 'product'").select(F.col("key").alias("ProductID"), F.col("request_id").alias("at"), F.lit(False).alias("exists"))
    applied = patches.where("not invalid and not unknown_category")
    patched = applied.select(
        F.col("key").alias("ProductID"),
        F.col("request_id").alias("at"),
        *[F.when(F.col(f"_has_{c}"), F.struct(F.col(f"_val_{c}").alias("x"))).alias(name) for c, name in fields.items()],
    )
    changes = stored.unionByName(added).unionByName(gone, True).unionByName(patched, True)

    def look_up(lines: DataFrame, shop: Shop) -> DataFrame:
        found = as_of(lines.withColumn("at", F.col("request_id")), changes, "ProductID", "at", ["exists", *fields.values()])
        exists = F.coalesce("exists", F.lit(False))
        return found.select(
            *lines.columns, F.when(exists, F.col("ProductID")).alias("_cat_id"), *[F.when(exists, F.col(name)["x"]).alias(name) for name in fields.values()]
        )

    return look_up


def _orders(replay: Replay, look_up: Callable[[DataFrame, Shop], DataFrame]) -> None:
    """Place checkouts, add orders and lines created directly, and settle both tables."""
    shop = replay.shop
    carts, priced = K.evaluate_checkouts(shop, look_up)
    carts, created = carts.checkpoint(), M.order_candidates(shop).checkpoint()
    replay.answer_inserts(carts)
    replay.answer_inserts(created)
    ids = M.number_new_rows(carts.select("request_id", "reason").unionByName(created.select("request_id", "reason")), shop.shop_order, "OrderId")
    ids = ids.where("reason is null").select("request_id", "OrderId")
    placed = K.with_totals(carts.join(ids, "request_id"))
    headers = K.order_headers(placed).join(ids, "OrderId")
    orders = headers.unionByName(created.join(ids, "request_id").drop("reason", "request_ts"), True)

    items = M.item_candidates(shop).checkpoint()
    replay.answer_inserts(items)
    lines = K.order_lines(priced, placed).unionByName(items.where("reason is null").drop("reason", "request_ts").withColumn("line_no", F.lit(0)), True)
    lines = rank_within(lines, [], [F.col("request_id").asc(), F.col("line_no").asc()], "_rank")
    lines = lines.withColumn("ItemId", max_key(shop.order_items, "ItemId") + F.col("_rank"))
    replay.settle(
        [
            Events("shop_order", orders, M.patch_requests(shop, M.ORDER_PATCH).checkpoint(), M.ORDER_PATCH),
            Events("order_items", lines, M.patch_requests(shop, M.ITEM_PATCH).checkpoint(), M.ITEM_PATCH),
        ]
    )


def _holders(users: DataFrame, patches: DataFrame) -> DataFrame:
    """(value, at, n): 1 where an account takes an email or identity number, -1 where it gives one up.

    ``users`` has an account's first values.  A replacement gives up what the account had then.
    """
    sent = patches.select(
        F.col("key").alias("UserId"), F.col("request_id").alias("at"), normalize_email("_val_Email").alias("email"), F.col("_val_IdNumber").alias("id_number")
    )
    state = F.struct("email", "id_number").alias("state")
    known = as_of(sent, users.select("UserId", "at", state).unionByName(sent.select("UserId", "at", state)), "UserId", "at", ["state"])
    born = users.select("UserId", F.col("at").alias("born"))
    # A replacement sent before its account existed changed nothing.
    known = known.join(born, "UserId").where("at > born")
    parts = []
    for kind, email, id_number, n in (("users", "email", "id_number", 1), ("known", "email", "id_number", 1), ("known", "state.email", "state.id_number", -1)):
        rows = users if kind == "users" else known
        held = F.explode(F.array(F.concat(F.lit("e"), F.col(email)), F.concat(F.lit("i"), F.col(id_number))))
        parts.append(rows.select(held.alias("value"), "at", F.lit(n).cast("long").alias("n")))
    return _union(parts).where("value is not null")


def _accounts(replay: Replay) -> None:
    """Register sign-ups, and apply account replacements and home-address changes.

    Whether a sign-up conflicts depends on which earlier ones were accepted, and the ids that
    replacements name depend on it too.  Each round decides all sign-ups by the accepted ones of the
    round before.  Every decision rests on earlier requests only, so the earliest wrong one is
    put right in each round, and in practice nearly all are right after two.
    """
    shop = replay.shop
    signups = signup_requests(shop).checkpoint()
    patches = M.account_patches(shop).checkpoint()
    replacing = patches.where((F.col("route") == R.USER_REPLACE) & ~F.col("invalid") & F.col("key").isNotNull())
    stored = shop.user_tb.select("UserId", F.lit(START).alias("at"), normalize_email("Email").alias("email"), F.col("IdNumber").alias("id_number"))
    keys = signups.where("not invalid").select("request_id", F.col("request_id").alias("at"), F.posexplode(
        F.array(F.concat(F.lit("e"), "Email"), F.concat(F.lit("i"), "IdNumber"))).alias("which", "value"))
    keys = keys.where("value is not null").checkpoint()

    decided = signups.select("request_id", F.when(F.col("invalid"), F.lit("missing_field")).alias("reason")).checkpoint()
    while True:
        ids = M.number_new_rows(decided, shop.user_tb, "UserId").where("reason is null").select("request_id", "UserId").checkpoint()
        fresh = signups.join(ids, "request_id").select("UserId", F.col("request_id").alias("at"), F.col("Email").alias("email"), F.col("IdNumber").alias("id_number"))
        taken = sum_before(keys, _holders(stored.unionByName(fresh), replacing), "value", "at", "n").where("n > 0")
        first = taken.groupBy("request_id").agg(F.min("which").alias("which"))
        conflict = F.when(F.col("which") == 0, F.lit("email_taken")).when(F.col("which") == 1, F.lit("id_number_taken"))
        now = signups.join(first, "request_id", "left")
        now = now.select("request_id", F.when(F.col("invalid"), F.lit("missing_field")).otherwise(conflict).alias("reason")).checkpoint()
        same = now.join(decided.withColumnRenamed("reason", "before"), "request_id").where(~F.col("reason").eqNullSafe(F.col("before")))
        decided = now
        if not same.head(1):
            break
    conflicts = F.col("reason").endswith("_taken")
    replay.answer(decided, F.when(F.col("reason").isNull(), F.lit(M.OK)).when(conflicts, F.lit(M.CONFLICT)).otherwise(F.lit(M.INVALID)), F.col("reason"))
    new = signups.join(ids, "request_id").withColumns(new_account())
    replay.settle([Events("user_tb", new, patches, M.ACCOUNT_PATCH)])


def apply_change_log(shop: Shop) -> M.Change:
    """Replay the log in request_id order; returns the next state of all ten tables and one outcome per request."""
    work_dir(shop.spark)
    replay = Replay(shop)
    products = M.product_candidates(shop).checkpoint()
    patches = M.patch_requests(shop, M.PRODUCT_PATCH).checkpoint()
    in_category = _plain_tables(replay, products, patches).withColumn("_in", F.lit(True))

    unknown = F.when(F.col("_in").isNull(), F.lit("unknown_category"))
    products = products.join(in_category, "request_id", "left").withColumn("reason", F.coalesce("reason", unknown)).drop("_in")
    patches = patches.join(in_category, "request_id", "left")
    patches = patches.withColumn("unknown_category", F.col("_val_CategoryID").isNotNull() & F.col("_in").isNull()).drop("_in")
    new_products = replay.insert("product", products)
    uploads = R.requests_of(shop.api_request, R.IMAGE_UPLOAD).select("request_id", path_key("path_id", positive=False).alias("key"))
    shown = replay.settle([Events("product", new_products, patches, M.PRODUCT_PATCH)], {"product": uploads})

    _orders(replay, _prices(replay, new_products, patches))
    _accounts(replay)
    admins = replay.insert("admin_tb", M.admin_candidates(shop))
    replay.tables["admin_tb"] = M.append_rows(shop.admin_tb, "admin_tb", admins)
    gallery = G.apply_gallery_changes(shop, shown)
    replay.tables |= gallery.tables
    replay.outcomes.append(gallery.outcomes.select(*OUTCOME))

    intake = parse_requests(shop.api_request)
    decided = _union(replay.outcomes).select("request_id", F.col("status").alias("_s"), F.col("reason").alias("_r"))
    refused = F.col("status") == M.INVALID
    outcomes = intake.join(decided, "request_id", "left").select(
        "request_id",
        "request_ts",
        "route",
        F.when(refused, F.col("status")).otherwise(F.coalesce("_s", F.lit(M.OK))).alias("status"),
        F.when(refused, F.col("reason")).otherwise(F.col("_r")).alias("reason"),
    )
    return M.Change(replay.tables, outcomes)
