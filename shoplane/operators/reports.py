"""Sales, customer, payment and order reports over the stored tables.

All aggregate before they join, with map-side partial aggregation, so a product
in a tenth of all lines or a buyer with a huge history is combined inside
each task before the shuffle.  Distinct order counts are computed by Spark's
two-step distinct aggregation, which first spreads a hot product's rows by
order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.ranking import total_before
from shoplane.session import work_dir
from shoplane.sources.tables import Shop


def product_sales(shop: Shop) -> DataFrame:
    """What each product sold, next to its stored bestseller flag.

    One row per non-null ProductID named by order lines.  units sums
    Quantity and revenue sums SubTotal (NULLs count 0); in_catalog tells
    whether the product still exists.
    """
    sales = (
        shop.order_items.filter(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("OrderID").alias("order_count"),
            F.sum(F.coalesce(F.col("Quantity"), F.lit(0))).cast("bigint").alias("units"),
            F.sum(F.coalesce(F.col("SubTotal"), F.lit(0).cast("decimal(12,2)"))).cast("decimal(22,2)").alias("revenue"),
        )
    )
    catalog = shop.product.select(F.col("ProductId").alias("_cid"), F.col("IsBestSeller").alias("IsBestSeller"))
    joined = sales.join(catalog, F.col("ProductID") == F.col("_cid"), "left")
    return joined.select(
        "ProductID", "line_count", "order_count", "units", "revenue",
        F.col("_cid").isNotNull().alias("in_catalog"), "IsBestSeller",
    )


def customer_summary(shop: Shop) -> DataFrame:
    """Per customer account: orders placed, their stored totals and the first and last order date.

    One row per user_tb row; a user without orders has count 0, total 0.00
    and NULL dates.
    """
    per_user = (
        shop.shop_order.filter(F.col("UserID").isNotNull())
        .groupBy(F.col("UserID").alias("_uid"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.coalesce(F.col("TotalAmount"), F.lit(0).cast("decimal(12,2)"))).cast("decimal(22,2)").alias("total_spent"),
            F.min("OrderDate").alias("first_order"),
            F.max("OrderDate").alias("last_order"),
        )
    )
    joined = shop.user_tb.select("UserId").join(per_user, F.col("UserId") == F.col("_uid"), "left")
    return joined.select(
        "UserId",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(22,2)")).alias("total_spent"),
        "first_order",
        "last_order",
    )


def completed_payments(notices: DataFrame) -> DataFrame:
    """The payments that the gateway reports as completed, each with its amount, NULL if unreadable.

    Notices that name one payment of one order are repeats.  The amount is that of the
    first of them that has a readable one, so copies and the order of arrival don't matter,
    and the same plan serves a table and a stream.
    """
    text = F.trim("amount_gross")
    amount = F.when(text.rlike(r"^[0-9]{1,10}(\.[0-9]{1,2})?\z"), text).cast("decimal(12,2)")
    # Without a payment id, a notice is a payment of its own.
    own_id = F.when(F.col("pf_payment_id").isNull(), F.col("notice_id"))
    return (
        notices.where(F.col("payment_status") == "COMPLETE")
        .groupBy(F.col("custom_int1").alias("_oid"), "pf_payment_id", own_id.alias("_notice"))
        .agg(F.min_by(amount, F.when(amount.isNotNull(), F.col("notice_id"))).alias("amount"))
    )


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Number of payments, of those without an amount, and the sum paid, for each order that a payment names."""
    return payments.groupBy("_oid").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("paid"),
    )


def reconcile_payments(shop: Shop) -> DataFrame:
    """Compare what the gateway reports as paid with each order's stored total.

    Repeats of a notice, and notices that name one payment of one order, count
    once.  Orders the shop does not know keep their row, and so do payments that
    name no order (OrderId NULL).
    """
    paid = paid_per_order(completed_payments(shop.payment_notice))
    asked = paid.select(F.col("_oid").alias("_asked"))
    orders = shop.shop_order.select("OrderId", "TotalAmount", "PaymentStatus").join(
        asked, F.col("OrderId") == F.col("_asked"), "left_semi"
    )
    verdict = (
        F.when(F.col("OrderId").isNull(), "unknown_order")
        .when((F.col("unreadable") > 0) | F.col("TotalAmount").isNull(), "unclear")
        .when(F.col("paid") < F.col("TotalAmount"), "underpaid")
        .when(F.col("paid") > F.col("TotalAmount"), "overpaid")
        .otherwise("settled")
    )
    return paid.join(orders, F.col("_oid") == F.col("OrderId"), "left").select(
        F.col("_oid").alias("OrderId"), "payments", "unreadable", "paid", "TotalAmount", "PaymentStatus", verdict.alias("verdict")
    )


def category_branches(category: DataFrame) -> DataFrame:
    """Every category with each category of its branch, itself included: (CategoryId, member).

    Each round joins the paths found so far end to end, so the number of rounds
    grows with the logarithm of the depth.  Links that form a loop only find known
    pairs again.
    """
    work_dir(category.sparkSession)
    every = category.select("CategoryId", F.col("CategoryId").alias("member"))
    known = every.select(F.col("member").alias("CategoryId"))
    links = category.select(F.col("ParentCategoryId").alias("CategoryId"), F.col("CategoryId").alias("member"))
    pairs = every.unionByName(links.join(known, "CategoryId", "left_semi")).distinct().checkpoint()
    size, before = pairs.count(), 0
    while size > before:
        onward = pairs.select(F.col("CategoryId").alias("member"), F.col("member").alias("_next"))
        pairs = pairs.join(onward, "member").select("CategoryId", F.col("_next").alias("member")).distinct().checkpoint()
        before, size = size, pairs.count()
    return pairs


def category_sales(shop: Shop) -> DataFrame:
    """Sales of every category with all categories below it.

    Lines are summed per product before they meet the catalog, and per category
    before they meet the branches, so a product in a tenth of all lines costs one row.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    per_product = shop.order_items.groupBy(F.col("ProductID").alias("_pid")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce("Quantity", F.lit(0))).alias("units"),
        F.sum(F.coalesce("SubTotal", zero)).alias("revenue"),
    )
    direct = (
        shop.product.select("ProductId", F.col("CategoryID").alias("member"))
        .join(per_product, F.col("ProductId") == F.col("_pid"), "left")
        .groupBy("member")
        .agg(F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in ("lines", "units", "revenue")])
    )
    own = F.when(F.col("CategoryId") == F.col("member"), F.col("revenue"))

    def total(column, kind: str = "bigint"):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    branches = category_branches(shop.category).join(direct, "member", "left").groupBy("CategoryId").agg(
        F.count(F.lit(1)).alias("branch_size"),
        *[total(c).alias(c) for c in ("products", "lines", "units")],
        total(own, "decimal(22,2)").alias("own_revenue"),
        total("revenue", "decimal(22,2)").alias("revenue"),
    )
    return shop.category.select("CategoryId", "Name").join(branches, "CategoryId")


def bought_together(shop: Shop, partners: int = 5) -> DataFrame:
    """For every product, the others most often bought in the same order.

    Each pair of an order is made and counted once, smaller id first, and only the
    counts are turned round.  Spark keeps the best partners within each task before
    it shuffles them by product.
    """
    catalog = shop.product.select(F.col("ProductId").alias("ProductID"))
    bought = (
        shop.order_items.where("OrderID is not null").select("OrderID", "ProductID")
        .join(catalog, "ProductID", "left_semi")
        .distinct()
    )
    other = bought.select("OrderID", F.col("ProductID").alias("OtherID"))
    counts = bought.join(other, "OrderID").where("ProductID < OtherID").groupBy("ProductID", "OtherID").agg(
        F.count(F.lit(1)).alias("shared_orders")
    )
    ways = F.array(
        F.struct("ProductID", "OtherID"), F.struct(F.col("OtherID").alias("ProductID"), F.col("ProductID").alias("OtherID"))
    )
    both = counts.select("shared_orders", F.explode(ways).alias("pair")).select("pair.*", "shared_orders")
    best = Window.partitionBy("ProductID").orderBy(F.desc("shared_orders"), "OtherID")
    shelf = both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= partners)
    names = shop.product.select(F.col("ProductId").alias("OtherID"), F.col("ProductName").alias("OtherName"))
    return shelf.join(names, "OtherID").select("ProductID", "position", "OtherID", "OtherName", "shared_orders")


def order_audit(shop: Shop) -> DataFrame:
    """Check every stored order against its lines, its order number and its mail marks."""
    quantity, stored = F.col("Quantity"), F.col("SubTotal")
    differs = F.coalesce(stored != F.col("PricePerItem") * quantity, F.lit(False))
    lines = shop.order_items.groupBy(F.col("OrderID").alias("_oid")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(quantity.isNull() | (quantity < 1)).alias("bad_quantities"),
        F.count_if(stored.isNull() | differs).alias("wrong_subtotals"),
        F.sum(F.coalesce(stored, F.lit(0).cast("decimal(12,2)"))).alias("subtotal"),
    )
    shared = (
        shop.shop_order.where("OrderNumber is not null")
        .groupBy(F.col("OrderNumber").alias("_number"))
        .count()
        .where("count > 1")
        .select("_number")
    )
    joined = shop.shop_order.join(lines, F.col("OrderId") == F.col("_oid"), "left").join(
        shared, F.col("OrderNumber") == F.col("_number"), "left"
    )
    checked = joined.select(
        "OrderId",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("line_count", "bad_quantities", "wrong_subtotals")],
        F.coalesce("subtotal", F.lit(0)).cast("decimal(22,2)").alias("subtotal"),
        F.col("_oid").isNull().alias("no_lines"),
        F.coalesce(F.col("TotalAmount") < F.coalesce("subtotal", F.lit(0)), F.lit(True)).alias("total_too_low"),
        F.col("_number").isNotNull().alias("number_shared"),
        (F.coalesce("confirmation_email_sent", F.lit(False)) != F.col("email_sent_at").isNotNull()).alias("mail_mismatch"),
    )
    return checked.withColumn(
        "clean",
        F.expr("bad_quantities = 0 and wrong_subtotals = 0 and not (no_lines or total_too_low or number_shared or mail_mismatch)"),
    )


def _pending(status: str) -> Column:
    return F.lower(F.trim(status)) == "pending"


def allocate_stock(shop: Shop) -> DataFrame:
    """Hand out the stock to pending order lines, first come, first served.

    A line gets what the earlier lines of its product leave over; order_ready tells
    whether everything that an order still waits for is there.  A product in a tenth of
    all lines is summed over many tasks.
    """
    orders = shop.shop_order.where(_pending("OrderStatus")).select(F.col("OrderId").alias("_oid"), "OrderDate")
    waiting = (
        shop.order_items.where(_pending("ItemStatus") & (F.col("Quantity") > 0))
        .select("ItemId", "OrderID", "ProductID", "Quantity")
        .join(orders, F.col("OrderID") == F.col("_oid"))
    )
    queue = [F.col("OrderDate").asc_nulls_last(), F.col("OrderID").asc(), F.col("ItemId").asc()]
    queued = total_before(waiting, "ProductID", queue, "Quantity", "asked_before")
    stock = shop.product.select(F.col("ProductId").alias("_pid"), F.greatest("StockQuantity", F.lit(0)).alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - F.col("asked_before")
    served = queued.join(stock, F.col("ProductID") == F.col("_pid"), "left").select(
        "ItemId", "OrderID", "ProductID", "Quantity",
        F.greatest(F.least("Quantity", left), F.lit(0)).cast("int").alias("allocated"),
    ).withColumn("missing", F.col("Quantity") - F.col("allocated"))
    short = served.where("missing > 0").select(F.col("OrderID").alias("_short")).distinct()
    return served.join(short, F.col("OrderID") == F.col("_short"), "left").select(
        *served.columns, F.col("_short").isNull().alias("order_ready")
    )


def customer_cohorts(shop: Shop) -> DataFrame:
    """How many customers of each first month order again in later months, and what they spend.

    Orders are summed per customer and month first, so a customer's rows are as few as the
    months, however many orders there are.  Orders without a customer have no cohort.
    """
    customer = F.when(F.col("UserID") != 0, F.col("UserID"))
    monthly = (
        shop.shop_order.where("OrderDate is not null")
        .groupBy(customer.alias("customer"), F.trunc(F.col("OrderDate").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("TotalAmount", F.lit(0))).alias("revenue"))
    )
    first = F.when(F.col("customer").isNotNull(), F.min("month").over(Window.partitionBy("customer")))
    cohorts = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count("customer").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # Every customer of a cohort orders in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"),
        F.coalesce(size, F.lit(0)).alias("cohort_size"), "customers", "orders", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
    )
