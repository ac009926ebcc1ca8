"""Hand-computed cases of the reports, on made-up rows, and what the export and merge jobs write."""

import datetime as dt
import json
from decimal import Decimal

from shoplane.operators import accounts as A
from shoplane.operators import reports
from shoplane.plans import accounts, catalog
from shoplane.sources.tables import SCHEMAS, Shop, columns, read_table

TS = dt.datetime(2025, 1, 1, 12, 0, 0, 123456)


def _shop(spark, **tables):
    """A shop whose rows give only some columns; the others are NULL."""
    made = {}
    for name, rows in tables.items():
        made[name] = spark.createDataFrame([tuple(r.get(c) for c in columns(name)) for r in rows], SCHEMAS[name])
    return Shop(spark, None, made)


def test_payments_are_counted_once_and_compared(spark):
    def notice(n, order, payment, amount, status="COMPLETE"):
        return {"notice_id": n, "received_at": TS, "payment_status": status, "custom_int1": order,
                "pf_payment_id": payment, "amount_gross": amount}

    notices = [
        notice(1, 1, "a", "x"), notice(2, 1, "a", " 5.00 "), notice(3, 1, "a", "9"), notice(3, 1, "a", "9"),
        notice(4, 2, None, "5"), notice(5, 2, None, "5.5"), notice(6, 3, "b", "5\n"), notice(7, None, "c", "1"),
        notice(8, 3, "d", "5", "complete"),
    ]
    orders = [{"OrderId": n, "TotalAmount": Decimal("5.00")} for n in (1, 2, 3)]
    rows = reports.reconcile_payments(_shop(spark, payment_notice=notices, shop_order=orders)).collect()
    assert {r.OrderId: (r.payments, r.unreadable, str(r.paid), r.verdict) for r in rows} == {
        1: (1, 0, "5.00", "settled"),
        2: (2, 0, "10.50", "overpaid"),
        3: (1, 1, "0.00", "unclear"),
        None: (1, 0, "1.00", "unknown_order"),
    }


def test_branches_end_at_loops_and_unknown_parents(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 7, 7: 6, 8: 7, 9: 9, 10: 99}
    shop = _shop(spark, category=[{"CategoryId": c, "ParentCategoryId": p} for c, p in parents.items()])
    found = {}
    for row in reports.category_branches(shop.category).collect():
        found.setdefault(row.CategoryId, []).append(row.member)
    assert {c: sorted(m) for c, m in found.items()} == {
        1: [1, 2, 3, 4, 5], 2: [2, 3, 4, 5], 3: [3, 4, 5], 4: [4, 5], 5: [5],
        6: [6, 7, 8], 7: [6, 7, 8], 8: [8], 9: [9], 10: [10],
    }


def test_accounts_merge_along_chains_and_take_their_orders(spark):
    users = [
        {"UserId": 1, "Email": "a@x", "IdNumber": " "}, {"UserId": 2, "Email": "A@X", "IdNumber": "7"},
        {"UserId": 3, "Email": "b@x", "IdNumber": "7"}, {"UserId": 4, "Email": "", "IdNumber": " "},
        {"UserId": 5, "Email": "", "IdNumber": None}, {"UserId": 6, "Email": "7", "IdNumber": None},
    ]
    orders = [{"OrderId": n, "UserID": u} for n, u in enumerate([3, 3, 1, None, 99, 5])]
    addresses = [{"AddressId": 1, "UserID": 2}]
    merged, change = A.merge_accounts(_shop(spark, user_tb=users, shop_order=orders, address=addresses))
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, 1, 3, 3, 1), (2, 1, 3, 3, 1), (3, 1, 3, 3, 1), (4, 4, 1, 0, 0), (5, 5, 1, 1, 0), (6, 6, 1, 0, 0),
    ]
    moved = {r.OrderId: r.UserID for r in change.tables["shop_order"].collect()}
    assert moved == {0: 1, 1: 1, 2: 1, 3: None, 4: 99, 5: 5}


def test_merged_tables_are_written_and_keep_every_row(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    accounts.merge_accounts_and_write(spark, root, str(tmp_path / "merged"))
    for table in ("shop_order", "address"):
        written = read_table(spark, str(tmp_path / "merged"), table)
        before = read_table(spark, root, table)
        assert written.drop("UserID").exceptAll(before.drop("UserID")).isEmpty()
        assert written.count() == before.count()


def test_listings_read_back_as_stored(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "listings")
    catalog.export_listings_and_write(spark, root, out)
    secret = {"user_tb": "Password", "admin_tb": "AdminPassword", "address": "CityOrSuburb"}
    for table in ("shop_order", "order_items", "address", "product", "user_tb", "admin_tb", "category"):
        lines = spark.read.text(f"{out}/listing={table}")
        kept = [c for c in columns(table) if c != secret.get(table)]
        assert set(json.loads(lines.first().value)) == set(kept)
        again = spark.read.schema(SCHEMAS[table]).json(f"{out}/listing={table}").select(kept)
        stored = read_table(spark, root, table).select(kept)
        assert again.count() == stored.count()
        assert again.exceptAll(stored).isEmpty()


def test_stock_goes_to_the_earliest_orders(spark):
    def line(item, order, product, quantity, status="Pending"):
        return {"ItemId": item, "OrderID": order, "ProductID": product, "Quantity": quantity, "ItemStatus": status}

    later = TS + dt.timedelta(days=1)
    orders = [
        {"OrderId": 1, "OrderDate": later, "OrderStatus": "Pending"}, {"OrderId": 2, "OrderDate": TS, "OrderStatus": " PENDING "},
        {"OrderId": 3, "OrderDate": None, "OrderStatus": "pending"}, {"OrderId": 4, "OrderDate": TS, "OrderStatus": "Cancelled"},
    ]
    lines = [
        line(1, 1, 7, 4), line(2, 2, 7, 3), line(3, 3, 7, 1), line(4, 4, 7, 9), line(5, 2, 8, 1), line(6, 1, None, 1),
        line(7, 1, 7, 5, "Shipped"), line(8, 1, 7, 0), line(9, 3, 9, 2), line(10, 99, 7, 2),
    ]
    stock = [{"ProductId": 7, "StockQuantity": 5}, {"ProductId": 8, "StockQuantity": 1}, {"ProductId": 9, "StockQuantity": -3}]
    rows = reports.allocate_stock(_shop(spark, shop_order=orders, order_items=lines, product=stock)).collect()
    assert {r.ItemId: (r.allocated, r.missing, r.order_ready) for r in rows} == {
        2: (3, 0, True), 5: (1, 0, True), 1: (2, 2, False), 6: (0, 1, False), 3: (0, 1, False), 9: (0, 2, False),
    }


def test_cohorts_follow_customers_over_months(spark):
    def order(n, user, year, month, total):
        return {"OrderId": n, "UserID": user, "OrderDate": dt.datetime(year, month, 28), "TotalAmount": total and Decimal(total)}

    orders = [
        order(1, 1, 2024, 11, "1.00"), order(2, 1, 2025, 2, "2.00"), order(3, 1, 2025, 2, None), order(4, 2, 2024, 11, "4.00"),
        order(5, 3, 2025, 2, "8.00"), order(6, 0, 2025, 2, "16.00"), order(7, None, 2025, 2, "32.00"),
        {"OrderId": 8, "UserID": 4, "TotalAmount": Decimal("64.00")},
    ]
    rows = reports.customer_cohorts(_shop(spark, shop_order=orders)).collect()
    november, february = dt.date(2024, 11, 1), dt.date(2025, 2, 1)
    assert {(r.cohort, r.month): (r.months_since, r.cohort_size, r.customers, r.orders, str(r.revenue)) for r in rows} == {
        (november, november): (0, 2, 2, 2, "5.00"),
        (november, february): (3, 2, 1, 2, "2.00"),
        (february, february): (0, 1, 1, 1, "8.00"),
        (None, february): (None, 0, 0, 2, "48.00"),
    }
