"""Hand-computed cases on made-up requests and tables."""

import datetime as dt
import json
from decimal import Decimal

from shoplane.operators import accounts as A
from shoplane.operators import catalog as CAT
from shoplane.operators import changes as M
from shoplane.sources import requests as R
from shoplane.sources.tables import SCHEMAS, Shop, columns

TS = dt.datetime(2025, 1, 1, 12, 0)


def _requests(spark, rows):
    # Made-up request log rows: (route, path id, body).
    data = [(n, TS, route, path, body) for n, (route, path, body) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, SCHEMAS["api_request"])


def _products(spark, rows):
    data = [(pid, 1, name, None, Decimal(price), None, None, None, None, True, False, 1, TS, TS) for pid, name, price in rows]
    return spark.createDataFrame(data, SCHEMAS["product"])


def test_catalog_urls_follow_gallery_order(spark):
    images = [(7, 1, "u7", 1, TS), (9, 1, "u9", 0, TS), (5, 1, "u5", 1, TS)]
    shop = Shop(spark, None, {"product": _products(spark, [(1, "Mop", "1.00")]),
                              "product_image": spark.createDataFrame(images, SCHEMAS["product_image"])})
    assert CAT.product_catalog(shop).first().ImageUrls == ["u9", "u5", "u7"]


def _cart(items, fee="3", method="cod"):
    info = {"userID": 1, "selectedAddressId": 2, "firstName": "A", "lastName": "B", "email": "a@x", "phone": "1",
            "streetAddress": "S"}
    return json.dumps({"deliveryInfo": info, "items": items, "paymentMethod": method, "deliveryFee": fee,
                       "return_Url": "https://shop.example/r"})


def test_patch_null_clears_absent_keeps_unknown_is_invalid(spark):
    address = [(1, 3, "Shipping", "Home", "Self", "1 Road", "Flat 2", None, "P", "0001", "C", TS)]
    shop = Shop(spark, None, {
        "address": spark.createDataFrame(address, SCHEMAS["address"]),
        "api_request": _requests(spark, [
            (R.ADDRESS_PATCH, "1", '{"Address2": null}'),
            (R.ADDRESS_PATCH, "1", '{"Label": "Work"}'),
            (R.ADDRESS_PATCH, "1", '{"x": 1}'),
            (R.ADDRESS_PATCH, "2", '{"Label": "Work"}'),
        ]),
    })
    change = M.patch_addresses(shop)
    row = change.tables["address"].first()
    assert (row.Address2, row.Label, row.Address1) == (None, "Work", "1 Road")
    assert {r.request_id: r.status for r in change.outcomes.collect()} == {1: "ok", 2: "ok", 3: "invalid", 4: "not_found"}


def test_product_defaults(spark):
    body = '{"CategoryID": 1, "ProductName": "Mop", "Price": 0, "StockQuantity": 0, "Weight": 0}'
    shop = Shop(spark, None, {
        "api_request": _requests(spark, [(R.PRODUCT_CREATE, None, body)]),
        "product": spark.createDataFrame([], SCHEMAS["product"]),
        "category": spark.createDataFrame([(1, "C", None, None, None, TS, TS)], SCHEMAS["category"]),
    })
    row = M.create_products(shop).outcomes.first()
    assert (row.status, str(row.Price), row.StockQuantity, row.Weight, row.IsAvailable, row.IsBestSeller) == (
        "ok", "0.00", 0, None, True, True)


def test_a_user_shadows_an_admin_and_an_unset_password_is_reported(spark):
    users = [(1, "U", "S", None, None, "Same@X", None, None, "null", "User", True, None, None)]
    admins = [(1, "adm", "hash", "Ad", "Min", "same@x", "Admin", TS, TS)]
    shop = Shop(spark, None, {
        "user_tb": spark.createDataFrame(users, SCHEMAS["user_tb"]),
        "admin_tb": spark.createDataFrame(admins, SCHEMAS["admin_tb"]),
        "api_request": _requests(spark, [
            (R.USER_BY_EMAIL, "same@x", None),
            (R.LOGIN, None, '{"Email": "SAME@x", "Password": "pw"}'),
        ]),
    })
    resolved = [(r.source, r.account_id) for r in A.resolve_accounts(shop).collect()]
    assert resolved == [("user", 1)]
    status = A.account_status(shop).first()
    assert (status.state, status.account_id) == ("must_set_password", 1)
    assert "Password" not in A.account_status(shop).columns
