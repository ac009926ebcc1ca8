"""The raw request log as typed request rows.

The shop receives one REST call per request; here the whole log is one table,
``api_request(request_id, request_ts, route, path_id, body)``, and each job
answers every request of its routes at once.  Exact replays of a row share its
``request_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.jsonbody import json_object
from shoplane.functions.scalars import path_key

# Route templates of the request log, as method plus path template.
ORDER_CREATE = "POST /api/orders"
ORDER_PATCH = "PUT /api/orders/:orderId"
ORDER_DELETE = "DELETE /api/orders/:orderId"
ORDER_DETAIL = "GET /api/orders/:orderId"
ORDERS_OF_USER = "GET /api/orders/user/:userId"
ORDER_HISTORY = "GET /api/user/orders/:userId"
ITEM_CREATE = "POST /api/order-items"
ITEM_GET = "GET /api/order-items/:itemId"
ITEM_PATCH = "PUT /api/order-items/:itemId"
ITEM_DELETE = "DELETE /api/order-items/:itemId"
ITEMS_OF_ORDER = "GET /api/order-items/order/:orderId"
ADDRESS_CREATE = "POST /api/addresses"
ADDRESS_GET = "GET /api/addresses/:id"
ADDRESS_PATCH = "PUT /api/addresses/:id"
ADDRESS_DELETE = "DELETE /api/addresses/:id"
CATEGORY_CREATE = "POST /api/categories"
CATEGORY_CREATE_STRICT = "POST /api/categoriess"
CATEGORY_GET = "GET /api/categories/:id"
CATEGORY_PATCH = "PUT /api/categories/:id"
CATEGORY_PATCH_PARENT = "PUT /api/categoriess/:categoryId"
CATEGORY_DELETE = "DELETE /api/categories/:id"
TYPE_CREATE = "POST /api/types"
TYPE_GET = "GET /api/types/:id"
TYPE_PATCH = "PUT /api/types/:id"
TYPE_DELETE = "DELETE /api/types/:id"
BRAND_CREATE = "POST /api/brands"
BRAND_GET = "GET /api/brands/:id"
BRAND_PATCH = "PUT /api/brands/:id"
BRAND_DELETE = "DELETE /api/brands/:id"
PRODUCT_CREATE = "POST /api/products"
PRODUCT_GET = "GET /api/products/:productId"
PRODUCT_PATCH = "PUT /api/products/:productId"
PRODUCT_DELETE = "DELETE /api/products/:productId"
PRODUCT_PAGE = "GET /api/products-with-images/:productId"
PRODUCT_IMAGES = "GET /api/products/:productId/images"
IMAGE_UPLOAD = "POST /api/products/:productId/images"
IMAGE_SET_COVER = "PUT /api/images/:imageId/set-cover"
IMAGE_DELETE = "DELETE /api/images/:imageId"
CHECKOUT = "POST /api/place-order"
CONFIRMATION_MAIL = "POST /api/send-order-confirmation-email"
USER_GET = "GET /user_tb/:userId"
USER_BY_EMAIL = "GET /new_getUser_with_email/:Email"
USER_REPLACE = "PUT /updateUser_login/:UserId"
USER_HOME_ADDRESS = "PUT /updateUser_login_single/:UserId"
USER_REGISTER = "POST /new_user_register"
LOGIN = "POST /new_loginn"
LOGIN_OLD = "POST /loginn"
EMAIL_PROBE = "POST /check_email"
ID_NUMBER_PROBE = "POST /check_idnumber"
ADMIN_GET = "GET /admin_tb/:AdminId"
ADMIN_CREATE = "POST /admin_tb"

# Routes whose path parameter is not a numeric id.
TEXT_PATH_ROUTES = (USER_BY_EMAIL,)
# Routes that take no body even though their method usually carries one.
BODYLESS_WRITE_ROUTES = (IMAGE_SET_COVER,)


def requests_of(log: DataFrame, *routes: str) -> DataFrame:
    """Distinct requests of the given routes (replayed rows count once).

    The route filter is pushed into the Parquet scan; the de-duplication is a
    hash aggregate on request_id with map-side combining.
    """
    return log.filter(F.col("route").isin(list(routes))).dropDuplicates(["request_id"])


def with_key(requests: DataFrame, name: str = "key") -> DataFrame:
    """Add the path id read as a positive whole number (NULL when it is not one)."""
    return requests.withColumn(name, path_key("path_id"))


def with_resource(requests: DataFrame, tables: dict[str, str]) -> DataFrame:
    """The requests as (request_id, resource, key), where ``tables`` gives each route's table, the resource."""
    resource = F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])
    return with_key(requests).select("request_id", resource[F.col("route")].alias("resource"), "key")


def with_body(requests: DataFrame, name: str = "v") -> DataFrame:
    """Add the body as a VARIANT when it is one JSON object, else NULL.

    Of a field that a body repeats, the last value counts, as in other JSON readers.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return requests.withColumn(name, json_object("body"))


def asked_rows(requests: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The table rows whose ``column`` is the key of some request.

    Where the distinct keys are few, Spark sends them to the table, and joining the
    requests to these rows does not shuffle every key of a large table.
    """
    names = requests.select(F.col("key").alias("_asked")).where(F.col("_asked").isNotNull()).distinct()
    return rows.join(names, F.col(column) == F.col("_asked"), "left_semi")
