"""Catalog views: storefront listing, bestsellers, product pages and gallery reads.

Images are always aggregated per product before they meet the product table,
so a product without images gets an empty list rather than one element of
nulls, and the join is one row per product on both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ranking import rank_within
from shoplane.functions.scalars import asset_public_id
from shoplane.sources import requests as R
from shoplane.sources.sinks import JSON_OPTIONS
from shoplane.sources.tables import Shop, columns

PRODUCT_COLUMNS = columns("product")
IMAGE_RECORD = "array<struct<ImageId:bigint,ImageUrl:string,SortOrder:bigint>>"


def _gallery(shop: Shop) -> DataFrame:
    """Per product id: its images sorted by (SortOrder, nulls first; ImageId)."""
    images = shop.product_image.filter(F.col("ProductID").isNotNull())
    record = F.struct(
        F.col("SortOrder").alias("_s"),
        F.col("ImageId").alias("ImageId"),
        F.col("Image_url").alias("ImageUrl"),
        F.col("SortOrder").alias("SortOrder"),
    )
    return images.groupBy(F.col("ProductID").alias("_gid")).agg(F.sort_array(F.collect_list(record)).alias("_imgs"))


def _with_gallery(products: DataFrame, gallery: DataFrame) -> DataFrame:
    return products.join(gallery, F.col("ProductId") == F.col("_gid"), "left")


def product_catalog(shop: Shop, url_prefix: str = "") -> DataFrame:
    """Every product with ``ImageUrls`` in gallery order; NULL URLs are skipped, no images gives []."""
    joined = _with_gallery(shop.product, _gallery(shop))
    urls = F.transform(
        F.filter(F.coalesce(F.col("_imgs"), F.array()), lambda e: e["ImageUrl"].isNotNull()),
        lambda e: F.concat(F.lit(url_prefix), e["ImageUrl"]) if url_prefix else e["ImageUrl"],
    )
    return joined.select(*PRODUCT_COLUMNS, urls.cast("array<string>").alias("ImageUrls"))


def bestsellers(shop: Shop) -> DataFrame:
    """Catalog rows whose stored bestseller flag is true; sales play no part."""
    shelf = shop.with_tables(product=shop.product.filter(F.col("IsBestSeller")))
    return product_catalog(shelf)


def product_detail(shop: Shop, products: DataFrame | None = None) -> DataFrame:
    """Every product with its ordered image records (``[]`` when it has none)."""
    products = products if products is not None else shop.product
    joined = _with_gallery(products, _gallery(shop))
    images = F.transform(
        F.coalesce(F.col("_imgs"), F.array()),
        lambda e: F.struct(e["ImageId"].alias("ImageId"), e["ImageUrl"].alias("ImageUrl"), e["SortOrder"].alias("SortOrder")),
    ).cast(IMAGE_RECORD)
    return joined.select(*PRODUCT_COLUMNS, images.alias("Images"))


def product_detail_requests(shop: Shop) -> DataFrame:
    """Answer every logged product-page request with the product and its images, or not found."""
    reqs = R.with_key(R.requests_of(shop.api_request, R.PRODUCT_PAGE)).select("request_id", "key")
    wanted = reqs.select(F.col("key").alias("_want")).filter(F.col("_want").isNotNull()).distinct()
    asked = shop.product.join(wanted, F.col("ProductId") == F.col("_want"), "left_semi")
    pages = product_detail(shop, asked)
    joined = reqs.join(pages, F.col("key") == F.col("ProductId"), "left")
    found = F.col("ProductId").isNotNull()
    others = [F.col(c) for c in PRODUCT_COLUMNS[1:]]
    return joined.select(
        "request_id",
        found.alias("found"),
        F.when(found, F.col("ProductId")).otherwise(F.col("key")).alias("ProductId"),
        *others,
        F.col("Images"),
    )


def product_images(shop: Shop) -> DataFrame:
    """Every image with its 1-based position in its product's gallery."""
    images = shop.product_image.select(
        "ProductID", "ImageId", F.col("Image_url").alias("ImageUrl"), "SortOrder", "UploadedAt"
    )
    ranked = rank_within(
        images, ["ProductID"], [F.col("SortOrder").asc_nulls_first(), F.col("ImageId").asc()], "position"
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def product_images_requests(shop: Shop) -> DataFrame:
    """Answer every logged gallery request with the product's images in gallery order; [] when there are none."""
    reqs = R.with_key(R.requests_of(shop.api_request, R.PRODUCT_IMAGES)).select("request_id", F.col("key").alias("ProductID"))
    wanted = reqs.select(F.col("ProductID").alias("_want")).where("_want is not null").distinct()
    image = F.struct("SortOrder", "ImageId", F.col("Image_url").alias("ImageUrl"), "UploadedAt")
    galleries = (
        shop.product_image.join(wanted, F.col("ProductID") == F.col("_want"), "left_semi")
        .groupBy(F.col("ProductID").alias("_pid"))
        .agg(F.sort_array(F.collect_list(image)).alias("_images"))
    )
    fields = ["ImageId", "ImageUrl", "SortOrder", "UploadedAt"]
    images = F.transform(F.coalesce("_images", F.array()), lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    joined = reqs.join(galleries, F.col("ProductID") == F.col("_pid"), "left")
    return joined.select("request_id", "ProductID", images.alias("Images"))


def cover_images(shop: Shop) -> DataFrame:
    """The first image of each product: lowest SortOrder (NULL lowest), then lowest ImageId."""
    first = F.min(F.struct(F.col("SortOrder"), F.col("ImageId"), F.col("Image_url")))
    picked = (
        shop.product_image.filter(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(first.alias("_f"))
    )
    return picked.select(
        "ProductID",
        F.col("_f.ImageId").alias("ImageId"),
        F.col("_f.Image_url").alias("ImageUrl"),
        F.col("_f.SortOrder").alias("SortOrder"),
    )


def gallery_audit(shop: Shop) -> DataFrame:
    """Check every gallery: one cover, at most five images, an existing product, usable URLs."""
    stats = (
        shop.product_image.filter(F.col("ProductID").isNotNull())
        .groupBy(F.col("ProductID").alias("_pid"))
        .agg(
            F.count(F.lit(1)).alias("image_count"),
            F.count(F.when(F.col("SortOrder") == 0, 1)).alias("cover_count"),
            F.count(F.when(F.col("Image_url").isNull() | (F.col("Image_url") == ""), 1)).alias("null_url_count"),
            F.max("SortOrder").alias("max_sort"),
        )
    )
    catalog = shop.product.select(F.col("ProductId").alias("_cid"))
    joined = catalog.join(stats, F.col("_cid") == F.col("_pid"), "full_outer")
    image_count = F.coalesce(F.col("image_count"), F.lit(0)).cast("bigint")
    cover_count = F.coalesce(F.col("cover_count"), F.lit(0)).cast("bigint")
    in_catalog = F.col("_cid").isNotNull()
    return joined.select(
        F.coalesce(F.col("_cid"), F.col("_pid")).alias("ProductId"),
        in_catalog.alias("in_catalog"),
        image_count.alias("image_count"),
        cover_count.alias("cover_count"),
        F.coalesce(F.col("null_url_count"), F.lit(0)).cast("bigint").alias("null_url_count"),
        F.col("max_sort").cast("bigint").alias("max_sort"),
        ((image_count > 0) & (cover_count == 0)).alias("no_cover"),
        (cover_count > 1).alias("multiple_covers"),
        (image_count > 5).alias("over_quota"),
        (~in_catalog).alias("orphan"),
    )


def image_asset_ids(shop: Shop) -> DataFrame:
    """The hosting service's asset id of every stored image with a URL."""
    images = shop.product_image.filter(F.col("Image_url").isNotNull() & (F.col("Image_url") != ""))
    return images.select("ImageId", "ProductID", asset_public_id("Image_url").alias("asset_id"))


# Columns left out of plain table listings: credentials, and the address
# listing's suburb, which the shop never returned.
LISTING_EXCLUDES = {"user_tb": {"Password"}, "admin_tb": {"AdminPassword"}, "address": {"CityOrSuburb"}}


def scan_table(shop: Shop, name: str) -> DataFrame:
    """A table listing as the shop serves it, unordered, without credential columns."""
    return shop.table(name).select(*[c for c in columns(name) if c not in LISTING_EXCLUDES.get(name, set())])


LISTINGS = (
    "shop_order", "order_items", "address", "category", "product_type", "product_brand", "product", "user_tb", "admin_tb",
)


def export_listings(shop: Shop) -> DataFrame:
    """The shop's plain table listings, one JSON document per row: (listing, key, document).

    NULL fields are members with JSON null; timestamps keep their microseconds.
    """
    parts = []
    for name in LISTINGS:
        rows = scan_table(shop, name)
        document = F.to_json(F.struct("*"), JSON_OPTIONS)
        parts.append(rows.select(F.lit(name).alias("listing"), F.col(rows.columns[0]).alias("key"), document.alias("document")))
    return reduce(DataFrame.unionByName, parts)
