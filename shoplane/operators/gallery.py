"""Product gallery changes: uploads under a quota, cover changes and deletes.

All three are applied as if the logged requests ran one by one in request_id
order, but none of them loops over requests:

* Uploads: a product holds at most ``QUOTA`` images, so at most ``QUOTA``
  uploads per product can ever be accepted.  Round k accepts, per product,
  the first upload after the previous accepted one that still fits; each
  round is one grouped ``min`` with map-side combining, and there are at most
  ``QUOTA`` rounds whatever the data size.
* Cover changes have a closed form: the product's last chosen image becomes
  the cover, and every other image that was a cover at some point (the
  covers before the first request and every earlier chosen image) is demoted to its ImageId.
* Deletes replay per product in a grouped Arrow function, because a removed
  cover promotes the then-first remaining image.  A group holds one gallery
  plus the deletes of its existing images (repeats are dropped first), so its
  size is bounded by the gallery, not by the number of requests.
* All three together are replayed per product as a sorted stream of requests, of
  which a task holds only the gallery.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ranking import max_key, rank_within
from shoplane.functions.scalars import asset_public_id, path_key
from shoplane.operators.changes import INVALID, NOT_FOUND, OK, Change
from shoplane.session import work_dir
from shoplane.sources import requests as R
from shoplane.sources.tables import Shop, columns

# The replays run in Python workers; ship this module's functions with
# the task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTA = 5
IMAGE_TYPES = r"(?i)\.(jpg|jpeg|png)\z"


# --------------------------------------------------------------------------- uploads


def _upload_requests(shop: Shop, known: DataFrame | None = None) -> DataFrame:
    """Uploads with their first failing reason.

    ``known`` holds the request_id of each upload whose product existed when it was sent;
    without it, the product table decides.
    """
    reqs = R.with_body(R.requests_of(shop.api_request, R.IMAGE_UPLOAD)).withColumn(
        "key", path_key("path_id", positive=False)
    )
    files = F.try_variant_get(F.col("v"), "$.files", "array<variant>")
    reqs = reqs.select("request_id", "request_ts", "key", "v", files.alias("_files"))
    n = F.size("_files")
    bad_type = F.exists(
        "_files",
        lambda f: ~F.coalesce(
            (F.schema_of_variant(f) == "STRING") & F.try_variant_get(f, "$", "string").rlike(IMAGE_TYPES),
            F.lit(False),
        ),
    )
    if known is None:
        joined = reqs.join(shop.product.select(F.col("ProductId").alias("_known")), F.col("key") == F.col("_known"), "left")
    else:
        joined = reqs.join(known.select(F.col("request_id").alias("_known")), F.col("request_id") == F.col("_known"), "left")
    reason = (
        F.when(F.col("v").isNull() | F.col("key").isNull(), F.lit("malformed"))
        .when(F.col("_files").isNull() | (n <= 0), F.lit("no_files"))
        .when(n > QUOTA, F.lit("too_many_files"))
        .when(bad_type, F.lit("bad_file_type"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
    )
    urls = F.transform("_files", lambda f: F.try_variant_get(f, "$", "string"))
    return joined.select(
        "request_id",
        "request_ts",
        F.col("key").alias("ProductID"),
        reason.alias("reason"),
        F.when(F.col("_files").isNotNull(), n).cast("int").alias("n"),
        urls.alias("urls"),
    )


def _accept_uploads(cand: DataFrame, images: DataFrame) -> DataFrame:
    """The uploads accepted under the quota, by rounds (at most QUOTA of them)."""
    spark = cand.sparkSession
    work_dir(spark)
    stored = images.filter(F.col("ProductID").isNotNull()).groupBy(F.col("ProductID").alias("_sp")).agg(
        F.count(F.lit(1)).alias("_stored")
    )
    products = cand.select(F.col("ProductID").alias("_p")).distinct()
    state = (
        products.join(stored, F.col("_p") == F.col("_sp"), "left")
        .select(F.col("_p").alias("sp"), F.coalesce(F.col("_stored"), F.lit(0)).alias("used"), F.lit(-1).cast("bigint").alias("last"))
        .checkpoint(eager=True)
    )
    accepted = None
    for _ in range(QUOTA):
        fits = cand.join(state, F.col("ProductID") == F.col("sp")).filter(
            (F.col("request_id") > F.col("last")) & (F.col("n") <= F.lit(QUOTA) - F.col("used"))
        )
        nxt = fits.groupBy("sp").agg(F.min(F.struct("request_id", "n")).alias("_a")).select(
            F.col("sp").alias("ap"), F.col("_a.request_id").alias("arid"), F.col("_a.n").alias("an")
        ).checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            break
        round_ids = nxt.select(F.col("arid").alias("request_id"))
        accepted = round_ids if accepted is None else accepted.unionByName(round_ids)
        state = (
            state.join(nxt, F.col("sp") == F.col("ap"), "left")
            .select(
                "sp",
                (F.col("used") + F.coalesce(F.col("an"), F.lit(0))).alias("used"),
                F.coalesce(F.col("arid"), F.col("last")).alias("last"),
            )
            .checkpoint(eager=True)
        )
    if accepted is None:
        return spark.createDataFrame([], "request_id bigint")
    return accepted


def _number_accepted(acc: DataFrame, images: DataFrame, legacy: bool) -> DataFrame:
    """SortOrders of every accepted upload's files, folding each product's accepted uploads in order.

    A product has at most ``QUOTA`` accepted uploads, so the folded array is
    bounded by the quota.  The default numbers files after the gallery's highest
    SortOrder (-1 when there is none).  ``legacy`` keeps the older numbering rule:
    a highest SortOrder of 0 counts as none, and when the gallery is empty the
    first file gets 0 without advancing the counter (0, 0, 1, ...).
    """
    stored = images.filter(F.col("ProductID").isNotNull()).groupBy(F.col("ProductID").alias("_sp")).agg(
        F.count(F.lit(1)).alias("_count0"), F.max("SortOrder").alias("_m0")
    )
    per_product = acc.groupBy(F.col("ProductID").alias("_pp")).agg(
        F.sort_array(F.collect_list(F.struct("request_id", "n"))).alias("_ups")
    )
    joined = per_product.join(stored, F.col("_pp") == F.col("_sp"), "left")
    out_type = "array<struct<request_id:bigint,sorts:array<bigint>>>"
    init = F.struct(
        F.coalesce(F.col("_count0"), F.lit(0)).cast("bigint").alias("count"),
        F.col("_m0").cast("bigint").alias("m"),
        F.array().cast(out_type).alias("out"),
    )

    def step(st, up):
        idx = F.sequence(F.lit(0), up["n"] - 1)
        if legacy:
            base = F.when(st["m"].isNull() | (st["m"] == 0), F.lit(0)).otherwise(st["m"] + 1)
            sorts = F.when(
                st["count"] == 0, F.transform(idx, lambda i: F.when(i == 0, F.lit(0)).otherwise(i - 1))
            ).otherwise(F.transform(idx, lambda i: base + i))
        else:
            base = F.coalesce(st["m"], F.lit(-1)) + 1
            sorts = F.transform(idx, lambda i: base + i)
        sorts = sorts.cast("array<bigint>")
        return F.struct(
            (st["count"] + up["n"]).cast("bigint").alias("count"),
            F.greatest(st["m"], F.array_max(sorts)).cast("bigint").alias("m"),
            F.concat(st["out"], F.array(F.struct(up["request_id"].alias("request_id"), sorts.alias("sorts")))).cast(out_type).alias("out"),
        )

    folded = joined.select(F.explode(F.aggregate("_ups", init, step)["out"]).alias("_u"))
    return folded.select(F.col("_u.request_id").alias("_nrid"), F.col("_u.sorts").alias("sorts"))


def add_images(shop: Shop, legacy: bool = False) -> Change:
    """Apply every logged upload: checks, the quota, and numbering after the gallery's maximum."""
    work_dir(shop.spark)
    uploads = _upload_requests(shop).checkpoint(eager=True)
    cand = uploads.filter(F.col("reason").isNull()).select("request_id", "ProductID", "n")
    accepted = _accept_uploads(cand, shop.product_image).withColumn("_accepted", F.lit(True))
    flagged = uploads.join(accepted, "request_id", "left")
    ok = F.coalesce(F.col("_accepted"), F.lit(False))
    flagged = flagged.withColumn(
        "reason", F.when(ok, F.lit(None)).otherwise(F.coalesce(F.col("reason"), F.lit("quota_exceeded")))
    )
    acc = flagged.filter(F.col("reason").isNull())
    numbered = acc.join(_number_accepted(acc, shop.product_image, legacy), F.col("request_id") == F.col("_nrid"))
    outcomes = flagged.join(
        numbered.select(F.col("request_id").alias("_ar"), F.col("sorts")[0].alias("first_sort_order")),
        F.col("request_id") == F.col("_ar"),
        "left",
    )
    is_ok = F.col("reason").isNull()
    outcomes = outcomes.select(
        "request_id",
        "ProductID",
        F.when(is_ok, F.lit(OK)).otherwise(F.lit(INVALID)).alias("status"),
        "reason",
        F.when(is_ok, F.col("n")).cast("int").alias("added"),
        F.when(is_ok, F.col("first_sort_order")).cast("bigint").alias("first_sort_order"),
    )
    files = numbered.select("request_id", "request_ts", "ProductID", "sorts", F.posexplode("urls").alias("pos", "Image_url"))
    files = rank_within(files, [], [F.col("request_id").asc(), F.col("pos").asc()], "_r")
    new_images = files.select(
        (max_key(shop.product_image, "ImageId") + F.col("_r")).cast("bigint").alias("ImageId"),
        "ProductID",
        "Image_url",
        F.col("sorts")[F.col("pos")].cast("bigint").alias("SortOrder"),
        F.col("request_ts").alias("UploadedAt"),
    )
    return Change({"product_image": shop.product_image.unionByName(new_images)}, outcomes, {"product_image": new_images})


# --------------------------------------------------------------------------- covers


def set_cover(shop: Shop) -> Change:
    """Apply every logged cover change in request order (closed form, see module notes)."""
    images = shop.product_image
    reqs = R.with_key(R.requests_of(shop.api_request, R.IMAGE_SET_COVER)).select("request_id", "key")
    targets = images.select(F.col("ImageId").alias("_cid"), F.col("ProductID").alias("_cp"))
    chosen = reqs.join(targets, F.col("key") == F.col("_cid"), "inner")
    per_product = chosen.filter(F.col("_cp").isNotNull()).groupBy(F.col("_cp").alias("_lp")).agg(
        F.max_by("_cid", "request_id").alias("_last")
    )
    ever_chosen = chosen.select(F.col("_cid").alias("_chosen")).distinct()
    j = images.join(per_product, F.col("ProductID") == F.col("_lp"), "left").join(
        ever_chosen, F.col("ImageId") == F.col("_chosen"), "left"
    )
    touched = F.col("_lp").isNotNull()
    was_cover = F.col("SortOrder") == 0
    picked = F.col("_chosen").isNotNull()
    new_sort = (
        F.when(touched & (F.col("ImageId") == F.col("_last")), F.lit(0))
        .when(touched & (F.coalesce(was_cover, F.lit(False)) | picked), F.col("ImageId"))
        .when(F.col("ProductID").isNull() & picked, F.lit(0))
        .otherwise(F.col("SortOrder"))
        .cast("bigint")
    )
    table = j.select(*[new_sort.alias(c) if c == "SortOrder" else F.col(c) for c in columns("product_image")])
    status = F.when(F.col("key").isNull(), F.lit(INVALID)).when(F.col("_cid").isNull(), F.lit(NOT_FOUND)).otherwise(F.lit(OK))
    outcomes = reqs.join(targets, F.col("key") == F.col("_cid"), "left").select("request_id", "key", status.alias("status"))
    return Change({"product_image": table}, outcomes)


# --------------------------------------------------------------------------- deletes

_REPLAY_SCHEMA = "ImageId long, SortOrder long, removed boolean, removed_by long"
_REPLAY_ARROW = pa.schema(
    [("ImageId", pa.int64()), ("SortOrder", pa.int64()), ("removed", pa.bool_()), ("removed_by", pa.int64())]
)


def _replay_deletes(group: pa.Table) -> pa.Table:
    """One product: its images and the deletes of them, replayed in request order."""
    cols = {name: group.column(name).to_pylist() for name in group.column_names}
    sort, deletes = {}, []
    for kind, rid, iid, so in zip(cols["kind"], cols["request_id"], cols["ImageId"], cols["SortOrder"]):
        if kind == "image":
            sort[iid] = so
        else:
            deletes.append((rid, iid))
    alive = set(sort)
    removed_by = {}
    for rid, iid in sorted(deletes):
        if iid not in alive:
            continue
        alive.discard(iid)
        removed_by[iid] = rid
        if sort[iid] == 0 and alive:
            first = min(alive, key=lambda i: (sort[i] is not None, sort[i] if sort[i] is not None else 0, i))
            sort[first] = 0
    ids = list(sort)
    return pa.table(
        [ids, [sort[i] for i in ids], [i not in alive for i in ids], [removed_by.get(i) for i in ids]],
        schema=_REPLAY_ARROW,
    )


def delete_images(shop: Shop) -> Change:
    """Apply every logged image delete, promoting a new cover when a cover goes."""
    images = shop.product_image
    reqs = R.with_key(R.requests_of(shop.api_request, R.IMAGE_DELETE)).select("request_id", "key")
    owners = images.select(F.col("ImageId").alias("_iid"), F.col("ProductID").alias("_ip"), "Image_url")
    asked = reqs.join(owners, F.col("key") == F.col("_iid"), "inner")
    first_delete = asked.groupBy("_iid", "_ip", "Image_url").agg(F.min("request_id").alias("request_id"))
    affected = first_delete.select(F.col("_ip").alias("_ap")).filter(F.col("_ap").isNotNull()).distinct()
    gallery = images.join(affected, F.col("ProductID") == F.col("_ap"), "left_semi").select(
        F.lit("image").alias("kind"), F.lit(None).cast("bigint").alias("request_id"), "ImageId", "SortOrder", F.col("ProductID").alias("g")
    )
    deletes = first_delete.filter(F.col("_ip").isNotNull()).select(
        F.lit("delete").alias("kind"), "request_id", F.col("_iid").alias("ImageId"), F.lit(None).cast("bigint").alias("SortOrder"), F.col("_ip").alias("g")
    )
    replayed = gallery.unionByName(deletes).groupBy("g").applyInArrow(_replay_deletes, _REPLAY_SCHEMA)
    replayed = replayed.select(
        F.col("ImageId").alias("_rid"), F.col("SortOrder").alias("_rsort"), F.col("removed").alias("_removed"), "removed_by"
    )
    orphan_deletes = first_delete.filter(F.col("_ip").isNull()).select(F.col("_iid").alias("_gone"))
    j = images.join(replayed, F.col("ImageId") == F.col("_rid"), "left").join(
        orphan_deletes, F.col("ImageId") == F.col("_gone"), "left_anti"
    )
    kept = j.filter(~F.coalesce(F.col("_removed"), F.lit(False)))
    table = kept.select(
        *[F.coalesce(F.col("_rsort"), F.col("SortOrder")).alias(c) if c == "SortOrder" else F.col(c) for c in columns("product_image")]
    )
    done = first_delete.select(F.col("request_id").alias("_done"), F.col("Image_url").alias("_url"))
    status_rows = reqs.join(done, F.col("request_id") == F.col("_done"), "left")
    status = F.when(F.col("key").isNull(), F.lit(INVALID)).when(F.col("_done").isNull(), F.lit(NOT_FOUND)).otherwise(F.lit(OK))
    outcomes = status_rows.select(
        "request_id", "key", status.alias("status"), F.when(F.col("_done").isNotNull(), asset_public_id("_url")).alias("asset_id")
    )
    return Change({"product_image": table}, outcomes)


# --------------------------------------------------------------------------- all gallery changes together

_GALLERY_OUT = "g long, ImageId long, SortOrder long, accepted_rid long, event_rid long, event_status string"
_GALLERY_ARROW = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _GALLERY_OUT.split(", "))]
)


def _answer(event: dict, sort: dict[int, int | None]) -> str:
    """Apply one request to a gallery, given as the SortOrder of each image."""
    target = event["target"]
    if event["kind"] == "upload":
        if len(sort) + event["n"] > QUOTA:
            return "quota_exceeded"
        top = max((v for v in sort.values() if v is not None), default=-1)
        sort.update({image: top + 1 + pos for pos, image in enumerate(event["ids"])})
    elif target not in sort:
        return NOT_FOUND
    elif event["kind"] == "cover":
        sort.update({image: image for image, v in sort.items() if v == 0})
        sort[target] = 0
    elif sort.pop(target) == 0 and sort:
        sort[min(sort, key=lambda i: (sort[i] is not None, sort[i] or 0, i))] = 0
    return OK


def _replay_galleries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay galleries that come one after another, each as its stored images and then its requests in order.

    Requests stream through, however many name one product; only the gallery itself is held.
    """
    group, sort = None, {}

    def images() -> list[dict]:
        return [{"g": group, "ImageId": image, "SortOrder": v} for image, v in sort.items()]

    for batch in batches:
        out = []
        for event in batch.to_pylist():
            if event["g"] != group:
                out += images()
                group, sort = event["g"], {}
            if event["kind"] == "image":
                sort[event["ImageId"]] = event["SortOrder"]
                continue
            rid, status = event["request_id"], _answer(event, sort)
            accepted = rid if event["kind"] == "upload" and status == OK else None
            out.append({"g": group, "accepted_rid": accepted, "event_rid": rid, "event_status": status})
        yield pa.RecordBatch.from_pylist(out, _GALLERY_ARROW)
    yield pa.RecordBatch.from_pylist(images(), _GALLERY_ARROW)


def apply_gallery_changes(shop: Shop, known: DataFrame | None = None) -> Change:
    """Replay all logged uploads, cover changes and deletes together, per product in request order.

    A cover change or delete may name an image created by an earlier upload in
    the same log, whose id depends on which uploads of every product were
    accepted.  The replay therefore runs in rounds: each round numbers the
    files of the uploads accepted so far first (those numbers are final once
    the accepted set stops changing), routes every cover change and delete to
    the product owning its image, and replays each product.  Rounds repeat
    until the accepted uploads are the same twice in a row.  Requests naming no
    image are no-ops; images of products missing from the catalog are kept.  An image
    without a product is a gallery of its own.
    """
    spark = shop.spark
    work_dir(spark)
    images = shop.product_image
    uploads = _upload_requests(shop, known).filter(F.col("reason").isNull()).checkpoint(eager=True)
    files = uploads.select("request_id", "request_ts", "ProductID", F.posexplode("urls").alias("pos", "Image_url"))
    targets = R.with_key(R.requests_of(shop.api_request, R.IMAGE_SET_COVER, R.IMAGE_DELETE)).select(
        "request_id", F.when(F.col("route") == R.IMAGE_SET_COVER, "cover").otherwise("delete").alias("kind"), "key"
    )
    base = max_key(images, "ImageId")
    # Product ids are not negative, so an image without one can be told by its own id.
    grouped = images.withColumn("g", F.coalesce(F.col("ProductID"), -F.col("ImageId")))
    stored_owner = grouped.select(F.col("ImageId").alias("_oid"), F.col("g").alias("_og"))
    stored_events = grouped.select(
        "g", F.lit("image").alias("kind"), F.lit(None).cast("bigint").alias("request_id"),
        "ImageId", "SortOrder", F.lit(None).cast("int").alias("n"), F.lit(None).cast("array<bigint>").alias("ids"),
        F.lit(None).cast("bigint").alias("target"),
    )
    accepted_prev = uploads.select("request_id")
    while True:
        flagged = files.join(accepted_prev.withColumn("_acc", F.lit(0)), "request_id", "left").withColumn(
            "_acc", F.coalesce(F.col("_acc"), F.lit(1))
        )
        numbered = rank_within(flagged, [], [F.col("_acc").asc(), F.col("request_id").asc(), F.col("pos").asc()], "_r")
        numbered = numbered.withColumn("guess", (base + F.col("_r")).cast("bigint")).checkpoint(eager=True)
        owner = stored_owner.unionByName(numbered.select(F.col("guess").alias("_oid"), F.col("ProductID").alias("_og")))
        routed = targets.join(owner, F.col("key") == F.col("_oid"), "inner").select(
            F.col("_og").alias("g"), "kind", "request_id", F.lit(None).cast("bigint").alias("ImageId"),
            F.lit(None).cast("bigint").alias("SortOrder"), F.lit(None).cast("int").alias("n"),
            F.lit(None).cast("array<bigint>").alias("ids"), F.col("key").alias("target"),
        )
        upload_events = numbered.groupBy("request_id", "ProductID").agg(
            F.sort_array(F.collect_list(F.struct("pos", "guess"))).alias("_f")
        ).select(
            F.col("ProductID").alias("g"), F.lit("upload").alias("kind"), "request_id",
            F.lit(None).cast("bigint").alias("ImageId"), F.lit(None).cast("bigint").alias("SortOrder"),
            F.size("_f").cast("int").alias("n"), F.transform("_f", lambda e: e["guess"]).alias("ids"),
            F.lit(None).cast("bigint").alias("target"),
        )
        changing = upload_events.select("g").unionByName(routed.select("g")).distinct().checkpoint(eager=True)
        touched_images = stored_events.join(changing, "g", "left_semi")
        events = touched_images.unionByName(upload_events).unionByName(routed)
        in_order = events.repartition("g").sortWithinPartitions("g", F.col("request_id").asc_nulls_first())
        replayed = in_order.mapInArrow(_replay_galleries, _GALLERY_OUT).checkpoint(eager=True)
        accepted_now = replayed.filter(F.col("accepted_rid").isNotNull()).select(F.col("accepted_rid").alias("request_id"))
        changed = (
            accepted_now.exceptAll(accepted_prev).limit(1).count() + accepted_prev.exceptAll(accepted_now).limit(1).count()
        )
        if not changed:
            break
        accepted_prev = accepted_now.checkpoint(eager=True)
    kept = grouped.join(changing, "g", "left_anti")
    final = replayed.where("ImageId is not null").select("g", "ImageId", "SortOrder").unionByName(kept.select("g", "ImageId", "SortOrder"))
    new_meta = numbered.filter(F.col("_acc") == 0).select(
        F.col("guess").alias("_nid"), F.col("Image_url").alias("_nurl"), F.col("request_ts").alias("_nts")
    )
    stored = images.select(F.col("ImageId").alias("_sid"), F.col("Image_url").alias("_surl"), F.col("UploadedAt").alias("_sts"))
    table = (
        final.join(stored, F.col("ImageId") == F.col("_sid"), "left")
        .join(new_meta, F.col("ImageId") == F.col("_nid"), "left")
        .select(
            "ImageId",
            F.when(F.col("g") >= 0, F.col("g")).alias("ProductID"),
            F.coalesce(F.col("_surl"), F.col("_nurl")).alias("Image_url"),
            "SortOrder",
            F.coalesce(F.col("_sts"), F.col("_nts")).alias("UploadedAt"),
        )
    )
    upload_answers = _upload_requests(shop, known).select("request_id", "reason")
    answers = replayed.filter(F.col("event_rid").isNotNull()).select(
        F.col("event_rid").alias("_erid"), F.col("event_status").alias("_es")
    )
    status_of = targets.unionByName(upload_answers.select("request_id", F.lit("upload").alias("kind"), F.lit(None).cast("bigint").alias("key")))
    joined = status_of.join(upload_answers.withColumnRenamed("request_id", "_urid"), F.col("request_id") == F.col("_urid"), "left").join(
        answers, F.col("request_id") == F.col("_erid"), "left"
    )
    status = (
        F.when(F.col("_es") == OK, F.lit(OK))
        .when(F.col("kind") == "upload", F.lit(INVALID))
        .when(F.col("key").isNull(), F.lit(INVALID))
        .otherwise(F.lit(NOT_FOUND))
    )
    reason = F.when(F.col("kind") == "upload", F.coalesce(F.col("reason"), F.when(F.col("_es") != OK, F.col("_es"))))
    outcomes = joined.select("request_id", status.alias("status"), reason.alias("reason"))
    return Change({"product_image": table}, outcomes)
