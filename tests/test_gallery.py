"""Gallery changes equal a one-by-one replay of the logged requests."""

import datetime as dt

import pytest

from shoplane.operators import gallery as G
from shoplane.sources import requests as R
from shoplane.sources.tables import SCHEMAS, Shop
from tests import replay
from tests.compare import folder_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_set_cover_equals_replay(spark, data_dir, folder):
    root = folder_root(data_dir, folder)
    got = {r.ImageId: r.SortOrder for r in G.set_cover(Shop(spark, root)).tables["product_image"].collect()}
    want = replay.replay_set_cover(replay.table(root, "product_image"), replay.requests(root, R.IMAGE_SET_COVER))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_images_equals_replay(spark, data_dir, folder):
    root = folder_root(data_dir, folder)
    got = {r.ImageId: r.SortOrder for r in G.delete_images(Shop(spark, root)).tables["product_image"].collect()}
    want = replay.replay_delete_images(replay.table(root, "product_image"), replay.requests(root, R.IMAGE_DELETE))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_add_images_equals_replay(spark, data_dir, folder):
    root = folder_root(data_dir, folder)
    change = G.add_images(Shop(spark, root))
    got = {
        r.request_id: (r.ProductID, r.status, r.reason, r.added, r.first_sort_order) for r in change.outcomes.collect()
    }
    products = {p["ProductId"] for p in replay.table(root, "product")}
    want = replay.replay_add_images(replay.table(root, "product_image"), products, replay.requests(root, R.IMAGE_UPLOAD))
    assert got == want
    stored = change.tables["product_image"]
    assert stored.count() == stored.select("ImageId").distinct().count()


def _shop(spark, images, reqs):
    # Made-up gallery and requests for one product (id 7).
    ts = dt.datetime(2024, 1, 1)
    image_rows = [(i, p, f"https://img.example/image/upload/v1/p/{i}.png", s, ts) for i, p, s in images]
    req_rows = [(n, ts, route, path, body) for n, (route, path, body) in enumerate(reqs, start=1)]
    return Shop(
        spark,
        None,
        {
            "product_image": spark.createDataFrame(image_rows, SCHEMAS["product_image"]),
            "product": spark.createDataFrame([(7, ts)], "ProductId bigint, CreatedAt timestamp_ntz").select(
                "ProductId"
            ),
            "api_request": spark.createDataFrame(req_rows, SCHEMAS["api_request"]),
        },
    )


def test_cover_change_demotes_the_old_cover(spark):
    shop = _shop(spark, [(11, 7, 0), (12, 7, 1)], [(R.IMAGE_SET_COVER, "12", None)])
    got = {r.ImageId: r.SortOrder for r in G.set_cover(shop).tables["product_image"].collect()}
    assert got == {11: 11, 12: 0}


def test_deleting_the_cover_promotes_the_first_remaining_image(spark):
    shop = _shop(spark, [(11, 7, 0), (12, 7, 2), (13, 7, 2)], [(R.IMAGE_DELETE, "11", None)])
    got = {r.ImageId: r.SortOrder for r in G.delete_images(shop).tables["product_image"].collect()}
    assert got == {12: 0, 13: 2}


def test_a_rejected_upload_takes_no_slots(spark):
    files = lambda n: '{"files": [%s]}' % ", ".join(f'"https://x/{i}.jpg"' for i in range(n))
    shop = _shop(
        spark,
        [(1, 7, 0), (2, 7, 1), (3, 7, 2)],
        [(R.IMAGE_UPLOAD, "7", files(3)), (R.IMAGE_UPLOAD, "7", files(2))],
    )
    got = sorted((r.request_id, r.reason, r.first_sort_order) for r in G.add_images(shop).outcomes.collect())
    assert got == [(1, "quota_exceeded", None), (2, None, 3)]


@pytest.mark.parametrize(
    "stored, legacy, want",
    [
        ([], False, [0, 1, 2]),
        ([], True, [0, 0, 1]),
        ([(1, 7, 0)], False, [1, 2, 3]),
        ([(1, 7, 0)], True, [0, 1, 2]),
    ],
)
def test_upload_numbering(spark, stored, legacy, want):
    shop = _shop(spark, stored, [(R.IMAGE_UPLOAD, "7", '{"files": ["a.jpg", "b.png", "c.jpeg"]}')])
    change = G.add_images(shop, legacy=legacy)
    got = sorted(r.SortOrder for r in change.added["product_image"].collect())
    assert got == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gallery_changes_together_equal_one_replay_of_the_log(spark, data_dir, folder):
    root = folder_root(data_dir, folder)
    table = G.apply_gallery_changes(Shop(spark, root)).tables["product_image"]
    got = {r.ImageId: (r.ProductID, r.SortOrder) for r in table.collect()}
    products = {p["ProductId"] for p in replay.table(root, "product")}
    reqs = replay.requests(root, R.IMAGE_UPLOAD, R.IMAGE_SET_COVER, R.IMAGE_DELETE)
    assert got == replay.replay_gallery_log(replay.table(root, "product_image"), products, reqs)


def test_gallery_replay_answers_each_gallery_request_once(spark, data_dir):
    root = folder_root(data_dir, "sf0.01")
    change = G.apply_gallery_changes(Shop(spark, root))
    asked = len(replay.requests(root, R.IMAGE_UPLOAD, R.IMAGE_SET_COVER, R.IMAGE_DELETE))
    out = change.outcomes
    assert out.count() == asked == out.select("request_id").distinct().count()
    alone = G.add_images(Shop(spark, root)).outcomes.select("request_id", "reason").collect()
    mine = {r.request_id: r.reason for r in out.collect()}
    # Uploads rejected before the quota check get the same reason either way.
    for r in alone:
        if r.reason not in (None, "quota_exceeded"):
            assert mine[r.request_id] == r.reason


def test_images_without_a_product_change_alone(spark):
    images = [(1, None, 4), (2, None, 0), (3, 7, 0), (4, None, 0)]
    asked = [(R.IMAGE_SET_COVER, "1", None), (R.IMAGE_DELETE, "2", None), (R.IMAGE_SET_COVER, "2", None), (R.IMAGE_DELETE, "2", None)]
    change = G.apply_gallery_changes(_shop(spark, images, asked))
    got = {r.ImageId: (r.ProductID, r.SortOrder) for r in change.tables["product_image"].collect()}
    assert got == {1: (None, 0), 3: (7, 0), 4: (None, 0)}
    assert sorted((r.request_id, r.status) for r in change.outcomes.collect()) == [(1, "ok"), (2, "ok"), (3, "not_found"), (4, "not_found")]


def test_a_product_with_most_uploads_is_replayed_in_order(spark):
    # Made-up log: many uploads for one product, and deletes of its stored images.
    asked = [(R.IMAGE_UPLOAD, "7", '{"files": [%s]}' % ", ".join(['"a.png"'] * (1 + n % 3))) for n in range(25_000)]
    asked[9_000], asked[20_000] = (R.IMAGE_DELETE, "1", None), (R.IMAGE_DELETE, "2", None)
    shop = _shop(spark, [(1, 7, 0), (2, 7, 1)], asked)
    table = G.apply_gallery_changes(shop).tables["product_image"]
    got = {r.ImageId: (r.ProductID, r.SortOrder) for r in table.collect()}
    stored = [{"ImageId": 1, "ProductID": 7, "SortOrder": 0}, {"ImageId": 2, "ProductID": 7, "SortOrder": 1}]
    log = [{"request_id": n, "route": route, "path_id": path, "body": body} for n, (route, path, body) in enumerate(asked, start=1)]
    assert got == replay.replay_gallery_log(stored, {7}, log)
