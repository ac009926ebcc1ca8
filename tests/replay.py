"""Plain-Python replays of logged requests, one by one in request_id order.

They state the sequential meaning of the batch jobs directly and serve as the
brute-force side of the tests.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def requests(root: str, *routes: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(table(root, "api_request"), key=lambda r: r["request_id"]):
        if r["route"] in routes and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


def body_object(body):
    if body is None or not re.fullmatch(r"\s*\{[\s\S]*\}\s*", body):
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def path_key(path_id, positive=True):
    if path_id is None:
        return None
    t = path_id.strip(" ")
    if not re.fullmatch(r"[0-9]+", t):
        return None
    k = int(t)
    if k >= 2**63 or (positive and k <= 0):
        return None
    return k


def sort_key(sort, image_id):
    return (sort is not None, sort if sort is not None else 0, image_id)


def replay_set_cover(images: list[dict], reqs: list[dict]) -> dict[int, int]:
    sort = {i["ImageId"]: i["SortOrder"] for i in images}
    product = {i["ImageId"]: i["ProductID"] for i in images}
    for r in reqs:
        chosen = path_key(r["path_id"])
        if chosen not in sort:
            continue
        p = product[chosen]
        if p is not None:
            for iid in sort:
                if product[iid] == p and iid != chosen and sort[iid] == 0:
                    sort[iid] = iid
        sort[chosen] = 0
    return sort


def replay_delete_images(images: list[dict], reqs: list[dict]) -> dict[int, int]:
    sort = {i["ImageId"]: i["SortOrder"] for i in images}
    product = {i["ImageId"]: i["ProductID"] for i in images}
    for r in reqs:
        gone = path_key(r["path_id"])
        if gone not in sort:
            continue
        was_cover = sort.pop(gone) == 0
        p = product[gone]
        left = [i for i in sort if p is not None and product[i] == p]
        if was_cover and left:
            first = min(left, key=lambda i: sort_key(sort[i], i))
            sort[first] = 0
    return sort


IMAGE_FILE = re.compile(r"\.(jpg|jpeg|png)$", re.IGNORECASE)


def replay_add_images(images: list[dict], products: set, reqs: list[dict], quota: int = 5) -> dict[int, tuple]:
    count, top = {}, {}
    for i in images:
        if i["ProductID"] is None:
            continue
        count[i["ProductID"]] = count.get(i["ProductID"], 0) + 1
        if i["SortOrder"] is not None:
            top[i["ProductID"]] = max(top.get(i["ProductID"], -1), i["SortOrder"])
    out = {}
    for r in reqs:
        body, key = body_object(r["body"]), path_key(r["path_id"], positive=False)
        files = body.get("files") if body is not None else None
        if body is None or key is None:
            reason = "malformed"
        elif not isinstance(files, list) or len(files) == 0:
            reason = "no_files"
        elif len(files) > quota:
            reason = "too_many_files"
        elif not all(isinstance(f, str) and IMAGE_FILE.search(f) for f in files):
            reason = "bad_file_type"
        elif key not in products:
            reason = "unknown_product"
        elif count.get(key, 0) + len(files) > quota:
            reason = "quota_exceeded"
        else:
            reason = None
        if reason is None:
            first = top.get(key, -1) + 1
            top[key] = first + len(files) - 1
            count[key] = count.get(key, 0) + len(files)
            out[r["request_id"]] = (key, "ok", None, len(files), first)
        else:
            out[r["request_id"]] = (key, "invalid", reason, None, None)
    return out


def _text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def replay_register(users: list[dict], reqs: list[dict]) -> dict[int, tuple]:
    emails = {u["Email"].lower() for u in users if u["Email"] is not None}
    ids = {u["IdNumber"] for u in users if u["IdNumber"] is not None}
    out = {}
    for r in reqs:
        body = replay_body = body_object(r["body"])
        filled = lambda f: replay_body is not None and f in replay_body and _text(replay_body[f]) not in (None, "")
        if body is None or not (filled("Name") and filled("Email") and filled("PasswordHash")):
            out[r["request_id"]] = ("invalid", "missing_field")
            continue
        email, id_number = _text(body["Email"]).lower(), _text(body.get("IdNumber"))
        if email in emails:
            out[r["request_id"]] = ("conflict", "email_taken")
        elif id_number is not None and id_number in ids:
            out[r["request_id"]] = ("conflict", "id_number_taken")
        else:
            out[r["request_id"]] = ("ok", None)
            emails.add(email)
            if id_number is not None:
                ids.add(id_number)
    return out


def replay_gallery_log(images: list[dict], products: set, reqs: list[dict], quota: int = 5) -> dict[int, tuple]:
    """Uploads, cover changes and deletes in request order, with ids given out at insert time."""
    rows = {i["ImageId"]: [i["ProductID"], i["SortOrder"]] for i in images}
    next_id = max(rows, default=0) + 1
    for r in reqs:
        key = path_key(r["path_id"], positive=r["route"] != "POST /api/products/:productId/images")
        if r["route"] == "POST /api/products/:productId/images":
            body = body_object(r["body"])
            files = body.get("files") if body is not None else None
            if body is None or key is None or not isinstance(files, list) or not 0 < len(files) <= quota:
                continue
            if not all(isinstance(f, str) and IMAGE_FILE.search(f) for f in files) or key not in products:
                continue
            mine = [s for p, s in rows.values() if p == key]
            if len(mine) + len(files) > quota:
                continue
            top = max((s for s in mine if s is not None), default=-1)
            for pos in range(len(files)):
                rows[next_id] = [key, top + 1 + pos]
                next_id += 1
        elif r["route"] == "PUT /api/images/:imageId/set-cover":
            if key not in rows:
                continue
            p = rows[key][0]
            if p is not None:
                for iid, (q, s) in rows.items():
                    if q == p and iid != key and s == 0:
                        rows[iid][1] = iid
            rows[key][1] = 0
        elif r["route"] == "DELETE /api/images/:imageId":
            if key not in rows:
                continue
            p, s = rows.pop(key)
            left = [i for i, (q, _) in rows.items() if p is not None and q == p]
            if s == 0 and left:
                first = min(left, key=lambda i: sort_key(rows[i][1], i))
                rows[first][1] = 0
    return {i: tuple(v) for i, v in rows.items()}
