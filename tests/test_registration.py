"""Bulk sign-ups equal registering the requests one by one."""

import datetime as dt

import pytest

from shoplane.operators import registration
from shoplane.operators.registration import register_users
from shoplane.sources import requests as R
from shoplane.sources.tables import SCHEMAS, Shop
from tests import replay
from tests.compare import folder_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_users_equals_replay(spark, data_dir, folder):
    root = folder_root(data_dir, folder)
    change = register_users(Shop(spark, root))
    rows = change.outcomes.collect()
    got = {r.request_id: (r.status, r.reason) for r in rows}
    want = replay.replay_register(replay.table(root, "user_tb"), replay.requests(root, R.USER_REGISTER))
    assert got == want
    top = max(u["UserId"] for u in replay.table(root, "user_tb"))
    new_ids = sorted(r.UserId for r in rows if r.status == "ok")
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    assert "Password" not in change.outcomes.columns and "PasswordHash" not in change.outcomes.columns


def test_conflicts_follow_only_accepted_requests(spark):
    # Made-up sign-ups: A takes id 1, so B (id 1) is rejected, so C may reuse B's email.
    ts = dt.datetime(2024, 1, 1)
    body = '{"Name": "N", "Email": "%s", "PasswordHash": "h", "IdNumber": "%s"}'
    reqs = [
        (1, ts, R.USER_REGISTER, None, body % ("a@x", "1")),
        (2, ts, R.USER_REGISTER, None, body % ("b@x", "1")),
        (3, ts, R.USER_REGISTER, None, body % ("B@x", "3")),
    ]
    users = spark.createDataFrame([], SCHEMAS["user_tb"])
    shop = Shop(spark, None, {"api_request": spark.createDataFrame(reqs, SCHEMAS["api_request"]), "user_tb": users})
    got = sorted((r.request_id, r.status, r.reason) for r in register_users(shop).outcomes.collect())
    assert got == [(1, "ok", None), (2, "conflict", "id_number_taken"), (3, "ok", None)]


def test_long_chains_of_conflicts_take_few_rounds(spark, monkeypatch):
    # Made-up sign-ups: each shares its email with the one before or its number with the one after.
    rounds, step = [], registration._decide_round
    monkeypatch.setattr(registration, "_decide_round", lambda cand: rounds.append(1) or step(cand))
    chain = [(n, f"e{n // 2}", f"i{(n + 1) // 2}", False, n == 3000) for n in range(10_000)]
    others = [(20_000 + n, "hot", f"h{n % 7}" if n % 3 else None, False, False) for n in range(500)]
    made = spark.createDataFrame(chain + others, "request_id long, ek string, ik string, stored_e boolean, stored_i boolean")
    emails, numbers, want = set(), set(), {}
    for n, email, number, _, stored in chain + others:
        want[n] = "email_taken" if email in emails else "id_number_taken" if stored or number in numbers else "ok"
        if want[n] == "ok":
            emails.add(email)
            numbers.update({number} - {None})
    assert {r.request_id: r.state for r in registration.resolve_signups(made).collect()} == want
    assert len(rounds) < 4
