"""Bulk sign-ups with exact sequential conflict semantics.

A sign-up conflicts when its lower-cased email or its identity number equals a
stored account's or that of an *earlier accepted* sign-up.  Acceptance of one
request can depend on a chain of earlier ones (A takes an id, so B is rejected,
so C -- sharing only B's email -- is accepted), which is the result of applying
the requests one by one in request_id order.

Most are decided in rounds of plain aggregates: in every round a request is decided
once no earlier undecided request shares a key with it.  Rounds go on while each
halves the undecided requests, which also settles keys that very many requests share.
What is left are long chains.  They are split into groups that share no key, and each
group is settled in request order.
Each round's state is checkpointed so the plan never grows with the rounds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions import jsonbody as J
from shoplane.functions.components import connected_components
from shoplane.functions.ranking import assign_ids, max_key
from shoplane.functions.scalars import face_image_path, normalize_email
from shoplane.operators.changes import CONFLICT, INVALID, OK, Change, append_rows
from shoplane.session import work_dir
from shoplane.sources import requests as R
from shoplane.sources.tables import Shop

# Conflict groups are settled in Python workers; this sends the module's functions along,
# so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDECIDED = "undecided"


def new_account() -> dict[str, Column]:
    """What every new account starts with."""
    return {"Role": F.lit("User"), "ConfirmedUser": F.lit(False)}


def _filled(v, name):
    t = J.jtype(v, name)
    return t.isNotNull() & (t != "VOID") & (J.text(v, name) != "")


def _decide_round(cand: DataFrame) -> DataFrame:
    decided = cand.filter(F.col("state") != UNDECIDED)
    open_ = cand.filter(F.col("state") == UNDECIDED)
    ok = cand.filter(F.col("state") == OK)
    e_ok = ok.groupBy(F.col("ek").alias("_e1")).agg(F.min("request_id").alias("e_ok_min"))
    e_open = open_.groupBy(F.col("ek").alias("_e2")).agg(F.min("request_id").alias("e_open_min"))
    i_ok = ok.filter(F.col("ik").isNotNull()).groupBy(F.col("ik").alias("_i1")).agg(
        F.min("request_id").alias("i_ok_min")
    )
    i_open = open_.filter(F.col("ik").isNotNull()).groupBy(F.col("ik").alias("_i2")).agg(
        F.min("request_id").alias("i_open_min")
    )
    j = (
        open_.join(e_ok, F.col("ek") == F.col("_e1"), "left")
        .join(e_open, F.col("ek") == F.col("_e2"), "left")
        .join(i_ok, F.col("ik") == F.col("_i1"), "left")
        .join(i_open, F.col("ik") == F.col("_i2"), "left")
    )
    rid = F.col("request_id")
    email_taken = F.col("stored_e") | F.coalesce(F.col("e_ok_min") < rid, F.lit(False))
    email_final = email_taken | (F.col("e_open_min") == rid)
    id_taken = F.col("ik").isNotNull() & (F.col("stored_i") | F.coalesce(F.col("i_ok_min") < rid, F.lit(False)))
    id_clear = F.col("ik").isNull() | (F.col("i_open_min") == rid)
    state = (
        F.when(email_taken, F.lit("email_taken"))
        .when(email_final & id_taken, F.lit("id_number_taken"))
        .when(email_final & id_clear, F.lit(OK))
        .otherwise(F.lit(UNDECIDED))
    )
    stepped = j.select(*[F.col(c) for c in cand.columns if c != "state"], state.alias("state"))
    return decided.unionByName(stepped)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide requests that come sorted by group and request id; only the keys taken in one group are held."""
    group, emails, numbers = None, set(), set()
    for batch in batches:
        states = []
        for row in batch.to_pylist():
            if row["component"] != group:
                group, emails, numbers = row["component"], set(), set()
            if row["stored_e"] or row["ek"] in emails:
                states.append("email_taken")
            elif row["stored_i"] or row["ik"] in numbers:
                states.append("id_number_taken")
            else:
                states.append(OK)
                emails.add(row["ek"])
                if row["ik"] is not None:
                    numbers.add(row["ik"])
        yield pa.RecordBatch.from_arrays([batch.column("request_id"), pa.array(states, pa.string())], ["request_id", "state"])


def _settle_groups(state: DataFrame) -> DataFrame:
    """Decide all that is undecided, group by group: (request_id, state) of every candidate."""
    decided, waiting = state.where(F.col("state") != UNDECIDED), state.where(F.col("state") == UNDECIDED)
    accepted = decided.where(F.col("state") == OK)
    # Whoever was accepted came before all who still wait for the same key.
    emails, numbers = accepted.select(F.col("ek").alias("_e")).distinct(), accepted.select(F.col("ik").alias("_i")).distinct()
    waiting = waiting.join(emails, F.col("ek") == F.col("_e"), "left").join(numbers, F.col("ik") == F.col("_i"), "left")
    email = F.xxhash64(F.lit("email"), "ek")
    waiting = waiting.select(
        "request_id", "ek", "ik", (F.col("stored_e") | F.col("_e").isNotNull()).alias("stored_e"),
        (F.col("stored_i") | F.col("_i").isNotNull()).alias("stored_i"), email.alias("id"),
    )
    # Two keys with one hash would only put their groups together.
    number = F.when(F.col("ik").isNotNull(), F.xxhash64(F.lit("number"), "ik")).otherwise(F.col("id"))
    groups = connected_components(waiting.select(F.col("id").alias("a"), number.alias("b")))
    ordered = waiting.join(groups, "id").drop("id").repartition("component").sortWithinPartitions("component", "request_id")
    settled = ordered.mapInArrow(_settle, "request_id long, state string")
    return decided.select("request_id", "state").unionByName(settled).checkpoint()


def resolve_signups(cand: DataFrame) -> DataFrame:
    """Decide every candidate, as (request_id, state): 'ok', 'email_taken' or 'id_number_taken'."""
    work_dir(cand.sparkSession)
    state = cand.withColumn("state", F.lit(UNDECIDED)).checkpoint(eager=True)
    left = state.count()
    while left:
        state = _decide_round(state).checkpoint(eager=True)
        before, left = left, state.filter(F.col("state") == UNDECIDED).count()
        if 2 * left > before:
            return _settle_groups(state)
    return state.select("request_id", "state")


def signup_requests(shop: Shop) -> DataFrame:
    """Every logged sign-up with its typed fields; ``invalid`` ones lack a name, email or password hash."""
    text_fields = ["Name", "Surname", "IdNumber", "Gender", "PhoneNumber"]
    reqs = R.with_body(R.requests_of(shop.api_request, R.USER_REGISTER))
    reqs = J.prepare(reqs, text_fields + ["Email", "PasswordHash", "FaceImageName", "DateOfBirth"])
    v = J.P
    email = normalize_email(J.read_as(v, "Email", "string")[0])
    # An Email that is an object or a list is no address, and could not be compared with others.
    invalid = F.col("v").isNull() | ~_filled(v, "Name") | ~_filled(v, "Email") | email.isNull() | ~_filled(v, "PasswordHash")
    face_name = F.when(J.is_string(v, "FaceImageName"), J.text(v, "FaceImageName"))
    return reqs.select(
        "request_id",
        "request_ts",
        invalid.alias("invalid"),
        email.alias("Email"),
        face_image_path(face_name, F.col("request_ts")).alias("FaceImage"),
        *[J.read_as(v, f, "string")[0].alias(f) for f in text_fields],
        J.read_as(v, "DateOfBirth", "date")[0].alias("DateOfBirth"),
        J.read_as(v, "PasswordHash", "string")[0].alias("Password"),
    )


def register_users(shop: Shop) -> Change:
    """Register every logged sign-up; no password or hash appears in the outcomes."""
    rows = signup_requests(shop)
    stored_emails = shop.user_tb.select(normalize_email("Email").alias("_se")).filter(F.col("_se").isNotNull()).distinct()
    stored_ids = shop.user_tb.select(F.col("IdNumber").alias("_si")).filter(F.col("_si").isNotNull()).distinct()
    cand = (
        rows.filter(~F.col("invalid"))
        .join(stored_emails, F.col("Email") == F.col("_se"), "left")
        .join(stored_ids, F.col("IdNumber") == F.col("_si"), "left")
        .select(
            "request_id",
            F.col("Email").alias("ek"),
            F.col("IdNumber").alias("ik"),
            F.col("_se").isNotNull().alias("stored_e"),
            F.col("_si").isNotNull().alias("stored_i"),
        )
    )
    decided = resolve_signups(cand)
    merged = rows.join(decided, "request_id", "left")
    accepted = merged.filter(F.col("state") == OK)
    numbered = assign_ids(accepted, [F.col("request_id").asc()], max_key(shop.user_tb, "UserId"), "UserId")
    others = merged.filter(F.col("state").isNull() | (F.col("state") != OK)).withColumn(
        "UserId", F.lit(None).cast("bigint")
    )
    all_rows = numbered.unionByName(others)
    status = F.when(F.col("invalid"), F.lit(INVALID)).when(F.col("state") == OK, F.lit(OK)).otherwise(F.lit(CONFLICT))
    reason = F.when(F.col("invalid"), F.lit("missing_field")).when(F.col("state") != OK, F.col("state"))
    outcomes = all_rows.select("request_id", status.alias("status"), reason.alias("reason"), "UserId", "Email", "FaceImage")
    table = append_rows(shop.user_tb, "user_tb", numbered, new_account())
    return Change({"user_tb": table}, outcomes)
