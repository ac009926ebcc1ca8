"""Personal data by generated candidates and boosted trees.

Strict rules name the spans that are certain: addresses, card numbers that pass
their check digit, and so on.  Loose rules propose many more, which may overlap.
Boosted trees judge those by their format and the words before them.

What the trees are to add are numbers and addresses without the mark that a strict
rule needs.  So they learn from the rules' finds with that mark taken away: phone
numbers without + or country code, addresses with (at) or [at] for @.  Counterexamples
are digit runs and address-like text that no rule accepts, but for those written just
like one of the finds so changed, which may well be personal data.  All candidates teach
the trees.  All calibrate the threshold too, each judged by trees that learned from the
other half only, so that PRECISION of what is added would be confirmed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.batches import bound_batches
from shoplane.session import work_dir

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
#: Parts of the candidates; each is judged by trees learned from the rest.
PARTS = 2
#: Distinct candidates that one task learns from.
TASK_ROWS = 20_000
#: Steps in which the threshold is set.
LEVELS = 10_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive digits and the look-behind only spare retries inside one run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_NUMBER = re.compile(r"[(+]?[0-9](?:[\x20().\-/]{0,2}[0-9])+")
_LOOSE_ADDRESS = re.compile(r"(?<!\S)[^\s@]{1,64}(?:@|\(at\)|\[at\])[^\s@]{1,255}")
_AT = re.compile(r"@|\(at\)|\[at\]")
_COUNTRY = re.compile(r"\+[0-9]{1,3}[\x20.-]+(?=[(0-9])")
_CUES = re.compile(
    r"(mail|contact)|(\bip\b|host|server|address)|(card|visa|pay|account)|(phone|tel|call|mobile|fax)", re.IGNORECASE
)

#: What a loose candidate is: open, accepted by a strict rule, or made from such a find.
OPEN, SURE, MADE = range(3)

_SPAN = "struct<kind: int, start: long, end: long>"
_SCANNED = f"doc_id long, base array<{_SPAN}>, loose array<struct<kind: int, start: long, end: long, sort: int, shape: string, features: array<double>>>"


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses are found from their @ outwards, so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        local = _LOCAL.match(text[free:at][::-1]) if domain else None
        if local:
            yield at - local.end(), domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data that the strict rules accept."""
    found = [(0, start, end) for start, end in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Whatever might be personal data, with the kind it would be."""
    if "@" in text or "at)" in text or "at]" in text:
        yield from ((0, *m.span()) for m in _LOOSE_ADDRESS.finditer(text))
    for m in _LOOSE_NUMBER.finditer(text):
        if 7 <= m.end() - m.start() <= 40 and (count := len(_digits(m[0]))) >= 7:
            yield (1 if m[0].count(".") == 3 and count <= 12 else 2 if count >= 13 else 3, *m.span())


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format of a candidate and what stands around it."""
    body, before = text[start:end], text[max(start - 30, 0) : start]
    # Digits in an address mean nothing.
    digits = _digits(body) if kind else ""
    groups = re.findall("[0-9]+", body) if kind else []
    cue = max((m.lastindex for m in _CUES.finditer(before)), default=0)
    return [
        float(x)
        for x in (
            kind, len(body), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            body.count("."), body.count("-"), body.count(" "), "(" in body, body[0] == "+", bool(_AT.search(body)),
            _AT.split(body)[-1].count("."), len(digits) > 1 and _luhn(digits), cue == kind + 1, cue,
            text[end : end + 1].isalnum(), before[-1:].isalnum(),
        )
    ]


def _shape(kind: int, body: str) -> str:
    """How a candidate is written: a number's grouping, or whether an address is complete.

    Digits without any grouping and incomplete addresses have no shape, as they may be anything.
    """
    if kind == 0:
        local, _, domain = _AT.sub("@", body, count=1).rstrip(".,;:!?)>").partition("@")
        return "address" if _LOCAL.fullmatch(local) and _DOMAIN.fullmatch("@" + domain) else ""
    return re.sub("[0-9]", "0", body) if kind == 3 and not body.isdigit() else ""


def _unmarked(text: str, kind: int, start: int, end: int) -> Iterator[tuple[int, int, int, str]]:
    """A certain find as it would be without the mark its rule needs: its span in a text of its surroundings."""
    body, before, after = text[start:end], text[max(start - 30, 0) : start], text[end : end + 1]
    if kind == 0:
        bodies = [body.replace("@", at) for at in ("(at)", "[at]")]
    elif kind == 3:
        bodies = {body[1:], _COUNTRY.sub("", body)} - {body}
    else:
        return
    for changed in sorted(bodies):
        yield kind, len(before), len(before) + len(changed), before + changed + after


def _candidates(text: str, sure: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Loose candidates that are certain or touch nothing certain, and those made from certain finds."""

    def described(text: str, kind: int, start: int, end: int, sort: int) -> dict:
        shape, features = _shape(kind, text[start:end]), _features(text, kind, start, end)
        return {"kind": kind, "start": start, "end": end, "sort": sort, "shape": shape, "features": features}

    known, spans = set(sure), sorted((start, end) for _, start, end in sure)
    starts, reach = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))
    for span in _loose_spans(text):
        before = bisect_left(starts, span[2])
        if span in known:
            yield described(text, *span, SURE)
        elif not before or reach[before - 1] <= span[1]:
            yield described(text, *span, OPEN)
    for span in sure:
        for kind, start, end, changed in _unmarked(text, *span):
            yield described(changed, kind, start, end, MADE)


def _scan(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
        loose_type = pa.struct([*span, ("sort", pa.int32()), ("shape", pa.string()), ("features", pa.list_(pa.float64()))])
        for batch in batches:
            base, loose = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                sure = certain_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in sure])
                loose.append(list(_candidates(text, sure)))
            columns = [batch.column(0).cast(pa.int64()), pa.array(base, pa.list_(pa.struct(span))), pa.array(loose, pa.list_(loose_type))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "loose"])

    return docs.mapInArrow(run, _SCANNED)


def _learned(scanned: DataFrame) -> DataFrame | None:
    """Loose candidates that the trees accept and that touch no certain span, as (row, kind, start, end)."""
    loose = scanned.select("row", F.explode("loose").alias("c")).select("row", "c.*")
    # Candidates alike in everything learned are one row, which weighs as much as all of them.
    alike = ["part", "kind", "shape", "sort", "features"]
    counted = loose.withColumn("part", F.pmod(F.xxhash64("features", "start"), F.lit(PARTS))).groupBy(alike).agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    made = counted.where((F.col("sort") == MADE) & (F.col("shape") != "")).select("kind", "shape").distinct()
    others = counted.where(F.col("sort") == OPEN).join(made, ["kind", "shape"], "left_anti")
    known = counted.where(F.col("sort") != OPEN).unionByName(others.select(counted.columns))
    known = known.withColumn("label", (F.col("sort") != OPEN).cast("double")).groupBy("part", "sort", "label", "features")
    known = known.agg(F.sum("weight").alias("weight")).checkpoint()
    # Training reads these rows many times, so tasks of a few rows would cost more than the trees.
    # Sorted, so that every run adds up the same numbers in the same order.
    known = known.coalesce(known.count() // TASK_ROWS + 1).sortWithinPartitions("part", "sort", "features")
    known = known.withColumn("vector", array_to_vector("features")).checkpoint()
    seen = known.select("part", "label").distinct().collect()
    if any(len({r["label"] for r in seen if r["part"] != part}) < 2 for part in range(PARTS)):
        return None

    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxDepth=4, maxIter=10, maxBins=32, seed=1)
    level = F.floor(vector_to_array("probability")[1] * LEVELS)
    # Certain finds are never added, so they say nothing about the precision of what is.
    judged = [
        trees.fit(known.where(F.col("part") != part)).transform(known.where((F.col("part") == part) & (F.col("sort") != SURE)))
        for part in range(PARTS)
    ]
    scores = reduce(DataFrame.unionByName, [j.select(level.alias("level"), "label", "weight") for j in judged])
    scores = scores.groupBy("level").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    scores = scores.toPandas().sort_values("level", ascending=False)
    precision = scores["right"].cumsum() / scores["n"].cumsum()
    enough = scores["level"][(precision >= PRECISION) & (scores["level"] >= LEVELS // 2)]
    lowest = int(enough.min()) if len(enough) else LEVELS + 1
    found = loose.where(F.col("sort") == OPEN).withColumn("vector", array_to_vector("features"))
    return trees.fit(known).transform(found).where(level >= lowest).select("row", "kind", "start", "end")


def _named(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every text.

    Returns for each row doc_id, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    (certain finds), ``base_sha256`` (the digest of their spans), and ``spans``, which
    also has what the trees add.  Spans are kind:start:end in code points, the end
    exclusive, by kind and start.  The trees learn from all
    candidates; where those are all of one sort, nothing is added.  A null text is empty.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    bound_batches(spark)
    scanned = _scan(docs.select(F.col(id_col), F.col(text_col))).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    added = _learned(scanned)
    if added is None:
        scanned = scanned.withColumn("added", F.array().cast(f"array<{_SPAN}>"))
    else:
        spans = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
        scanned = scanned.join(spans, "row", "left")
    every = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)
    ]
    return scanned.select("doc_id", *counts, F.sha2(_named(F.array_sort("base")), 256).alias("base_sha256"), _named(every).alias("spans"))
