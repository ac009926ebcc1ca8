"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, as on a circle.  From each of POINTS fixed
points a document retains the KEEP values that follow.  Inverted lists over the
values retained at a point bring together documents that agree on all of them,
which documents of similarity s do with probability s**KEEP: at 0.8 one pair in
300,000 shares no list.  Short documents retain everything, and are listed under
every run of values so long that similar documents must have one in common.
Passages that many unlike documents share rarely fill a run, so frequent text
makes no long lists.

Pairs from the lists are estimated on the union of their sketches, and those near
the threshold or above are confirmed on the full shingle sets.

A family of many edited copies has more pairs than can be compared.  Each document
first meets one host, the one of its lists that shares lists with most others.
Two documents that are not both similar to their host can only be similar if they
differ from it in the same shingles, so they are looked up by those differences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoplane.functions.components import connected_components
from shoplane.llm import tokens
from shoplane.llm.batches import bound_batches, broadcast_if_small
from shoplane.session import work_dir

POINTS = 32
KEEP = 5
#: Sets of up to this size are listed under all their runs.
SHORT = 128
#: Estimates of a pair this far below a limit (over four standard deviations) rule it out.
MARGIN = 0.15

#: Guests at least this similar to their host, in percent, are looked up by how they differ from it.
NEAR_HOST = 40

_POINTS = np.arange(POINTS, dtype=np.uint64) << np.uint64(59)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct hashes of all word runs; fewer words than ``length`` are one run."""
    return np.unique(tokens.runs(words, max(1, min(length, len(words)))))


def sketch(values: np.ndarray) -> np.ndarray:
    """The values retained at each point, one row per point, from a sorted set."""
    return values[(np.searchsorted(values, _POINTS)[:, None] + np.arange(KEEP)) % len(values)]


def list_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the inverted lists that a sorted set belongs to.

    In a short set, at most one in ``run`` values differs from those of a similar set, so some
    ``run`` values in a row are common.  Sets near the limit of SHORT are listed in both ways.
    """
    keys = []
    if len(values) <= SHORT:
        run = min(-(-percent // (100 - percent)), len(values)) if percent < 100 else len(values)
        keys.append(tokens.runs(np.concatenate([values, values[: run - 1]]), run))
    if 100 * len(values) >= percent * SHORT:
        kept = sketch(values)
        keys.append(tokens.runs(kept.ravel(), KEEP)[::KEEP])
    return np.unique(np.concatenate(keys))


def estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two documents: the share of their union's bottom values that both retain."""
    union, times = np.unique(np.concatenate([np.unique(a), np.unique(b)]), return_counts=True)
    part = union >> np.uint64(59)
    rank = np.arange(len(union)) - np.searchsorted(part, part)
    return float((times[rank < KEEP] == 2).mean())


def _pack(values: np.ndarray) -> bytes:
    """Six bytes a value, which tell the shingles of any two documents apart."""
    return np.ascontiguousarray((values >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _documents(docs: DataFrame, length: int, describe: Callable[[np.ndarray], tuple], columns: pa.Schema) -> DataFrame:
    """``columns`` of each (id, text) row, which ``describe`` makes of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in tokens.slices(batch.column(1)):
                part = batch.slice(first, last - first)
                data, offsets = tokens.text_buffer(part.column(1))
                starts, ends, at = tokens.SPACED.spans(data, offsets)
                words = tokens.SPACED.hashes(data, starts, ends)
                sets = (shingle_set(words[a:b], length) for a, b in zip(at[:-1], at[1:]))
                made = zip(*map(describe, sets))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), *[pa.array(x, c.type) for x, c in zip(made, columns)]],
                    ["doc_id", *columns.names],
                )

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(run, from_arrow_schema(pa.schema([("doc_id", pa.int64()), *columns])))


def _listed(values: np.ndarray, percent: int) -> tuple:
    if not len(values):
        return 0, None, []
    set_id = int(tokens.mix(values).sum(dtype=np.uint64).view(np.int64))
    return len(values), set_id, list_keys(values, percent).view(np.int64)


def _stored(values: np.ndarray) -> tuple:
    """A long set's sketch, and the set; a short one is no longer than its sketch would be."""
    return sketch(values).tobytes() if len(values) > POINTS * KEEP else b"", _pack(values)


_LISTED = pa.schema([("n_shingles", pa.int64()), ("set_id", pa.int64()), ("lists", pa.list_(pa.int64()))])
_STORED = pa.schema([("sketch", pa.binary()), ("shingles", pa.binary())])


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, floor: int) -> DataFrame:
    """The (a, b) pairs of at least ``floor`` percent similarity.

    ``linked`` tells whether they reach ``percent``.  ``apart`` has the shingles in which
    they differ: first the ``added`` ones of ``a`` alone, which fewer documents have.
    """
    columns = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_shingles", pa.int64()), ("linked", pa.bool_()), ("added", pa.int32()), ("apart", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_a, id_b, sketch_a, sketch_b, all_a, all_b in zip(*(c.to_pylist() for c in batch.columns)):
                if sketch_a and sketch_b:
                    near = estimate(np.frombuffer(sketch_a, np.uint64), np.frombuffer(sketch_b, np.uint64))
                    if near < floor / 100 - MARGIN:
                        continue
                a, b = _unpack(all_a), _unpack(all_b)
                apart = np.setdiff1d(a, b, assume_unique=True), np.setdiff1d(b, a, assume_unique=True)
                both = len(a) - len(apart[0])
                union = len(b) + len(apart[0])
                if 100 * both >= floor * union:
                    rows.append((id_a, id_b, len(a), 100 * both >= percent * union, len(apart[0]), np.concatenate(apart).view(np.int64)))
            made = zip(*rows) if rows else [[]] * len(columns)
            yield pa.RecordBatch.from_arrays([pa.array(x, c.type) for x, c in zip(made, columns)], schema=columns)

    def side(name: str) -> DataFrame:
        return sets.select(
            F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("shingles").alias(f"all_{name}")
        )

    whole = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "sketch_b", "all_a", "all_b")
    return whole.mapInArrow(run, from_arrow_schema(columns))


def _through_hosts(compared: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one host of which at least one is not linked with it.

    If x is not linked with the host but with y, then x and y share more than
    percent / (100 + percent) of the shingles in which y differs from the host.  One of
    the first of those, in any fixed order, is therefore common; y is looked up by them.
    Shingles that y has and the host lacks come first.  A pair that meets in one that both
    lack shares none of those, which bounds how similar it can be; where that is too little,
    it is not made.
    """
    size, lacking = F.size("apart"), F.size("apart") - F.col("added")
    first = F.slice("apart", 1, size - F.floor(size * percent / (100 + percent)).cast("int"))
    held = compared.where(size > 0).select(
        "b", F.posexplode(first).alias("at", "mark"), F.col("a").alias("y"), F.col("linked").alias("linked_y"),
        F.col("added").alias("added_y"), lacking.alias("lacking_y"), F.col("n_shingles").alias("size_y"),
    )
    held = held.withColumn("new", F.col("at") < F.col("added_y")).where("new or lacking_y > added_y")
    asked = compared.where("not linked").select(
        "b", F.explode("apart").alias("mark"), F.col("a").alias("x"),
        F.col("added").alias("added_x"), lacking.alias("lacking_x"), F.col("n_shingles").alias("size_x"),
    )
    common = F.least("lacking_x", "lacking_y") + F.when(F.col("new"), F.least("added_x", "added_y")).otherwise(0)
    least = F.col("added_x") + F.col("lacking_x") + F.col("added_y") + F.col("lacking_y") - 2 * common
    possible = least * (100 + percent) <= (100 - percent) * (F.col("size_x") + F.col("size_y"))
    # Where neither is linked with the host, each would find the other.
    once = (F.col("x") < F.col("y")) | (F.col("linked_y") & (F.col("x") != F.col("y")))
    same = (asked["b"] == held["b"]) & (asked["mark"] == held["mark"])
    pairs = asked.join(held, same & once & possible).select("x", "y").distinct()
    both = pairs.join(compared.select(F.col("a").alias("x"), F.col("apart").alias("apart_x"), F.col("n_shingles").alias("n_x")), "x")
    both = both.join(compared.select(F.col("a").alias("y"), F.col("apart").alias("apart_y"), F.col("n_shingles").alias("n_y")), "y")
    differ = F.size("apart_x") + F.size("apart_y") - 2 * F.size(F.array_intersect("apart_x", "apart_y"))
    linked = differ * (100 + percent) <= (100 - percent) * (F.col("n_x") + F.col("n_y"))
    return both.where(linked).select(F.col("x").alias("a"), F.col("y").alias("b"))


def _links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough confirmed links to connect whatever the lists connect."""
    hosts = entries.groupBy("list").agg(F.max(F.struct("met", "doc_id")).alias("host"))
    guests = entries.join(hosts, "list").groupBy("doc_id").agg(F.max("host").alias("host")).select("doc_id", F.col("host.doc_id").alias("host"))
    guests = guests.checkpoint()
    # Similarity is a metric: what is linked with a linked guest is at least 2 * percent - 100 close to the host.
    floor = max(min(2 * percent - 100, NEAR_HOST), 0)
    pairs = guests.where("doc_id != host").select(F.col("doc_id").alias("a"), F.col("host").alias("b"))
    compared = _compared(pairs, sets, percent, floor).checkpoint()
    links = compared.where("linked").select("a", "b").unionByName(_through_hosts(compared, percent)).checkpoint()

    # What is left: documents of different hosts, or far from their host, that are not connected yet.
    parts = connected_components(links).withColumnRenamed("id", "doc_id")
    known = guests.join(compared.select(F.col("a").alias("doc_id"), "linked"), "doc_id", "left").join(parts, "doc_id", "left")
    known = known.withColumn("component", F.coalesce("component", "doc_id"))
    sizes = sets.select("doc_id", (F.octet_length("shingles") / 6).cast("long").alias("n_shingles"))
    open_entries = entries.drop("met").join(known.join(sizes, "doc_id"), "doc_id").checkpoint()
    other = open_entries.select("list", *[F.col(c).alias(f"{c}_b") for c in open_entries.columns if c != "list"])
    settled = (F.col("host") == F.col("host_b")) & (
        (F.col("linked").isNotNull() & F.col("linked_b").isNotNull()) | F.coalesce("linked", "linked_b", F.lit(False))
    )
    close = F.least("n_shingles", "n_shingles_b") * 100 >= F.greatest("n_shingles", "n_shingles_b") * percent
    left = (F.col("doc_id") < F.col("doc_id_b")) & (F.col("component") != F.col("component_b")) & close & ~settled
    pairs = open_entries.join(other, (open_entries["list"] == other["list"]) & left)
    pairs = pairs.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    return links.unionByName(_compared(pairs, sets, percent, percent).select("a", "b"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by shingle sets of Jaccard similarity ``percent`` / 100 or more.

    Returns (doc_id, n_shingles, component_id, kept) for each row: the size of its
    shingle set, the smallest id it is connected with, and whether that is its own.
    A text without words, or null, has no shingles and is linked with nothing.
    Rows without an id cannot be named; they are linked with nothing and stay.
    Rows that repeat an id share its group.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = _documents(docs, shingle_words, partial(_listed, percent=percent), _LISTED).checkpoint()

    # Equal sets are one class; only its smallest id is compared with others.
    named = sketches.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("first_id")).checkpoint()
    firsts = named.join(classes.select(F.col("first_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"])
    entries = firsts.select("doc_id", F.explode("lists").alias("list")).repartition("list")
    shared = entries.groupBy("list").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared = shared.where("first < last").select("list", "n")
    met = F.sum("n").over(Window.partitionBy("doc_id")).cast("double")
    entries = entries.join(shared, "list").distinct().withColumn("met", met).drop("n").checkpoint()

    # Only documents that share a list are needed again, with their whole sets.
    asked = docs.join(broadcast_if_small(entries.select("doc_id").distinct()), "doc_id", "left_semi")
    links = _links(entries, _documents(asked, shingle_words, _stored, _STORED).checkpoint(), percent)
    parts = connected_components(links).withColumnRenamed("id", "first_id")
    classes = classes.join(parts, "first_id", "left")
    groups = classes.select("set_id", F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(groups, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
