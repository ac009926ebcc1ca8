"""Benchmark decontamination by word windows.

The windows of a benchmark are hashed into a sorted table that every task gets.
Each document's own windows are looked up in it as numpy arrays, and every hit is
verified word by word.  The table holds WINDOWS_PER_BLOCK windows at most; a
larger benchmark is handled in several blocks, whose findings are merged by row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm import tokens
from shoplane.llm.batches import bound_batches
from shoplane.session import work_dir

WINDOW = 13
WINDOWS_PER_BLOCK = 1_000_000
_HITS = "row long, doc_id long, n_words long, hits array<struct<first: long, last: long>>, items array<string>"
_WINDOWS = "size long, mark long, words binary, item_id string"


def _words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = tokens.text_buffer(text)
    starts, ends, at = tokens.ALPHANUMERIC.spans(data, offsets)
    return tokens.ALPHANUMERIC.lower[data], starts, ends, at, tokens.ALPHANUMERIC.hashes(data, starts, ends)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts, ends))


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each item's word windows: their size, hash, words and item; a short item is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, starts, ends, _, hashes = _words(pa.array([text.as_py()], pa.string()))
                size = min(window, len(starts))
                for i, mark in enumerate(tokens.runs(hashes, size).view(np.int64).tolist() if size else []):
                    rows.append((size, mark, _joined(data, starts[i : i + size], ends[i : i + size]), item))
            if rows:
                types = [pa.int64(), pa.int64(), pa.binary(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["size", "mark", "words", "item_id"])

    return items.select(F.col(id_col).cast("string"), text_col).mapInArrow(run, _WINDOWS)


def _blocks(windows: DataFrame, count: int) -> Iterator[list]:
    """The windows as ``count`` lists of about equal length, cut by hash."""
    for k in range(count):
        yield windows.where(F.pmod(F.xxhash64("mark"), F.lit(count)) == k).collect()


def _hits(docs: DataFrame, block: list) -> DataFrame:
    """For each document its words, the word ranges that occur in the block, and their items."""
    known: dict[int, dict[int, dict[bytes, list[str]]]] = defaultdict(dict)
    for row in block:
        known[row["size"]].setdefault(row["mark"], {}).setdefault(bytes(row["words"]), []).append(row["item_id"])
    tables = {size: np.sort(np.fromiter(marks, np.int64, len(marks))) for size, marks in known.items()}
    shared = docs.sparkSession.sparkContext.broadcast((dict(known), tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tables = shared.value
        for batch in batches:
            for first, last in tokens.slices(batch.column(2)):
                part = batch.slice(first, last - first)
                data, starts, ends, at, hashes = _words(part.column(2))
                ranges, items = [[] for _ in range(part.num_rows)], [set() for _ in range(part.num_rows)]
                for size, table in tables.items():
                    marks = tokens.runs(hashes, size).view(np.int64)
                    near = np.minimum(np.searchsorted(table, marks), len(table) - 1)
                    found = np.flatnonzero(table[near] == marks)
                    owner = np.searchsorted(at, found, "right") - 1
                    inside = found + size <= at[owner + 1]
                    for i, doc in zip(found[inside].tolist(), owner[inside].tolist()):
                        named = known[size][int(marks[i])].get(_joined(data, starts[i : i + size], ends[i : i + size]))
                        if named:
                            items[doc].update(item for item in named if item is not None)
                            a = i - int(at[doc])
                            if ranges[doc] and ranges[doc][-1]["first"] <= a <= ranges[doc][-1]["last"]:
                                ranges[doc][-1]["last"] = max(ranges[doc][-1]["last"], a + size)
                            else:
                                ranges[doc].append({"first": a, "last": a + size})
                kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(np.diff(at), pa.int64()),
                        pa.array(ranges, kind),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    ["row", "doc_id", "n_words", "hits", "items"],
                )

    return docs.mapInArrow(run, _HITS)


def _covered(hits: Column) -> Column:
    """How many words lie in at least one of the ranges."""
    step = F.aggregate(
        F.array_sort(hits),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, r: F.struct(
            (s["n"] + F.greatest(r["last"] - F.greatest(r["first"], s["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], r["last"]).alias("end"),
        ),
    )
    return step["n"]


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Find which words of each document belong to windows of benchmark items.

    Returns (doc_id, n_words, n_hit, hits, items) for each row: its words, how
    many lie in an occurring window, their ranges, and the sorted ids of the
    items.  A null text has no words.  Items without words are ignored; those without
    an id count in ``n_hit`` and ``hits``, but can't be named in ``items``.
    Other columns of both tables are ignored.
    """
    bound_batches(docs.sparkSession)
    windows = benchmark_windows(benchmark, item_col, item_text_col, window)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), text_col)
    count = -(-windows.count() // windows_per_block) or 1
    if count > 1:
        # Every block has to meet the same row numbers.
        work_dir(docs.sparkSession)
        docs = docs.checkpoint()
    found, *others = [_hits(docs, block) for block in _blocks(windows, count)]
    if others:
        for part in others:
            found = found.unionByName(part)
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found.select("doc_id", "n_words", _covered(F.col("hits")).alias("n_hit"), "hits", "items")


def contaminated(n_hit: Column, n_words: Column, percent: int = 5) -> Column:
    """True where benchmark words make up at least ``percent`` of the document."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)
