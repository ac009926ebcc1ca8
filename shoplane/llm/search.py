"""Ranked lexical search over blocks of posting lists with exact bounds.

Documents are ordered by how much they resemble a few pivots, and cut into segments of
neighbours.  Within a segment, the documents that hold a term are a block of that term's
posting list.  A block is summarised by the highest impact that each query term has in
any of its documents, so none of them can score more than the summary does.

A document is found through the rarest query term it holds, so the block of a term is
summarised over terms that are at least as common.  Every query is first scored in the
segments where its bounds are highest, which gives a score to beat.  After that only
blocks whose summary reaches that score are looked at.  The ranking is that of a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm import tokens
from shoplane.llm.batches import BROADCAST_ROWS, bound_batches
from shoplane.session import work_dir

PIVOTS = 32
SEGMENT_ROWS = 2048
#: Segments in which each query is scored to get a score to beat.
FIRST_SEGMENTS = 3
#: Terms of one query that get a block of their own; its more common ones share one.
OWN_BLOCKS = 256
#: Query terms handled at once; more of them take further rounds over the documents.
TERMS_PER_ROUND = 50_000

_VECTORS = "doc_id long, n long, terms array<long>, counts array<int>"
_PLACED = "pivot int, rarest int, doc_id long, terms array<int>, impacts array<int>"
_SEGMENTS = "docs binary, at binary, places binary, impacts binary, summary binary, bounds array<long>"


def term_vectors(docs: DataFrame, id_col: str, text_col: str, vocabulary: np.ndarray | None = None) -> DataFrame:
    """(doc_id, n, terms, counts) of each row: its number of words, and its term hashes as far as the sorted vocabulary has them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, last in tokens.slices(batch.column(1)):
                part = batch.slice(first, last - first)
                data, offsets = tokens.text_buffer(part.column(1))
                starts, ends, at = tokens.ALPHANUMERIC.spans(data, offsets)
                terms = tokens.ALPHANUMERIC.hashes(data, starts, ends).view(np.int64)
                owner = np.repeat(np.arange(part.num_rows), np.diff(at))
                if known is not None:
                    held = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
                    terms, owner = terms[held], owner[held]
                order = np.lexsort((terms, owner))
                terms, owner = terms[order], owner[order]
                new = np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))[: len(terms)]
                new = np.flatnonzero(new)
                counts = np.diff(np.append(new, len(terms)))
                cuts = pa.array(np.searchsorted(owner[new], np.arange(part.num_rows + 1)), pa.int32())
                columns = [part.column(0), pa.array(np.diff(at), pa.int64())]
                columns += [pa.ListArray.from_arrays(cuts, x) for x in (pa.array(terms[new], pa.int64()), pa.array(counts, pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, _VECTORS)


class Queries:
    """The queries of a round.  Terms are numbered from the rarest to the most common."""

    def __init__(self, asked: list, held_by: dict[int, int], n_docs: int, n_words: int, own_blocks: int):
        self.n_docs, self.n_words, self.own_blocks = n_docs, n_words, own_blocks
        terms = np.unique(np.concatenate([np.array(q["terms"], np.int64) for q in asked]))
        held = np.array([held_by.get(t, 0) for t in terms.tolist()], np.int64)
        order = np.lexsort((terms, held))
        self.sorted_terms, self.number = terms, np.empty(len(terms), np.int32)
        self.number[order] = np.arange(len(terms))
        self.weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held[order] + 1))).astype(np.int64)
        self.terms, self.weights = [], []
        for query in asked:
            numbers = self.numbers(np.array(query["terms"], np.int64))
            order = np.argsort(numbers)
            self.terms.append(numbers[order])
            self.weights.append(self.weight[numbers[order]] * np.array(query["counts"], np.int64)[order])

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        return self.number[np.searchsorted(self.sorted_terms, terms)]

    def blocks(self, query: int) -> range:
        """Places of the terms that have a block; the last one may stand for all that follow."""
        return range(min(len(self.terms[query]), self.own_blocks + 1))

    def block(self, matrix: np.ndarray, place: int) -> np.ndarray:
        """The documents of the block at this place of a query's terms, given the query's matrix."""
        return np.flatnonzero(matrix[place] if place < self.own_blocks else matrix[place:].any(axis=0))

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What one unit of weight earns: less with each repeat, and less in long documents."""
        long = 100 - 25 + (25 * lengths * self.n_docs) // self.n_words
        return (1_000_000_000 * counts) // (1000 * counts + 12 * long)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and where each list begins."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _placed(vectors: DataFrame, queries, pivots: np.ndarray) -> DataFrame:
    """Each document's impacts by term number, the pivot it resembles most, and its rarest term."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pivots = queries.value, shared.value
        for batch in batches:
            terms, at = _lists(batch.column(2))
            counts, _ = _lists(batch.column(3))
            numbers, sizes = known.numbers(terms), np.diff(at)
            impacts = known.impacts(counts.astype(np.int64), np.repeat(batch.column(1).to_numpy(), sizes))
            worth = (impacts * known.weight[numbers]).astype(np.float32)
            near = np.stack([np.add.reduceat(pivot[numbers] * worth, at[:-1]) for pivot in pivots])
            cuts = pa.array(at, pa.int32())
            columns = [
                pa.array(near.argmax(axis=0), pa.int32()),
                pa.array(np.minimum.reduceat(numbers, at[:-1]), pa.int32()),
                batch.column(0),
                pa.ListArray.from_arrays(cuts, pa.array(numbers, pa.int32())),
                pa.ListArray.from_arrays(cuts, pa.array(impacts, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["pivot", "rarest", "doc_id", "terms", "impacts"])

    return vectors.mapInArrow(run, _PLACED)


class Segment:
    """The posting lists of some documents: ``places`` and ``impacts`` of term t stand from at[t] to at[t + 1]."""

    def __init__(self, docs: np.ndarray, at: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self.docs, self.at, self.places, self.impacts = docs, at, places, impacts

    def matrix(self, terms: np.ndarray) -> np.ndarray:
        """The impact of each of the terms (rows) in each document."""
        out = np.zeros((len(terms), len(self.docs)), np.int64)
        for row, term in enumerate(terms):
            held = slice(self.at[term], self.at[term + 1])
            out[row, self.places[held]] = self.impacts[held]
        return out


def _block_bounds(known: Queries, query: int, summary: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """The most that documents of each block can score, and where the next query's summaries begin."""
    weights, bounds = known.weights[query], []
    for place in known.blocks(query):
        end = start + len(weights) - place
        bounds.append(summary[start:end] @ weights[place:])
        start = end
    return np.array(bounds, np.int64), start


def _segments(placed: DataFrame, queries) -> DataFrame:
    """Segments with the summaries of all blocks, query by query, and each query's highest bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        for batch in batches:
            for first in range(0, batch.num_rows, SEGMENT_ROWS):
                part = batch.slice(first, SEGMENT_ROWS)
                terms, cuts = _lists(part.column(3))
                order = np.argsort(terms, kind="stable")
                places = np.repeat(np.arange(part.num_rows, dtype=np.int32), np.diff(cuts))[order]
                at = np.searchsorted(terms[order], np.arange(len(known.number) + 1))
                segment = Segment(part.column(2).to_numpy(), at, places, _lists(part.column(4))[0][order])
                summaries, bounds = [], []
                for query, numbers in enumerate(known.terms):
                    matrix = segment.matrix(numbers)
                    own = []
                    for place in known.blocks(query):
                        docs = known.block(matrix, place)
                        own.append(matrix[place:, docs].max(axis=1) if len(docs) else np.zeros(len(numbers) - place, np.int64))
                    summaries += own
                    bounds.append(int(_block_bounds(known, query, np.concatenate(own), 0)[0].max()))
                packed = [segment.docs, at.astype(np.int64), places, segment.impacts, np.concatenate(summaries).astype(np.int32)]
                columns = [pa.array([x.tobytes()], pa.binary()) for x in packed]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([bounds], pa.list_(pa.int64()))], ["docs", "at", "places", "impacts", "summary", "bounds"])

    return placed.mapInArrow(run, _SEGMENTS)


def _scored(segments: DataFrame, asked: DataFrame, queries, limit: int) -> DataFrame:
    """The best ``limit`` documents of each asked (segment, query) that score at least ``least``."""
    asked = asked.groupBy("segment").agg(F.collect_list(F.struct("query", "least")).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        sizes = [sum(len(terms) - place for place in known.blocks(q)) for q, terms in enumerate(known.terms)]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        for batch in batches:
            for row in batch.to_pylist():
                kinds = (("docs", np.int64), ("at", np.int64), ("places", np.int32), ("impacts", np.int32))
                segment = Segment(*[np.frombuffer(row[name], kind) for name, kind in kinds])
                summary = np.frombuffer(row["summary"], np.int32)
                found = []
                for query, least in ((x["query"], x["least"]) for x in row["asked"]):
                    bounds, _ = _block_bounds(known, query, summary, begin[query])
                    matrix = segment.matrix(known.terms[query])
                    blocks = [known.block(matrix, place) for place in np.flatnonzero(bounds >= least)]
                    places = np.unique(np.concatenate(blocks)) if blocks else np.zeros(0, np.int64)
                    scores = known.weights[query] @ matrix[:, places]
                    docs, good = segment.docs[places], scores >= least
                    docs, scores = docs[good], scores[good]
                    best = np.lexsort((docs, -scores))[:limit]
                    found += zip([query] * len(best), docs[best].tolist(), scores[best].tolist())
                columns = zip(*found) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["query", "doc_id", "score"])

    joined = segments.drop("bounds").join(asked, "segment").drop("segment")
    return joined.mapInArrow(run, "query long, doc_id long, score long")


def _best(found: DataFrame, limit: int) -> DataFrame:
    """Rank within each query: highest score first, then smallest id."""
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _search(docs: DataFrame, asked: list, id_col: str, text_col: str, limit: int, own_blocks: int) -> DataFrame | None:
    """(query, doc_id, score, rank) for the queries of one round, which are numbered as in ``asked``."""
    context = docs.sparkSession.sparkContext
    vocabulary = np.unique(np.concatenate([np.array(q["terms"], np.int64) for q in asked]))
    vectors = term_vectors(docs, id_col, text_col, vocabulary).checkpoint()
    total = vectors.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("words")).head()
    if not total["docs"]:
        return None
    held_by = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    known = Queries(asked, {r["term"]: r["count"] for r in held_by}, total["docs"], total["words"], own_blocks)
    queries = context.broadcast(known)

    holders = vectors.where("doc_id is not null and size(terms) > 0")
    sample = holders.orderBy(F.xxhash64("doc_id"), "doc_id").limit(PIVOTS).collect()
    pivots = np.zeros((max(len(sample), 1), len(vocabulary)), np.float32)
    for pivot, row in zip(pivots, sample):
        numbers = known.numbers(np.array(row["terms"], np.int64))
        pivot[numbers] = known.impacts(np.array(row["counts"], np.int64), row["n"]) * known.weight[numbers]
        pivot /= max(np.linalg.norm(pivot), 1)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = ["pivot", "rarest", "doc_id"]
    placed = _placed(holders, queries, pivots).repartitionByRange(parts, *near).sortWithinPartitions(*near)
    segments = _segments(placed, queries).withColumn("segment", F.monotonically_increasing_id()).checkpoint()

    bounds = segments.select("segment", F.posexplode("bounds").alias("query", "bound")).where("bound > 0").checkpoint()
    highest = Window.partitionBy("query").orderBy(F.col("bound").desc(), "segment")
    first = bounds.withColumn("at", F.row_number().over(highest)).where(F.col("at") <= FIRST_SEGMENTS)
    first = first.select("segment", "query", F.lit(1).cast("long").alias("least")).checkpoint()
    found = _best(_scored(segments, _small(first), queries, limit), limit).checkpoint()

    beat = found.where(F.col("rank") == limit).select("query", F.col("score").alias("beat"))
    rest = bounds.join(first, ["segment", "query"], "left_anti").join(beat, "query", "left")
    least = F.coalesce("beat", F.lit(1).cast("long"))
    rest = rest.where(F.col("bound") >= least).select("segment", "query", least.alias("least")).checkpoint()
    return _best(found.drop("rank").unionByName(_scored(segments, _small(rest), queries, limit)), limit)


def _small(asked: DataFrame) -> DataFrame:
    """Mark for broadcast what has few rows, so that segments stay where they are."""
    return F.broadcast(asked) if asked.count() <= BROADCAST_ROWS else asked


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    limit: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    own_blocks: int = OWN_BLOCKS,
    terms_per_round: int = TERMS_PER_ROUND,
) -> DataFrame:
    """Return (item_id, rank, doc_id, score): each query's ``limit`` documents of highest score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are
    lower-cased.  Rare terms weigh more; repeats and long documents earn less.  All
    arithmetic after the weights is in whole numbers, so reruns agree.  Equal scores are
    ranked by id.  Documents without a term of the query are not returned.

    Null texts have no terms.  Documents without an id count in the statistics, but are not
    returned; repeated rows are ranked each.  A repeated query is answered as often as it
    occurs, also without an id.  Other columns of both tables are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    bound_batches(spark)
    asked = queries.select(F.monotonically_increasing_id().alias("row"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).checkpoint()
    vectors = term_vectors(asked, "row", "text").where("size(terms) > 0").checkpoint()
    rounds = -(-(vectors.agg(F.sum(F.size("terms"))).head()[0] or 0) // terms_per_round)
    answers = None
    for k in range(rounds):
        round_ = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k).collect()
        found = _search(docs, round_, id_col, text_col, limit, own_blocks) if round_ else None
        if found is not None:
            rows = spark.createDataFrame([(i, q["doc_id"]) for i, q in enumerate(round_)], "query long, row long")
            found = found.join(F.broadcast(rows), "query").select("row", "rank", "doc_id", "score")
            answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        return asked.where("false").select("item_id", *[F.lit(0).cast(kind).alias(name) for name, kind in (("rank", "int"), ("doc_id", "long"), ("score", "long"))])
    return answers.join(asked.select("row", "item_id"), "row").select("item_id", F.col("rank").cast("int"), "doc_id", "score")
