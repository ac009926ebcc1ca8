"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is the value of a polynomial whose coefficients are its
bytes, once modulo each of two primes.  Chunks are hashed independently and
combined by shifting each by the length before it, so a huge text costs no more
memory than a chunk.  Texts with equal fingerprints are then compared chunk by
chunk: of each chunk number, the smallest and the largest content of the group
must agree.  That comparison is a plain aggregate, which Spark combines before
the shuffle, so a group of very many copies is cheap.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm import tokens
from shoplane.llm.batches import bound_batches
from shoplane.session import work_dir

CHUNK = 1 << 14
PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_103_515_245, 1_592_583_497)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _powers(prime: int, base: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK - 1):
        out.append(out[-1] * base % prime)
    return np.array(out, np.uint64)


def combine(first: int, length: int, second: int, prime: int, base: int) -> int:
    """The fingerprint of two joined texts, from theirs and the length of the first."""
    return (first + second * pow(base, length, prime)) % prime


def fingerprint(data: np.ndarray, powers: list[np.ndarray]) -> int:
    """Both polynomial values of the bytes, side by side in one number."""
    values = [0, 0]
    for at in range(0, len(data), CHUNK):
        chunk = data[at : at + CHUNK].astype(np.uint64) + np.uint64(1)
        for k, (prime, base) in enumerate(zip(PRIMES, BASES)):
            value = int((chunk * powers[k][: len(chunk)]).sum(dtype=np.uint64)) % prime
            values[k] = combine(values[k], at, value, prime, base)
    return values[0] << 31 | values[1]


def _described(text: Column) -> Column:
    """For each text without its whitespace: fingerprint, bytes and SHA-256."""

    def run(texts: pa.Array) -> pa.Array:
        powers = [_powers(*k) for k in zip(PRIMES, BASES)]
        marks, sizes, digests = [], [], []
        for first, last in tokens.slices(texts):
            data, offsets = tokens.text_buffer(texts.slice(first, last - first))
            for a, b in zip(offsets[:-1], offsets[1:]):
                dense = data[a:b]
                dense = dense[~_SPACE[dense]]
                marks.append(fingerprint(dense, powers))
                sizes.append(len(dense))
                digests.append(hashlib.sha256(dense).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(marks, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            ["fingerprint", "n_bytes", "text_sha256"],
        )

    return F.arrow_udf(run, "struct<fingerprint: long, n_bytes: long, text_sha256: string>")(text)


def _clashes(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Fingerprints that different texts share, found by comparing the texts in chunks."""
    dense = F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").cast("binary")
    chunks = F.expr(f"sequence(0, greatest(octet_length(dense) - 1, 0) div {CHUNK})")
    parts = (
        docs.join(repeated, "doc_id")
        .select("fingerprint", "n_bytes", dense.alias("dense"))
        .select("fingerprint", "n_bytes", "dense", F.explode(chunks).alias("chunk"))
        .withColumn("content", F.expr(f"substring(dense, chunk * {CHUNK} + 1, {CHUNK})"))
    )
    ends = parts.groupBy("fingerprint", "n_bytes", "chunk").agg(
        F.min("content").alias("low"), F.max("content").alias("high")
    )
    return ends.where("low != high").select("fingerprint", "n_bytes", F.lit(True).alias("clash")).distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal but for ASCII whitespace; one row of each group stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256) for each row.  The
    row with the most characters in its original text stays, of those the
    smallest id.  Null counts as the empty text.  Rows without an id stand alone
    and stay.  Rows that repeat an id share its verdict.  Other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    bound_batches(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    described = (
        docs.select("doc_id", F.length("text").alias("n_chars"), _described(F.col("text")).alias("d"))
        .select("doc_id", "n_chars", "d.*")
        .checkpoint()
    )
    key = ["fingerprint", "n_bytes"]
    named = described.where("doc_id is not null")
    groups = named.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = named.join(groups, key).select("doc_id", *key).distinct()
    clashes = _clashes(docs, repeated).checkpoint()

    # Texts that only share a fingerprint are told apart by their digest.
    split = F.when(F.col("clash"), F.col("text_sha256")).otherwise("")
    told = described.join(F.broadcast(clashes), key, "left") if clashes.isEmpty() else described.join(clashes, key, "left")
    told = told.withColumn("split", split)
    best = F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id")))
    keepers = (
        told.where("doc_id is not null")
        .groupBy(*key, "split")
        .agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    named_key = [*key, "split"]
    return (
        told.join(keepers, named_key, "left")
        .withColumn("alone", F.col("doc_id").isNull())
        .select(
            "doc_id",
            F.when(~F.col("alone"), F.col("keep_id")).alias("keep_id"),
            F.when(F.col("alone"), 1).otherwise(F.col("group_size")).cast("long").alias("group_size"),
            (F.col("alone") | (F.col("keep_id") == F.col("doc_id"))).alias("kept"),
            "text_sha256",
        )
    )
