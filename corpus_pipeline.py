"""Turns raw documents into shards for training a language model.

Each stage takes (spark, docs, root): the documents that the stage before kept, and
the folder of all tables.  Its result is written as Parquet and read again as the
next stage's documents.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.batches import numbered, without
from shoplane.llm.decontamination import benchmark_hits, contaminated
from shoplane.llm.language import UNKNOWN, calibrated_language_model
from shoplane.llm.mixing import mixed_documents
from shoplane.llm.near_duplicates import near_duplicate_groups
from shoplane.llm.sharding import assign_shards
from shoplane.session import fresh_path

SHARDS = 24
#: Below this probability of its likeliest language, a document has none.
MIN_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text, without letters, or in no language that the labels know."""
    model, limits = calibrated_language_model(docs)
    judged = docs.select(F.struct("*").alias("row"), model.predict(spark, F.col("text")).alias("found"))
    fits = F.lit(True)
    for lang, lowest in limits.items():
        fits = F.when(F.col("found.lang") == lang, F.col("found.fit") >= lowest).otherwise(fits)
    return judged.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= MIN_SCORE) & fits).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Rows are told apart by a number of their own: of equal rows one stays, and rows
    without an id are compared like others.
    """
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select("number", F.col("row.text").alias("text")), "number")
    return without(rows, groups.where("not kept").withColumnRenamed("doc_id", "number"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which at least a twentieth are benchmark passages, whatever ids they share or lack."""
    rows = numbered(docs)
    texts = rows.select("number", F.col("row.text").alias("text"))
    hits = benchmark_hits(texts, spark.read.parquet(f"{root}/benchmark.parquet"), "number")
    return without(rows, hits.where(contaminated(F.col("n_hit"), F.col("n_words"))).withColumnRenamed("doc_id", "number"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents from each source by weight; small sources are repeated up to three times.

    Rows that share an id or lack one are taken like others.
    """
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give each document its shard and its place there; shards hold similar documents."""
    return assign_shards(docs, SHARDS, whole=True)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the folder; each one's result is stored in the work folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
