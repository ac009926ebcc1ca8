"""Text jobs over the tables of a folder, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.decontamination import benchmark_hits, contaminated
from shoplane.llm.exact_duplicates import exact_duplicates
from shoplane.llm.language import train_language_model
from shoplane.llm.lines import near_duplicate_lines
from shoplane.llm.manifest import fold, leaf_digest, merkle_proofs, proof_digest
from shoplane.llm.mixing import mix_sources
from shoplane.llm.near_duplicates import near_duplicate_groups
from shoplane.llm.personal_data import find_personal_data
from shoplane.llm.quality import judge_quality
from shoplane.llm.search import rank_documents
from shoplane.llm.secrets import scan_secrets
from shoplane.llm.sharding import assign_shards
from shoplane.llm.urls import filter_urls

SHARDS = 24
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Classes of lines that are at most two edits apart."""
    return near_duplicate_lines(_documents(spark, root))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose texts are equal but for whitespace, and the one of each group that stays."""
    return exact_duplicates(_documents(spark, root))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and long hex strings in every document, encoded ones included."""
    return scan_secrets(_documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Equally many documents per shard, near each other in language, source and length."""
    shards = assign_shards(_documents(spark, root), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    return find_personal_data(_documents(spark, root))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicate_groups(_documents(spark, root), shingle_words=3, percent=85)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the model."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(spark, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in which benchmark passages make up at least a twentieth of the words."""
    hits = benchmark_hits(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mix_sources(_documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for every document, and whether it exposes a changed text.

    A fifth of the documents, chosen by a checksum of their id, are verified as if
    someone had lower-cased their text; they fail wherever that changes anything.
    """
    docs = _documents(spark, root)
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_digest(*others, F.col("text")).alias("leaf"),
        F.when(tampered, leaf_digest(*others, lowered)).alias("changed"),
    )
    proofs = merkle_proofs(leaves, "leaf", "source", "doc_id")
    proofs = proofs.withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("proof")))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Figures on every document's text, and whether quality rules let it stay."""
    return judge_quality(_documents(spark, root))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
