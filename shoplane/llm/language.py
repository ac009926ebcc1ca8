"""Language identification by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import tokens
from shoplane.llm.batches import bound_batches
from shoplane.llm.ngrams import BUCKETS, Grams

UNKNOWN = "und"
LENGTH = 3
#: A text counts as evidence of at most so many trigrams, which keeps scores of long texts apart.
EVIDENCE = 50
#: So many trigrams of average fit are added to each text, so that a few odd words do not condemn a short one.
PRIOR = 20
#: At most this share of a language's own texts may count as foreign to it.
FOREIGN = 0.01


@dataclass
class LanguageModel:
    """Learned languages and, for each, the log probability of every bucket."""

    languages: list[str]
    log_probability: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (0 to 1) and ``fit`` for each text.

        ``score`` compares the learned languages with each other.  ``fit`` tells how
        well the text suits the best of them: its mean log probability per trigram,
        less what is usual in that language.  Null texts, texts without any letter,
        and all texts when nothing was learned are UNKNOWN with score and fit 0.
        """
        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"))
        bound_batches(spark)
        blank = int(Grams(LENGTH).buckets(pa.array([" "]))[0][0])
        lettered = self.log_probability.copy()
        lettered[:, blank] = -np.inf  # digits and symbols between words say nothing about the language
        share = np.exp(lettered[:, :BUCKETS])
        usual = (share * self.log_probability[:, :BUCKETS]).sum(1) / share.sum(1)
        shared = spark.sparkContext.broadcast((self.languages, self.log_probability, usual))

        def score(texts: pa.Array) -> pa.Array:
            languages, table, usual = shared.value
            grams, parts = Grams(LENGTH), []
            for first, last in tokens.slices(texts):
                buckets, starts = grams.buckets(texts.slice(first, last - first))
                count = np.add.reduceat(buckets != BUCKETS, starts, dtype=np.int64)
                total = np.stack([np.add.reduceat(row[buckets], starts) for row in table])
                blanks = np.add.reduceat(buckets == blank, starts, dtype=np.int64)
                telling = count - blanks
                likely = total.argmax(0)
                fit = total.max(0) - blanks * table[likely, blank] - telling * usual[likely]
                total *= np.minimum(1.0, EVIDENCE / np.maximum(count, 1))
                weight = np.exp(total - total.max(0))
                lang = pa.array(languages).take(pa.array(likely))
                columns = [lang, pa.array(1 / weight.sum(0)), pa.array(fit / (telling + PRIOR))]
                parts.append(pa.StructArray.from_arrays(columns, ["lang", "score", "fit"]))
            kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("fit", pa.float64())])
            return pa.concat_arrays(parts) if parts else pa.array([], kind)

        found = F.arrow_udf(score, "struct<lang: string, score: double, fit: double>")(text)
        known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.struct(
            F.when(known, found["lang"]).otherwise(UNKNOWN).alias("lang"),
            F.when(known, found["score"]).otherwise(0.0).alias("score"),
            F.when(known, found["fit"]).otherwise(0.0).alias("fit"),
        )


def _counts(docs: DataFrame) -> DataFrame:
    """How often each bucket occurs in the texts of each language and half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, totals = Grams(LENGTH), {}
        for batch in batches:
            for first, last in tokens.slices(batch.column(1)):
                part = batch.slice(first, last - first)
                buckets, starts = grams.buckets(part.column(1))
                keys = zip(part.column(0).to_pylist(), part.column(2).to_pylist())
                for key, a, b in zip(keys, starts, np.append(starts[1:], len(buckets))):
                    total = totals.setdefault(key, np.zeros(BUCKETS + 1, np.int64))
                    total += np.bincount(buckets[a:b], minlength=BUCKETS + 1) if b - a > BUCKETS else 0
                    if b - a <= BUCKETS:
                        np.add.at(total, buckets[a:b], 1)
        for (lang, half), total in totals.items():
            used = np.flatnonzero(total[:BUCKETS])
            columns = [pa.array([lang] * len(used), pa.string()), pa.array([half] * len(used), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(used, pa.int64()), pa.array(total[used])], ["lang", "half", "bucket", "n"])

    return docs.mapInArrow(run, "lang string, half long, bucket long, n long")


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on all labelled texts; rows without a language are left out."""
    languages, halves = _learned(_labelled(labelled, text_col, lang_col))
    return _fitted(languages, halves.sum(0))


def calibrated_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> tuple[LanguageModel, dict[str, float]]:
    """The model, and for each language the lowest ``fit`` of a text that is written in it.

    All texts teach the model, and all set the limits: each half of them is judged by
    what the other half taught.  Read backwards, they have the same letters but are in no
    language; the limit lies halfway between the two, or lower if more than FOREIGN of
    the texts would fail.  Equal texts count once.  A language without any text has no limit.
    """
    spark = labelled.sparkSession
    rows = _labelled(labelled, text_col, lang_col)
    languages, halves = _learned(rows)
    judged = []
    for half in range(2):
        other = _fitted(languages, halves[1 - half])
        fits = [other.predict(spark, t)["fit"].alias(n) for n, t in (("fit", F.col("text")), ("backwards", F.reverse("text")))]
        judged.append(rows.where(F.col("half") == half).select("lang", F.xxhash64("text").alias("id"), *fits))
    found = judged[0].unionByName(judged[1]).dropDuplicates(["lang", "id"])
    middle = (F.percentile_approx("fit", 0.5) + F.percentile_approx("backwards", 0.5)) / 2
    limits = found.groupBy("lang").agg(F.least(middle, F.percentile_approx("fit", FOREIGN)).alias("lowest")).collect()
    return _fitted(languages, halves.sum(0)), {r["lang"]: r["lowest"] for r in limits}


def _labelled(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """The rows with a language; equal texts are in the same half."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    return rows.withColumn("half", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)))


def _learned(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and how often each bucket occurs, by half and language."""
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    halves = [F.sum(F.when(F.col("half") == half, F.col("n")).otherwise(0)).alias(f"n{half}") for half in range(2)]
    counts = _counts(rows).groupBy("lang", "bucket").agg(*halves).toPandas()
    table = np.zeros((2, len(languages), BUCKETS + 1))
    place = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int), counts["bucket"].to_numpy(int)
    for half in range(2):
        table[half][place] = counts[f"n{half}"].to_numpy(int)
    return languages, table


def _fitted(languages: list[str], counts: np.ndarray) -> LanguageModel:
    table = counts + 1
    table = np.log(table / np.maximum(table[:, :BUCKETS].sum(1, keepdims=True), 1))
    table[:, BUCKETS] = 0
    return LanguageModel(languages, table)
