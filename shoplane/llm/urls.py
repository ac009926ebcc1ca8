"""URL filtering by host and path rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.
It learns from a small table of labelled URLs; by default those that the rules
decide, so it extends the rules' taste to hosts they do not name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.ngrams import BUCKETS, Grams

LENGTH = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The URL's host in small letters and its path; both empty without a ``://``."""
    at = F.instr(url, "://")
    after = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.net/en/`` fits its host and all subdomains, where the
    path starts with the rule's.  Rules are a short list, tried longest first.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        same = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(same & path.startswith(slash + rest), rule).otherwise(found)
    return found


@dataclass
class UrlModel:
    """A weight for each bucket of n-grams, and the bias last."""

    weights: np.ndarray

    def blocked(self, spark: SparkSession, address: Column) -> Column:
        """The probability that an address (host and path) is to be blocked."""
        shared = spark.sparkContext.broadcast(self.weights)

        def run(texts: pa.Array) -> pa.Array:
            if not len(texts):
                return pa.array([], pa.float64())
            grams, starts = Grams(LENGTH, keep_symbols=True).buckets(texts)
            return pa.array(1 / (1 + np.exp(-_score(shared.value, grams, starts))))

        return F.arrow_udf(run, "double")(address)


def _score(weights: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    size = np.maximum(np.add.reduceat((grams != BUCKETS).astype(float), starts), 1)
    return np.add.reduceat(np.append(weights[:BUCKETS], 0)[grams], starts) / np.sqrt(size) + weights[BUCKETS]


def train_url_model(labelled: DataFrame, max_rows: int = 5_000, steps: int = 300, rate: float = 2.0) -> UrlModel:
    """Fit on a table of (address, blocked) rows by gradient descent.

    At most ``max_rows`` distinct addresses are used, the first in the order of a
    hash.  Without rows, nothing is blocked.
    """
    rows = labelled.where("address is not null and blocked is not null").distinct()
    table = rows.orderBy(F.xxhash64("address"), "address", "blocked").limit(max_rows).toPandas()
    weights = np.zeros(BUCKETS + 1)
    if table.empty:
        weights[BUCKETS] = -1
        return UrlModel(weights)
    grams, starts = Grams(LENGTH, keep_symbols=True).buckets(pa.array(table["address"], pa.string()))
    owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(grams)))
    inside = grams != BUCKETS
    size = np.maximum(np.bincount(owner[inside], minlength=len(starts)), 1)
    label = table["blocked"].to_numpy(float)
    # Both labels weigh the same, however rare one is.
    share = np.where(label == 1, max(label.sum(), 1), max((1 - label).sum(), 1))
    for _ in range(steps):
        error = (label - 1 / (1 + np.exp(-_score(weights, grams, starts)))) / share
        slope = np.bincount(grams[inside], (error / np.sqrt(size))[owner[inside]], BUCKETS)
        weights[:BUCKETS] += rate * slope
        weights[BUCKETS] += rate * error.sum()
    return UrlModel(weights)


def filter_urls(
    pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Judge every URL: ``allow`` or ``block``.

    ``rules`` maps rules to their verdict.  ``labelled`` has (address, blocked) rows
    for the model, an address being host and path; by default it is made of the
    URLs that a rule decides.

    Returns (page_id, host, path, rule, verdict) for each row.  A URL that is null
    or has no ``://`` has an empty host and path, and is judged by the model like
    any other.  Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    address = F.concat("host", "path")
    if labelled is None:
        labelled = parts.where("rule is not null").select(address.alias("address"), (ruled == "block").cast("int").alias("blocked"))
    chance = train_url_model(labelled).blocked(pages.sparkSession, address)
    learned = F.when(chance >= 0.5, "block").otherwise("allow")
    return parts.select("page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"))
