"""Mixing sources to target weights, cut at each source's exact word budget.

Documents get a random key from a hash of their id and are ordered by it within
their source.  Running word counts over that order say which documents fit into
the source's budget.  A budget above the source's size repeats the whole source
first.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.batches import broadcast_if_small
from shoplane.llm.running_totals import running_totals
from shoplane.session import work_dir

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17


def word_count(text: Column) -> Column:
    """Words between ASCII whitespace; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_epochs`` times its own size.

    ``sizes`` has (source, source_size).  Sources take the weights in turn, in code
    point order, null last.  Whatever a source can't take is shared again by
    weight.  That ends with every target at its limit or at weight * level, where
    sources reach their limits in the order of limit / weight; the level follows
    from what the sources before have taken.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left / weight_left)
        .withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    )
    # From the first source that is not filled to its limit on, all share one level.
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    share = F.coalesce(F.col("weight") * level, F.col("limit"))
    return levels.select("source", "source_size", F.least("limit", share).alias("target"))


def _taken(rows: DataFrame, weights: tuple[int, ...], max_epochs: int, seed: int) -> DataFrame:
    """Add source_size, target and taken to rows of id, source and size."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source")
    rows = rows.withColumn("key", F.shiftrightunsigned(F.xxhash64("id", "size", F.lit(seed)), 1))
    rows = running_totals(rows, ["source"], [], "key", F.col("size"))
    rows = rows.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.least(rest, F.col("size")), F.lit(0))
    return rows.withColumn("taken", taken.cast("long"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Decide how many words of each document the mix takes, repeats counted.

    Returns (doc_id, size, source, source_size, target, taken) for each row.  A
    source's ``taken`` adds up to its target, rounded to a whole word; the document
    at the cut is taken in part.  A null text has no words, and a null source is a
    source.  Reruns take the same.  Rows that repeat an id and size may swap places.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    work_dir(docs.sparkSession)
    mixed = _taken(rows.checkpoint(), weights, max_epochs, seed)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source", "source_size", "target", "taken")


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    The document at a source's cut is taken if at least half of it fits the budget, so the
    mix differs from a target by half of one document at most.  Documents without words are
    never taken.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.struct("*").alias("row")
    )
    taken = _taken(rows, weights, max_epochs, seed).where("taken > 0")
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
