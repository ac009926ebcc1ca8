"""Shards of documents that are close in several metadata dimensions at once.

Each dimension is quantised to LEVELS levels.  The Hilbert curve visits all
combinations so that neighbours on the curve are neighbours in every dimension.
Documents are ordered along the curve and cut into runs, so a filter on any of
the dimensions leaves most files unread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplane.llm.running_totals import running_totals
from shoplane.session import work_dir

BITS = 4
LEVELS = 1 << BITS


def hilbert_index(levels: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``levels``, one column per dimension.

    From the highest bit down, the quadrant is read off as a Gray code and the
    remaining bits are turned into the frame of that quadrant.
    """
    axes = [levels[:, i].astype(np.int64) for i in range(levels.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    out = np.zeros(len(levels), np.int64)
    parity = np.zeros(len(levels), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            out = out << 1 | parity
    return out


def _name_level(docs: DataFrame, name: Column) -> Column:
    """The level of a text column, by the share of rows whose names come before; null is the lowest."""
    names = docs.select(name.alias("name")).where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("name")) - F.col("n")
    level = F.floor(before * LEVELS / F.sum("n").over(Window.partitionBy()))
    ranked = names.select("name", level.alias("level"))
    firsts = ranked.groupBy("level").agg(F.min("name").alias("first")).orderBy("level").collect()
    level = F.lit(0)
    for row in firsts[1:]:
        level = F.when(name >= F.lit(row["first"]), row["level"]).otherwise(level)
    return level


def _levels(docs: DataFrame, dimensions: list[Column]) -> list[Column]:
    """The dimensions in LEVELS steps that hold about equally many rows; null is the lowest."""
    kinds = docs.select(*[d.alias(str(i)) for i, d in enumerate(dimensions)]).schema
    numbers = [d for d, field in zip(dimensions, kinds) if not isinstance(field.dataType, StringType)]
    steps = [i / LEVELS for i in range(1, LEVELS)]
    cuts = iter(docs.agg(*[F.percentile_approx(d, steps, 1000) for d in numbers]).first() if numbers else ())
    out = []
    for dimension, field in zip(dimensions, kinds):
        if isinstance(field.dataType, StringType):
            out.append(_name_level(docs, dimension))
        else:
            above = [F.when(dimension > b, 1).otherwise(0) for b in next(cuts) or []]
            out.append(sum(above, F.lit(0)))
    return out


def assign_shards(
    docs: DataFrame,
    shards: int,
    dimensions: list[Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    balance: str = "rows",
    whole: bool = False,
) -> DataFrame:
    """Put every document into one of ``shards`` runs of the curve.

    ``dimensions`` are numeric or text columns or expressions; by default the language,
    the source and the length of the text.  ``balance`` is "rows" for shards whose
    row counts differ by at most one, or "bytes" for shards of about equal size.

    Returns (doc_id, size, text_crc32, shard, slot) for each row: the text's bytes
    plus 8 for the id, its CRC-32 (a null text has no bytes), and the row's place
    in its shard, counted from 0.  Rows that agree in all of it are
    interchangeable.  Other columns are ignored, unless ``whole`` is set: then the
    documents themselves are returned, with ``shard`` and ``slot`` as last columns.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    if dimensions is None:
        dimensions = [F.col("lang"), F.col("source"), F.octet_length(text).cast("double")]
    curve = F.pandas_udf(_curve, "long")
    levels = F.array(*[level.cast("long") for level in _levels(docs, dimensions)])
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        levels.alias("levels"),
        *([F.struct("*").alias("row")] if whole else []),
    )
    rows = rows.withColumn("curve", curve("levels")).drop("levels")
    rows = rows.withColumn("key", F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 1))
    if not whole:
        work_dir(docs.sparkSession)
        rows = rows.checkpoint()
    weight = F.lit(1) if balance == "rows" else F.col("size")
    total = rows.agg(F.sum(weight)).first()[0] or 1
    placed = running_totals(rows, [], ["curve"], "key", weight)
    placed = placed.withColumn("shard", F.expr(f"before * {shards} div {total}").cast("int"))
    if balance == "rows":
        placed = placed.withColumn("slot", F.expr(f"before - (shard * {total}L + {shards} - 1) div {shards}"))
    else:
        placed = running_totals(placed.drop("before"), ["shard"], ["curve"], "key", F.lit(1))
        placed = placed.withColumnRenamed("before", "slot")
    columns = ["doc_id", "size", "text_crc32"]
    if whole:
        columns = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*columns, "shard", F.col("slot").cast("long"))


def _curve(levels: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack(levels.to_numpy()))) if len(levels) else pd.Series([], dtype="int64")
