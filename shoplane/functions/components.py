"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.session import work_dir

#: So many links are followed in one task: shuffling them in each round would cost more.
FEW_LINKS = 50_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (id, component) for every id in ``links``; the component is its smallest id.

    Each round points the larger neighbours of every id at the smallest one, then
    does the same among its smaller neighbours.  Components collapse into stars
    in a number of rounds that grows with the logarithm of their diameter.  Only
    per-id minima are aggregated, so an id with very many links is no burden to
    one task.  Links with a null end are ignored.
    """
    work_dir(links.sparkSession)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    # Stored before it is split, so that the work behind ``links`` is done once.
    ends = ends.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct().checkpoint()
    loops = ends.where("id = to").select("id", F.col("to").alias("component"))
    stars = ends.where("id != to")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        few = now[0] <= FEW_LINKS
        stars = stars.coalesce(1) if few else stars
        both = _ends(("id", "to"), ("to", "id"), stars)
        least = both.groupBy("id").agg(F.min("to").alias("near")).select("id", F.least("id", "near").alias("least"))
        least = F.broadcast(least) if few else least
        up = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = up.groupBy("id").agg(F.min("to").alias("least"))
        down = up.join(F.broadcast(least) if few else least, "id")
        stars = _ends(("id", "least"), ("to", "least"), down).where("id != to").distinct().checkpoint()
    roots = stars.select(F.col("to").alias("id"), F.col("to").alias("component"))
    return stars.select("id", F.col("to").alias("component")).unionByName(roots).unionByName(loops).groupBy("id").agg(
        F.min("component").alias("component")
    )


def _ends(one: tuple[str, str], other: tuple[str, str], rows: DataFrame) -> DataFrame:
    """Two links (id, to) of each row, made from the named columns."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(a).alias("id"), F.col(b).alias("to")) for a, b in (one, other)])))


def _signature(links: DataFrame) -> tuple:
    """Count and hash sum of the rows: equal for equal tables."""
    total = F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())
