"""Merkle manifest of a dataset, with a proof for every row found by pointer jumping.

Rows are the leaves of one tree per group; the trees' tops are the leaves of one more
tree, whose top vouches for the whole dataset.  Every node first holds the siblings it
is hashed with on the way to its parent.  Each round joins the nodes with themselves:
a node takes over its target's target and appends the target's siblings to its own, so
the distance covered doubles until all reach the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ranking import rank_within
from shoplane.session import work_dir

FANOUT = 16


def sha256(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts joined in UTF-8."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null.

    The lengths keep neighbouring values apart, so different rows never hash the same text.
    """
    texts = [value.cast("string") for value in values]
    return sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof's siblings."""
    return F.aggregate(proof, leaf, lambda node, step: sha256(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's own up to the root's children."""
    return F.sha2(F.aggregate(proof, F.lit(""), lambda all_, step: F.concat(all_, step["left"], step["right"])), 256)


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each run of ``fanout`` consecutive nodes of a tree as one row; ``n`` is the tree's number of nodes."""
    members = F.sort_array(F.collect_list(F.struct("at", "digest", "held")))
    runs = nodes.groupBy("tree", F.floor(F.col("at") / fanout).alias("run")).agg(F.max("n").alias("n"), members.alias("members"))
    return runs.withColumnRenamed("run", "at")


def _step(members: Column, place: Column) -> Column:
    """The siblings left and right of the member at ``place`` (from 0)."""
    joined = [F.array_join(F.transform(part, lambda m: m["digest"]), "") for part in (F.slice(members, 1, place), F.slice(members, place + 2, F.size(members)))]
    return F.struct(joined[0].alias("left"), joined[1].alias("right"))


def _parents(runs: DataFrame, fanout: int, height: int) -> DataFrame:
    """The node above each run.  A tree of one node needs none above it; that node stands for itself."""
    above = F.sha2(F.array_join(F.transform("members", lambda m: m["digest"]), ""), 256)
    return runs.select(
        F.concat_ws("/", F.lit(height).cast("string"), F.col("at").cast("string"), "tree").alias("held"),
        "tree",
        "at",
        F.ceil(F.col("n") / fanout).alias("n"),
        F.when(F.col("n") > 1, above).otherwise(F.col("members")[0]["digest"]).alias("digest"),
    )


def _climb(nodes: DataFrame, fanout: int, height: int) -> tuple[DataFrame | None, DataFrame, int]:
    """Build the trees above ``nodes``: links (id, to, proof) from node to parent, the tops, and the height reached.

    Nodes have their id in ``held``.  Each level has a ``fanout``-th of the nodes of the one below.
    """
    links, tops = None, nodes.where("n = 1")
    while (nodes := nodes.where("n > 1")).head(1):
        height += 1
        runs = _runs(nodes, fanout)
        parents = _parents(runs, fanout, height)
        member = runs.join(parents.select("tree", "at", F.col("held").alias("to")), ["tree", "at"])
        member = member.select("to", "members", F.posexplode("members").alias("place", "member"))
        made = member.select(F.col("member")["held"].alias("id"), "to", F.array(_step(F.col("members"), F.col("place"))).alias("proof"))
        links = made if links is None else links.unionByName(made)
        nodes = parents.checkpoint()
        tops = tops.unionByName(nodes.where("n = 1"))
    return links, tops, height


def _jump(links: DataFrame) -> DataFrame:
    """Double the distance that links cover until every one ends at the root, which has none itself."""
    links = links.checkpoint()
    while True:
        ahead = links.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("proof").alias("more"))
        joined = links.join(ahead, "to", "left")
        if not joined.where("next is not null").head(1):
            return links
        proof = F.when(F.col("more").isNull(), F.col("proof")).otherwise(F.concat("proof", "more"))
        links = joined.select("id", F.coalesce("next", "to").alias("to"), proof.alias("proof")).checkpoint()


def merkle_proofs(rows: DataFrame, leaf_col: str, group_col: str, order_col: str, fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their leaf digest.

    Leaves stand in their group in ascending ``order_col``, then digest, nulls first; rows
    equal in both are interchangeable.  Up to ``fanout`` neighbours are hashed into one
    node, level by level, until one is left: the group's ``subroot``.  The subroots, by
    group with null first, lead to ``root`` in the same way.  ``proof`` is an array of
    (left, right) siblings; ``fold`` recomputes the root from it.

    A null group is a group.  An empty table gives an empty result.  Rows may have any
    other columns but ``subroot``, ``root`` and ``proof``; keep them narrow, since rows are
    stored and shuffled.
    """
    work_dir(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), F.col(order_col).alias("order"), F.col(leaf_col).alias("digest"), F.struct("*").alias("held")
    ).checkpoint()
    ranked = rank_within(leaves, ["tree"], [F.col("order").asc_nulls_first(), F.col("digest").asc()], "at")
    ranked = ranked.select("tree", (F.col("at") - 1).alias("at"), F.lit(None).cast("long").alias("n"), "digest", "held")
    runs = _runs(ranked, fanout).drop("n").checkpoint()
    sizes = runs.groupBy("tree").agg(F.max(F.col("at") * fanout + F.size("members")).alias("n"))
    runs = runs.join(sizes, "tree").select("tree", "at", "n", "members").checkpoint()

    links, subroots, height = _climb(_parents(runs, fanout, 1).checkpoint(), fanout, 1)
    subroots = subroots.checkpoint()
    count = subroots.count()
    top = rank_within(subroots.select("tree", "held", "digest"), [], [F.col("tree").asc()], "at")
    top = top.select("held", F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), F.lit(count).cast("long").alias("n"), "digest")
    upper, root, _ = _climb(top.checkpoint(), fanout, height)
    found = root.head()
    root = F.lit(found["digest"] if found else None).cast("string")
    links = [part for part in (links, upper) if part is not None]
    none = F.array().cast("array<struct<left: string, right: string>>")
    runs = runs.withColumn("id", F.concat_ws("/", F.lit("1"), F.col("at").cast("string"), "tree"))
    if links:
        links = _jump(links[0].unionByName(links[1]) if len(links) > 1 else links[0])
        runs = runs.join(links.select("id", F.col("proof").alias("above")), "id", "left")
    else:
        runs = runs.withColumn("above", none)
    runs = runs.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    each = runs.select("n", "subroot", "members", F.coalesce("above", none).alias("above"), F.posexplode("members").alias("place", "member"))
    own = F.when(F.col("n") > 1, F.array(_step(F.col("members"), F.col("place")))).otherwise(none)
    return each.select("member.held.*", "subroot", root.alias("root"), F.concat(own, "above").alias("proof"))
