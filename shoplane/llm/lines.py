"""Near-duplicate lines by a segment-partition edit join.

Cut a line into one segment more than the edits allowed.  A line within those edits
still holds at least one of them, since an edit touches one segment at most, and holds
it near its old place.  So every line is indexed by its segments and its length, and for
each length it could pair with, a line probes the index with the few of its own
substrings that can be a segment of such a line.  Pairs that meet are verified with a
banded edit distance.

Where more lines meet in one segment, all pairs would be too many.  They are first
compared with one of them, which connects the variants of one line.  If some stay apart,
they are repaired.  Follow one line of the group from the start: others branch off it,
and those that branch off at the same place and character follow a line of their own.
Two lines within an edit part at such a branch, so the edit is undone there, towards the
line left.  The same from the end undoes a second edit.  Lines that are then equal are
linked, each with one of them.  As lines branch off seldom, even in a large family, this
takes few rows per line.  (Heavy paths in a trie: Cole, Gottlieb and Lewenstein, 2004.)

For more than two edits, what is left of the lines without the segment is cut, indexed and
probed again instead.  Each cut leaves only lines that have still more in common.

Everything is DataFrame functions.  The expression of each segment and probe is
written out, so that all of them run in generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.components import connected_components
from shoplane.llm.batches import broadcast_if_small
from shoplane.session import work_dir

#: Most edits between two lines, and how many characters a line needs for each.
DISTANCE = 2
CHARS_PER_EDIT = 5
#: Lines with a key in common of which all pairs are made.
CROWD = 2
#: Bytes of a character in UTF-32.
WIDTH = 4
#: So few lines are followed in one task: shuffling them for each branch would cost more.
FEW_LINES = 10_000
#: Most edits that are undone in larger groups; for more, they are cut again.
REPAIRS = 2
#: How often they are cut again, and of how many lines all pairs are made then.
CUTS, CUT_CROWD = 4, 16


def _wide(line: Column) -> Column:
    """The line with ``WIDTH`` bytes for each character, of which any part is found without reading what comes before."""
    return F.encode(line, "UTF-32")


def _cut(size: Column, k: int, distance: int) -> Column:
    """Byte at which segment ``k`` of a line of ``size`` characters begins."""
    return F.floor(size * k / (distance + 1)).cast("int") * WIDTH


def _cuts(distance: int) -> dict[str, Column]:
    """The cuts of all lines that a line could pair with, as columns: written out in every key, they make code too long to be compiled."""
    return {
        f"cut_{edits}_{k}_{less}": _cut(F.col("size") - less, k, edits)
        for edits in range(1, distance + 1)
        for k in range(edits + 2)
        for less in range(edits + 1)
    }


def _keys(distance: int, shortest: int = 0, longest: int | None = None) -> list[tuple[bool, Column, Column]]:
    """(probe, key, rest) of a line's segments, and of its probes for shorter or equally long lines.

    If lines agree left of segment k up to ``k`` edits and right of it within the
    others, the segment has moved by at most k places from the start and by at most
    distance - k from the end; only such places are probed.  Lines between ``shortest``
    and ``longest`` are indexed.  ``rest`` is the line without the segment.  Rows hold the
    line as ``wide``, its ``size``, and its ``_cuts``.
    """
    keys = []
    for k in range(distance + 1):
        for less in range(distance + 1):
            size, start, end = F.col("size") - less, F.col(f"cut_{distance}_{k}_{less}"), F.col(f"cut_{distance}_{k + 1}_{less}")
            for shift in range(-distance, distance + 1):
                # ``shift`` places from the start are ``shift - less`` places from the end.
                if abs(shift) > k or abs(shift - less) > distance - k:
                    continue
                key = F.xxhash64(F.lit(distance), F.lit(k), size, F.substring("wide", start + (shift * WIDTH + 1), end - start))
                possible = size >= max(shortest, 0)
                if longest is not None:
                    possible &= size <= longest
                if shift < 0:
                    possible &= start >= -shift * WIDTH
                rest = F.concat(F.substring("wide", F.lit(1), start + shift * WIDTH), F.substring("wide", end + (shift * WIDTH + 1), F.lit(2**30)))
                keys.append((less > 0 or shift != 0, F.when(possible, key), rest))
    return keys


def _line_keys(distance: int, chars_per_edit: int) -> list[tuple[bool, Column, Column, int]]:
    """(probe, key, rest, edits) for each number of edits, segments first; the shorter of two lines says how many are allowed."""
    keys = [(*key, distance) for key in _keys(distance, distance * chars_per_edit)]
    for fewer in range(1, distance):
        some = _keys(fewer, fewer * chars_per_edit, (fewer + 1) * chars_per_edit - 1)
        keys += [(*key, fewer) for key in some]
    return sorted(keys, key=lambda key: key[0])


def _met(keyed: DataFrame) -> DataFrame:
    """Add ``n``, the number of rows with the same key, and leave out keys in which no lines can pair.

    ``probe`` is above 0 unless the line holds the key as a segment.
    """
    keyed = keyed.where("key is not null").repartition("key")
    met = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.max("id").alias("last"), F.min("probe").alias("probe")
    )
    return keyed.join(met.where("first < last and probe <= 0").select("key", "n"), "key").checkpoint()


def _pairs(keyed: DataFrame) -> DataFrame:
    """(a, b) ids of lines with a common key that one of them holds as a segment."""
    held = keyed.where("probe <= 0").select("key", *[F.col(c).alias(f"{c}_b") for c in keyed.columns if c != "key"])
    both = keyed.join(held, "key").where((F.col("id") != F.col("id_b")) & ((F.col("probe") > 0) | (F.col("id") < F.col("id_b"))))
    return both.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def _cut_again(crowded: DataFrame, distance: int) -> DataFrame:
    """Key crowded lines by what is left of them without the segment in which they meet."""
    crowded = crowded.withColumn("size", (F.octet_length("wide") / WIDTH).cast("int")).withColumns(_cuts(distance))
    keys = _keys(distance)
    rows = F.explode(F.array(*[F.struct(F.lit(int(p)).alias("probe"), k.alias("key"), r.alias("rest")) for p, k, r in keys]))
    rows = crowded.select("id", F.col("key").alias("before"), F.col("probe").alias("probed"), rows.alias("new")).where("new.key is not null")
    # A line that probed before never pairs with another that did, so it needn't be held now.
    return rows.select(
        "id",
        F.greatest("new.probe", "probed").alias("probe"),
        F.xxhash64("before", "new.key").alias("key"),
        F.col("new.rest").alias("wide"),
    )


def _verified(pairs: DataFrame, texts: DataFrame, distance: int, chars_per_edit: int) -> DataFrame:
    """The pairs whose lines are as few edits apart as the shorter one allows."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
    allowed = F.floor(F.least(F.char_length("line_a"), F.char_length("line_b")) / chars_per_edit)
    return both.where(F.levenshtein("line_a", "line_b", distance).between(0, allowed)).select("a", "b")


def _with_one(crowded: DataFrame) -> DataFrame:
    """(a, b) of each line and the one line with which all others of its key are compared."""
    hosts = crowded.where("probe <= 0").groupBy("key").agg(F.min("id").alias("host"))
    pairs = crowded.join(hosts, "key").where("id != host")
    return pairs.select(F.least("id", "host").alias("a"), F.greatest("id", "host").alias("b")).distinct()


def _pairs_once(crowded: DataFrame) -> DataFrame:
    """The pairs of lines with a common key, made in the smallest such key alone: crowded lines share many."""
    rows = crowded.select("key", "id", F.least("probe", F.lit(1)).alias("probe")).distinct()
    held = rows.where("probe <= 0")
    keys = rows.groupBy("id").agg(F.collect_set("key").alias("keys"))
    held_keys = held.groupBy("id").agg(F.collect_set("key").alias("keys_b")).withColumnRenamed("id", "id_b")
    others = held.select("key", F.col("id").alias("id_b")).join(held_keys, "id_b")
    smallest = F.array_min(F.array_intersect("keys", "keys_b"))
    both = rows.select("key", "id").join(keys, "id").join(others, "key").where((F.col("id") != F.col("id_b")) & (F.col("key") == smallest))
    return both.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def _common_prefix(a: Column, b: Column) -> Column:
    """Number of characters that two different texts share from the start."""
    halvings = F.sequence(F.floor(F.log2(F.char_length(a))).cast("int"), F.lit(0), F.lit(-1))

    def longer(n: Column, bit: Column) -> Column:
        more = n + F.pow(F.lit(2), bit).cast("int")
        return F.when(F.substring(a, n + 1, more - n) == F.substring(b, n + 1, more - n), more).otherwise(n)

    return F.aggregate(halvings, F.lit(0), longer)


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows over all shuffle partitions; Spark puts small ones in few tasks, however much is done for each."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _branches(crowded: DataFrame) -> DataFrame:
    """Where each line of a key leaves the lines it follows, from the start and from the end.

    ``ahead`` and ``behind`` hold (at, next): how many characters it shares with the line
    it leaves, and the two that follow there.
    """
    ways = F.explode(F.array(F.struct(F.lit(False).alias("back"), "line"), F.struct(F.lit(True).alias("back"), F.reverse("line").alias("line"))))
    rows = crowded.select("key", "id", ways.alias("way")).select("key", "id", "way.*")
    rows = _spread(rows.withColumn("path", F.xxhash64("key", "back")), "path")
    found, left = [], None
    while left != 0:
        if left is not None and left <= FEW_LINES:
            rows = rows.coalesce(1)
        lead = F.min(F.struct("id", "line")).over(Window.partitionBy("path"))
        rows = rows.withColumn("lead", lead).where("id != lead.id").withColumn("at", _common_prefix(F.col("line"), F.col("lead.line")))
        follows = F.rpad(F.substring("lead.line", F.col("at") + 1, F.lit(2)), 2, "\0")
        leaves = F.xxhash64("path", "at", F.substring("line", F.col("at") + 1, F.lit(1)))
        rows = rows.select("key", "id", "back", "line", "at", follows.alias("next"), leaves.alias("path")).checkpoint()
        found.append(rows.select("key", "id", "back", F.struct("at", "next").alias("branch")))
        left = rows.count()
    return reduce(DataFrame.unionByName, found).groupBy("key", "id").agg(
        F.collect_list(F.when(~F.col("back"), F.col("branch"))).alias("ahead"), F.collect_list(F.when(F.col("back"), F.col("branch"))).alias("behind")
    )


def _undone(line: Column, branches: Column, room: Column | None = None) -> Column:
    """The line as it is, and with the edit at each branch undone; without ``room``, also with two in a row.

    Each comes with ``place``, equal for lines that differ there in those
    edits at most (0: as it is), the number of edits, and ``room``, how many characters aren't
    settled yet.  No more than the given ones are changed.
    """

    def form(text: Column, place: Column, edits: int, settled: Column) -> Column:
        return F.struct(
            text.alias("text"), place.alias("place"), F.lit(edits).alias("edits"), (F.char_length(text) - settled).alias("room")
        )

    def forms(branch: Column) -> Column:
        at, follows = branch["at"], branch["next"]

        def undo(new: Column, dropped: int, kind: int, edits: int, added: int) -> Column:
            text = F.concat(F.substring(line, F.lit(1), at), new, F.substring(line, at + dropped + 1, F.lit(2**30)))
            made = form(text, F.xxhash64(at, F.lit(kind)), edits, at + added)
            return made if room is None else F.when(at + dropped <= room, made)

        one, nothing = F.substring(follows, 1, 1), F.lit("")
        some = [undo(one, 1, 0, 1, 1), undo(one, 0, 0, 1, 1), undo(nothing, 1, 1, 1, 0)]
        if room is None:
            some += [undo(follows, 2, 2, 2, 2), undo(follows, 0, 2, 2, 2), undo(nothing, 2, 3, 2, 0)]
        return F.array(*some)

    as_is = F.array(form(line, F.lit(0).cast("long"), 0, F.lit(0)))
    return F.filter(F.concat(as_is, F.flatten(F.transform(branches, forms))), lambda made: made.isNotNull())


def _repaired(crowded: DataFrame) -> DataFrame:
    """(a, b) ids that connect all lines of a key within ``allowed`` edits, at most two, of each other."""
    lines = _spread(crowded.select("key", "id", "allowed", "line"), "key", "id").dropDuplicates(["key", "id"]).checkpoint()
    rows = _spread(lines, "key", "id").join(_branches(lines), ["key", "id"], "left")
    none = F.array().cast("array<struct<at:int,next:string>>")
    # Never empty, but a plain explode would first test that by making all of them.
    first = F.explode_outer(_undone(F.col("line"), F.coalesce("ahead", none)))
    rows = rows.select("key", "id", "allowed", "behind", first.alias("first")).where("first.edits <= allowed")
    rows = rows.withColumn("backwards", F.reverse("first.text"))
    behind = F.when(F.col("first.edits") < F.col("allowed"), F.coalesce("behind", none)).otherwise(none)
    second = F.explode_outer(_undone(F.col("backwards"), behind, F.col("first.room")))
    rows = rows.select("key", "id", "first.place", "first.edits", second.alias("second")).select(
        "id",
        F.xxhash64("key", "second.text").alias("text"),
        "place",
        F.col("second.place").alias("end"),
        (F.col("edits") + F.col("second.edits")).alias("edits"),
    )
    rows = rows.repartition("text").checkpoint()
    equal = rows.groupBy("text").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    rows = rows.join(equal.select("text"), "text", "left_semi")
    # Lines that became equal are within two edits if one edit was undone in each, or none in one, or
    # if they were repaired at the same places; if at one same place, one of them may have no other.
    stars = F.array(F.xxhash64("text"), F.xxhash64("text", "place", F.lit(0)), F.xxhash64("text", "end", F.lit(1)), F.xxhash64("text", "place", "end", F.lit(2)))
    rows = rows.select("id", "edits", F.explode(stars).alias("star"))
    hosts = rows.groupBy("star").agg(F.min(F.struct("edits", "id")).alias("host"), F.min("id").alias("first"), F.max("id").alias("last"))
    pairs = rows.join(hosts.where("first < last").select("star", "host.id").withColumnRenamed("id", "host"), "star").where("id != host")
    return pairs.select(F.least("id", "host").alias("a"), F.greatest("id", "host").alias("b")).distinct()


def _cut_down(crowded: DataFrame, distance: int) -> DataFrame:
    """(a, b) ids of lines that still meet after their common segments are cut out."""
    pairs, few = [], F.col("n") <= CUT_CROWD
    for _ in range(CUTS):
        keyed = _met(_cut_again(crowded, distance))
        pairs.append(_pairs(keyed.where(few).select("key", "id", "probe")))
        crowded = keyed.where(~few)
    return reduce(DataFrame.unionByName, [*pairs, _pairs_once(crowded)]).distinct()


def _apart(crowded: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of keys whose lines are not all connected."""
    known = crowded.select("key", "id").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = known.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    return crowded.join(open_keys.select("key"), "key", "left_semi")


def near_duplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    distance: int = DISTANCE,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Group the distinct lines of all documents by links of a few edits.

    Two lines are linked if they are at most ``distance`` edits apart, and no more than one
    for each ``chars_per_edit`` characters of the shorter one; the shortest lines are only
    ever equal.  Lines are trimmed of spaces, and blank ones are left out.  Null texts have
    no lines.  Other columns are ignored.

    Returns one row per distinct line: ``line_id`` (its 64-bit hash), ``n_chars``,
    ``n_rows`` (how often it occurs), ``doc_id`` (the smallest id it occurs in),
    ``class_id`` (the smallest line_id it is connected with), and ``kept`` (whether that is
    its own).
    """
    work_dir(docs.sparkSession)
    split = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.split(text_col, r"[\n\r]+")).alias("line"))
    split = split.withColumn("line", F.trim("line")).where("line != ''").withColumn("id", F.xxhash64("line"))
    split = split.withColumn("size", F.char_length("line"))
    cut = split.withColumn("wide", _wide(F.col("line"))).withColumns(_cuts(distance))

    probes, keys, rests, edits = zip(*_line_keys(distance, chars_per_edit))
    lines = (
        cut.select("id", "size", "doc_id", F.array(*keys).alias("keys"))
        .groupBy("id", "size")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
        .checkpoint()
    )
    held = probes.count(False)  # the first keys, so their places become 0 and less
    keyed = _met(lines.select("id", F.posexplode("keys").alias("probe", "key")).withColumn("probe", F.col("probe") - (held - 1)))
    asked = broadcast_if_small(keyed.select("id").distinct())
    texts = split.select("id", "size", "line").join(asked, "id", "left_semi").dropDuplicates(["id"]).checkpoint()

    few = F.col("n") <= CROWD
    pairs = _pairs(keyed.where(few).select("key", "id", "probe")).unionByName(_with_one(keyed.where(~few)))
    links = _verified(pairs.distinct(), texts, distance, chars_per_edit).checkpoint()
    parts = connected_components(links).checkpoint()
    crowded = _apart(keyed.where(~few), parts)
    if crowded.head(1):
        place = F.col("probe") + (held - 1)
        crowded = crowded.join(texts, "id").withColumn("allowed", F.array(*map(F.lit, edits))[place])
        pairs = _repaired(crowded.where(F.col("allowed") <= REPAIRS))
        if distance > REPAIRS:
            rest = crowded.where(F.col("allowed") > REPAIRS).withColumn("wide", _wide(F.col("line"))).withColumns(_cuts(distance))
            pairs = pairs.unionByName(_cut_down(rest.withColumn("wide", F.array(*rests)[place]), distance)).distinct()
        more = _verified(pairs, texts, distance, chars_per_edit)
        parts = connected_components(links.unionByName(more).checkpoint())
    class_id = F.coalesce("component", "id")
    return lines.join(parts, "id", "left").select(
        F.col("id").alias("line_id"),
        F.col("size").cast("long").alias("n_chars"),
        "n_rows",
        "doc_id",
        class_id.alias("class_id"),
        (class_id == F.col("id")).alias("kept"),
    )
