"""Quality rules whose verdict depends on how a document's host fares as a whole.

Too few words or too many repeated ones condemn a document by themselves.  The other
rules, such as many symbols or repeated lines, also hit good documents: tables, code,
poems.  For those the host decides.  The share of documents that break a rule is taken
per host and shrunk towards that of all hosts with a beta prior fitted to them, so that
a host with three documents is not judged by chance.  Where the shrunk share is high,
the host's documents have to keep the rule.

Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.batches import broadcast_if_small
from shoplane.session import work_dir

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """What the rules allow, and the share of a host's documents from which a broken rule counts."""

    min_words: int = 10
    repeated_words_percent: int = 20
    symbols_percent: int = 10
    repeated_lines_percent: int = 30
    min_word_chars: int = 2
    max_word_chars: int = 15
    host_share: float = 0.3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """The words between ASCII whitespace."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare != "", F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _covered(marks: Column, window: int) -> Column:
    """How many words the windows cover whose mark occurs more than once.

    Marks are sorted together with their places, which puts equal ones side by side.
    Each of their places then adds what it covers beyond the one before.
    """

    def equal(x: Column, other: Column) -> Column:
        return F.coalesce(x["mark"] == other["mark"], F.lit(False))

    placed = F.sort_array(F.transform(marks, lambda mark, i: F.struct(mark.alias("mark"), i.alias("at"))))
    twice = _let(placed, lambda p: F.filter(p, lambda x, i: equal(x, F.get(p, i - 1)) | equal(x, F.get(p, i + 1))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        start,
        lambda s, at: F.struct((s["n"] + F.least(at - s["last"], F.lit(window))).alias("n"), at.alias("last")),
    )["n"]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs at least twice; runs are compared by 64-bit hashes."""

    def count(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.size(hashes) - (window - 1))
        marks = F.transform(starts, lambda first, i: F.xxhash64(first, *[hashes[i + k] for k in range(1, window)]))
        return _let(marks, lambda m: F.when(F.size(F.array_distinct(m)) < F.size(m), _covered(m, window)).otherwise(0))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) > window, _let(hashes, count)).otherwise(0)


def measure(text: Column) -> dict[str, Column]:
    """The figures that the rules look at; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = _let(split_words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again")))
    return {
        "words": words,
        "lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))),
        "word_chars": F.char_length(F.translate(text, BLANKS, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
    }


def _host_shares(judged: DataFrame, rules: list[str]) -> DataFrame:
    """The share of each host's documents that break each rule, shrunk towards that of all.

    The beta prior has the mean of all documents.  Its weight in documents follows from how
    much more the hosts' shares vary than chance would have it; where they do not, the
    prior outweighs any host.
    """
    broken = [F.sum(F.col(rule).cast("long")).alias(rule) for rule in rules]
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *broken).checkpoint()
    sums = [F.sum(F.col(r)).alias(r) for r in rules] + [F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_squares") for r in rules]
    size = F.col("n").cast("double")
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(size).alias("n"), F.sum(size * size).alias("squares"), *sums).head()
    shares = []
    for rule in rules:
        mean = (total[rule] or 0) / (total["n"] or 1)
        chance = mean * (1 - mean)
        free = total["hosts"] - 1
        room = (total["n"] or 0) - (total["squares"] or 0) / (total["n"] or 1) - free
        excess = (total[f"{rule}_squares"] - total["n"] * mean**2) / chance - free if chance else 0
        likeness = min(max(excess / room if room > 0 else 0, 1e-9), 1)
        weight = 1 / likeness - 1
        shares.append(((F.col(rule) + weight * mean) / (F.col("n") + weight)).alias(f"{rule}_share"))
    return hosts.select(F.col("host").alias("_host"), *shares)


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", limits: Limits = Limits()
) -> DataFrame:
    """Judge each row by its own figures and by its host.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, broken, host) for each row.  ``broken`` lists the rules that the row
    breaks and that count on its host.  A null text has no words, so it fails.  A null host
    is a host; repeated rows count as often as they occur.  Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    figures = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), *[c.alias(name) for name, c in measure(F.col(text_col)).items()]
    ).select(
        "doc_id",
        "host",
        F.col("words.n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("lines.again").cast("long").alias("n_dup_lines"),
        F.col("words.again").cast("long").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"),
    )
    rules = {
        "symbols": 100 * F.col("n_symbols") > limits.symbols_percent * F.col("word_chars"),
        "repeated_lines": 100 * F.col("n_dup_lines") > limits.repeated_lines_percent * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(limits.min_word_chars * F.col("n_words"), limits.max_word_chars * F.col("n_words")),
    }
    few = F.col("n_words") < limits.min_words
    repetitive = 100 * F.col("n_repeat_words") > limits.repeated_words_percent * F.col("n_words")
    judged = figures.withColumn("base_failed", few | repetitive).withColumns(rules).checkpoint()
    shares = broadcast_if_small(_host_shares(judged, list(rules)))
    counted = [F.when(F.col(rule) & (F.col(f"{rule}_share") >= limits.host_share), F.lit(rule)) for rule in rules]
    broken = F.array_compact(F.array(*counted))
    return judged.join(shares, F.col("host").eqNullSafe(F.col("_host"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"),
        broken.alias("broken"),
        "host",
    )
