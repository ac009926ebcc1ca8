"""Line classes against the edit distance of all pairs."""

import random
import re

from pyspark.sql import functions as F

from shoplane.llm import lines as line_groups
from shoplane.llm.lines import near_duplicate_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = rng.choice([line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "z" + line[at + 1 :]])
    return line


def classes(lines, edits=2):
    """The lines connected by as many edits as their length allows, from all pairs."""
    parent = {line: line for line in lines}

    def top(line):
        while parent[line] != line:
            line = parent[line]
        return line

    for a in lines:
        for b in lines:
            if a < b and abs(len(a) - len(b)) <= edits and distance(a, b) <= min(edits, len(a) // 5, len(b) // 5):
                parent[top(a)] = top(b)
    groups = {}
    for line in lines:
        groups.setdefault(top(line), set()).add(line)
    return sorted(sorted(g) for g in groups.values())


def found_classes(spark, lines, **settings):
    rows = [(i, f"  {line}\n\n{line}", "clash") for i, line in enumerate(sorted(lines))] + [(99_999, None, None)]
    got = near_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string, line string"), **settings).collect()
    assert len(got) == len(lines) and all(r.n_rows == 2 for r in got)
    assert all(r.kept == (r.class_id == r.line_id) for r in got)
    named, groups = dict(enumerate(sorted(lines))), {}
    for r in got:
        groups.setdefault(r.class_id, set()).add(named[r.doc_id])
    assert all(min(r.line_id for r in got if r.class_id == c) == c for c in groups)
    return sorted(sorted(g) for g in groups.values())


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    lines = {"short", "shorts", "ten chars.", "abcdefgh", "abcdefgi", "abcd", "abce", "a", "b"}
    for size in (5, 6, 9, 10, 11, 12, 13, 40, 41):
        for _ in range(4):
            line = "".join(rng.choice("abcdü ") for _ in range(size)).strip() or "x"
            lines |= {edited(rng, line, n) for n in (0, 0, 1, 1, 2, 2, 3, 4) if len(line) > 4}
    lines = {line.strip(" ") for line in lines} - {""}
    assert found_classes(spark, lines) == classes(lines)


def test_crowds_of_edited_lines_have_the_classes_of_all_pairs(spark):
    rng = random.Random(4)
    base = "".join(rng.choice("abcdefgh ") for _ in range(60)).strip()
    far = "".join(rng.choice("ABCD ") for _ in range(30)).strip()
    lines = {edited(rng, base, rng.choice([1, 2, 3, 4, 6])) for _ in range(250)}
    lines |= {f"{far} {rng.randrange(10**6)} {far[::-1]}" for _ in range(150)} | {f"{n:06}" for n in range(0, 9000, 60)}
    lines = {line.strip(" ") for line in lines}
    assert found_classes(spark, lines) == classes(lines)


def test_lines_with_another_word_changed_are_not_all_compared(spark, monkeypatch):
    rng, compared = random.Random(5), []
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
    twins = []
    for _ in range(150):
        at, new = rng.randrange(40), "".join(rng.choice("ABCDEFGH") for _ in range(7))
        line = " ".join([*words[:at], new, *words[at + 1 :]])
        twins.append(sorted([line, edited(rng, line, 1)]))
    verified = line_groups._verified

    def counted(pairs, *args):
        compared.append(pairs.count())
        return verified(pairs, *args)

    monkeypatch.setattr(line_groups, "_verified", counted)
    assert found_classes(spark, {line for pair in twins for line in pair}) == sorted(twins)
    # All pairs are 44,850.
    assert compared[-1] < 3 * 300


def test_no_rows_give_no_lines(spark):
    assert near_duplicate_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_keys_are_short_enough_to_be_compiled(spark, capsys):
    lines = spark.range(9).select("id", F.col("id").cast("string").alias("line"), F.lit(30).alias("size"))
    _, keys, _, _ = zip(*line_groups._line_keys(2, 5))
    wide = lines.withColumn("wide", line_groups._wide(F.col("line"))).withColumns(line_groups._cuts(2))
    wide.select("id", F.array(*keys)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java only ever interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000


def test_three_edits_have_the_classes_of_all_pairs(spark):
    rng = random.Random(6)
    base = "".join(rng.choice("abcdefgh é") for _ in range(50)).strip()
    lines = sorted({edited(rng, base, rng.choice([1, 3, 5, 7])).strip(" ") for _ in range(60)})
    assert found_classes(spark, lines, distance=3) == classes(lines, 3)
