"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from shoplane.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, list string, component string"


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}


def brute_force(rows, length, percent):
    sets = {i: shingles(text, length) for i, text, *_ in rows}
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_rows(seed, families=12, copies=12):
    """Texts made up for the test: families of edited copies with one passage in all of them."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(900)] + ["Été", "ÜBER", "x" * 300]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one two three")]
    for _ in range(families):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 250]))] + passage
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) + 1, rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    return [(i, text, "clash", "clash") for i, text in rows]


def check(spark, rows, length, percent):
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_words=length, percent=percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, length, percent)


def test_groups_equal_those_of_all_pairs(spark):
    check(spark, made_up_rows(1), 3, 85)


def test_one_large_family_is_connected_without_comparing_all_pairs(spark):
    check(spark, made_up_rows(2, families=1, copies=250), 5, 80)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "some words that are long enough to share"
    rows = [(None, text), (None, text), (9, text), (9, text), (4, text)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicate_groups(frame).collect())
    assert got == [(0, 0, True), (0, 0, True), (4, 4, True), (9, 4, False), (9, 4, False)]
    assert near_duplicate_groups(frame.limit(0)).count() == 0
