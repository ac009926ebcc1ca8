"""Ranked search against a plain full scan, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from shoplane.llm.search import rank_documents

SCHEMA = "doc_id long, text string, segment string, rank string"


def terms(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", low)


def full_scan(docs, items, limit):
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, n_words = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, count, n in counted:
            long = 75 + 25 * n * n_docs // n_words if n_words else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * long))
                for t in terms(text)
                if t in count
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("own_blocks, terms_per_round", [(256, 50_000), (3, 60)])
def test_ranking_equals_a_full_scan(spark, own_blocks, terms_per_round):
    random.seed(11)
    letters = "abcdefghijklmnopqrst"
    words = [random.choice(letters) + random.choice(letters) + random.choice(["", "é", "1"]) for _ in range(300)]
    say = lambda n: " ".join(words[min(int(random.paretovariate(0.6)), 300) - 1] for _ in range(n))
    items = [(i, say(random.choice([3, 12, 40]))) for i in range(12)] + [(20, None), (21, "?!"), (22, "unheard"), (0, "ab AB, É")]
    docs = [(i, say(random.choice([1, 10, 60, 200]))) for i in range(1500)]
    docs += [(2000 + i, f"{say(5)} {items[i % 5][1].upper()} {say(5)}") for i in range(60)]
    docs += [(3000 + i, "same words ab") for i in range(30)] + [(None, "ab"), (4000, None), (4001, ""), (4002, say(60000))]
    random.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "clash", "clash") for i, t in docs], SCHEMA).repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    got = rank_documents(frame, asked, 7, own_blocks=own_blocks, terms_per_round=terms_per_round)
    assert sorted([tuple(r) for r in got.collect()], key=str) == full_scan(docs, items, 7)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs, items).collect() == []
    assert rank_documents(spark.createDataFrame([(1, "a", "", "")], SCHEMA), items.limit(0)).collect() == []
