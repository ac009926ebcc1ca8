"""The pipeline and each of its stages on small made-up documents, odd ones included."""

import random
from collections import Counter

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Shard string"


def words(seed, n=60):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 100_003}" for i in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, None, "clash") for i, text, source in rows], SCHEMA)


def texts(frame):
    return Counter(r.text for r in frame.collect())


def test_one_of_each_group_stays_whatever_its_id(spark):
    near = words(1).replace("w", "v", 1)
    docs = frame(spark, [(1, words(1), "a"), (1, words(1), "a"), (None, near, "a"), (1, words(2), "b"), (None, words(3), None), (None, None, "a"), (2, "", "a")])
    kept = P.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = texts(kept)
    assert got[words(1)] + got[near] == 1 and got[words(2)] == got[words(3)] == got[None] == got[""] == 1


def test_only_contaminated_rows_go(spark, tmp_path):
    spark.createDataFrame([(1, words(9, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    hit = f"{words(9, 20)} {words(4)}"
    docs = frame(spark, [(1, hit, "a"), (1, words(5), "a"), (None, hit, "a"), (None, words(6), "a"), (3, None, "a")])
    kept = P.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and texts(kept) == Counter([words(5), words(6), None])


def test_mix_and_shards_keep_whole_rows(spark):
    docs = frame(spark, [(i % 3 or None, words(i, 5 + i % 9), "ab"[i % 2]) for i in range(40)] + [(1, None, None)])
    mixed = P.mix(spark, docs, "")
    assert mixed.columns == docs.columns and set(texts(mixed)) <= set(texts(docs))
    placed = P.shard(spark, mixed, "")
    assert [c for c in placed.columns if c.lower() == "shard"] == ["shard"] and texts(placed) == texts(mixed)


@pytest.mark.parametrize("n", [0, 80])
def test_whole_pipeline(spark, tmp_path, n):
    good = {"en": "the and of to in is that it was for", "de": "der die und nicht schön über haus mit auf ein"}
    rows, rng = [], random.Random(1)
    for i in range(n):
        lang = "en" if i % 2 else "de"
        parts = good[lang].split()
        text = " ".join(rng.choice(parts) for _ in range(60))
        rows.append((i, text, lang, "ab"[i % 2], None, "clash"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, words(9, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = P.run(spark, str(tmp_path))
    assert {"shard", "slot"} < set(got.columns)
    assert got.count() > 40 if n else got.count() == 0
