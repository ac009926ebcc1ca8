"""Text operators on small made-up rows, odd ones included."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from shoplane.llm.decontamination import benchmark_hits
from shoplane.llm.exact_duplicates import exact_duplicates
from shoplane.llm.language import calibrated_language_model, train_language_model
from shoplane.llm.mixing import mix_sources, mixed_documents
from shoplane.llm.personal_data import find_personal_data
from shoplane.llm.secrets import scan, scan_secrets
from shoplane.llm.sharding import assign_shards, hilbert_index
from shoplane.llm.urls import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"


def frame(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates_ignore_whitespace_and_keep_the_longest(spark):
    long = "word " * 9000
    texts = ["a b", "ab", " a b ", None, "", "\t", "a c", long, long + "x", long.replace(" ", "\n")]
    got = {r.doc_id: r for r in exact_duplicates(frame(spark, texts)).collect()}
    assert [got[i].keep_id for i in range(10)] == [2, 2, 2, 5, 5, 5, 6, 7, 8, 7]
    assert [got[i].group_size for i in range(10)] == [3, 3, 3, 3, 3, 3, 1, 2, 1, 2]
    assert got[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_secrets_are_found_in_nested_layers(spark):
    # Credentials made up for the test.
    inner = base64.b64encode(gzip.compress(b"my token: zyxwvut9")).decode()
    text = f"é password=abcdef1 {inner} pass%77ord%3Dhunter22 {inner}"
    base, found = scan(text)
    assert [text[a:b] for a, _, b in base] == ["password=abcdef1"]
    assert {text[a:b].rstrip("=") for a, _, b in found} == {"password=abcdef1", inner.rstrip("="), "pass%77ord%3Dhunter22"}
    assert len(found) == 4
    got = scan_secrets(frame(spark, [text, None])).orderBy("doc_id").collect()
    assert (got[0].n_assign, got[1].n_assign, got[1].spans) == (1, 0, "")


def test_escapes_of_escapes_are_undone_at_once():
    # Credentials made up for the test.
    for sign in ("%" + "25" * 300_000 + "3D", "%" + "5Cu0025" * 90_000 + "3D", "\\" + "u005c" * 90_000 + "u003d", "%253D", "%25%33%44"):
        text = f"password{sign}abcdefgh1"
        assert (0, 0, len(text)) in scan(text)[1]


def test_secrets_are_found_in_wrapped_and_unclean_layers():
    # Credentials and the bytes around them are made up for the test.
    noise = " ".join(hashlib.sha1(bytes([i])).hexdigest()[:9] for i in range(60)).encode()
    for data in (b"x" * 50 + b" password=abcdefgh1", gzip.compress(noise + b" password=abcdefgh1"), noise[:80] + b"\xff password=abcdefgh1"):
        wrapped = base64.encodebytes(data).decode().strip()
        for after in ("", "\nRegards, A", " and more"):
            text = f"see\n{wrapped}{after}"
            assert scan(text)[1] == [(4, 0, 4 + len(wrapped))]
    for gap in "\u00a0\u3000":
        assert len(scan(base64.b64encode(f"the{gap}password=abcdefgh1".encode()).decode())[1]) == 1
    whole = base64.b64encode(b"password=abcdefgh1 is it").decode()
    assert scan(f"{whole}\nNextword")[1] == [(0, 0, len(whole))]


@pytest.mark.parametrize("packer", [gzip, bz2, lzma])
def test_secrets_are_found_in_large_and_joined_archives(packer):
    # Credentials made up for the test.
    large = packer.compress(b"- " * (9 << 20) + b"password=abcdefgh1")
    joined = packer.compress(b"nothing") + packer.compress(b"AKIA" + b"Q" * 16)
    for data, kind in ((large, 0), (joined, 1)):
        text = base64.b64encode(data).decode()
        assert scan(text)[1] == [(0, kind, len(text.rstrip("=")) + text.count("="))]


def test_hilbert_neighbours_differ_in_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(16)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert_index(cells)
    assert sorted(index) == list(range(16**3))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1)) == {1}


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_and_gapless(spark, balance):
    docs = frame(spark, [None if i % 9 == 0 else "x" * (i % 50) for i in range(200)])
    got = assign_shards(docs, 7, balance=balance).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 200 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    if balance == "rows":
        assert {len(s) for s in slots.values()} == {28, 29}
    assert assign_shards(docs, 7, whole=True).columns == ["doc_id", "text", "lang", "source", "size", "shard", "slot"]
    assert assign_shards(docs.limit(0), 7).count() == 0


def test_sources_with_a_common_beginning_get_their_own_shards(spark):
    docs = frame(spark, ["x"] * 400, sources=("crawl-2023", "crawl-2024"))
    got = assign_shards(docs, 4, whole=True).groupBy("shard").agg(F.collect_set("source").alias("sources")).collect()
    assert sorted(r.sources for r in got) == [["crawl-2023"]] * 2 + [["crawl-2024"]] * 2


def test_mix_meets_each_target(spark):
    docs = frame(spark, [None if i == 4 else "  w x\ty" * (i % 7) for i in range(90)], sources=("a", "b", "b", "b", None))
    got = mix_sources(docs).collect()
    taken, targets = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert abs(sum(targets.values()) - sum(r.size for r in got)) < 1e-6
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    # Documents are passed on whole, so each source may miss its target by half of one.
    stored, mixed = {(r.doc_id, r.text) for r in docs.collect()}, Counter()
    for r in mixed_documents(docs).collect():
        assert (r.doc_id, r.text) in stored
        mixed[r.source] += len(r.text.split())
    assert all(abs(mixed[s] - t) <= 3.5 for s, t in targets.items())


def test_languages_are_told_apart_on_texts_not_learned(spark):
    words = {"de": "der die und nicht schön über haus", "fr": "le la été avec être maison où"}
    rows = [(" ".join(np.random.default_rng(i).permutation(w.split())), lang) for i in range(40) for lang, w in words.items()]
    docs = spark.createDataFrame([*rows, (None, "de"), ("123 !", None)], "text string, lang string")
    model = train_language_model(docs.limit(60))
    got = docs.select("text", "lang", model.predict(spark, F.col("text")).alias("p")).collect()
    assert all(r.p.lang == (r.lang if re.search("[a-z]", r.text or "") else "und") and 0 <= r.p.score <= 1 for r in got)
    assert train_language_model(docs.limit(0)).languages == []


def test_every_labelled_text_is_learned(spark):
    # One word for each text, made up for the test; each counts 1 more than a bucket never seen.
    texts = ["".join(chr(97 + n // 26**k % 26) for k in range(4)) for n in range(25_000)]
    docs = spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string")
    model, limits = calibrated_language_model(docs)
    for learned in (model, train_language_model(docs)):
        chance = np.exp(learned.log_probability[0][:-1])
        assert round((chance / chance.min() - 1).sum()) == 4 * len(texts)
    assert limits.keys() == {"xx"}


def test_texts_in_no_learned_language_are_dropped(spark):
    words = {"de": "der die und nicht schön über haus", "fr": "le la été avec être maison où"}
    rows = [(" ".join(np.random.default_rng(i).permutation(w.split())), lang) for i in range(60) for lang, w in words.items()]
    strange = ["Быстрая лиса прыгает через ленивую собаку", "xqzv kjwq pfgh zzxk vbnq wqkj", "Szybki brązowy lis przeskakuje"]
    docs = spark.createDataFrame([*rows, *[(t, None) for t in strange]], "text string, lang string")
    kept = [r.text for r in identify_language(spark, docs, "").collect()]
    assert sorted(kept) == sorted(t for t, _ in rows)


def test_benchmark_windows_mark_every_word_they_cover(spark):
    item = " ".join(f"q{i}" for i in range(20))
    texts = ["a b " + item.upper().replace(" ", ", ") + " c", " ".join(item.split()[:12]), "x short one y", None, ""]
    items = spark.createDataFrame([("i1", item), ("i2", "short one"), ("i3", None)], "item_id string, text string")
    for block in (1_000_000, 3):
        got = benchmark_hits(frame(spark, texts), items, windows_per_block=block).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r.items) for r in got] == [(23, 20, ["i1"]), (12, 0, []), (4, 2, ["i2"]), (0, 0, []), (0, 0, [])]


@pytest.mark.parametrize("block", [1_000_000, 2])
def test_repeated_and_missing_ids_keep_their_rows(spark, block):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x y z"), (None, "q r s")], "doc_id long, text string")
    items = spark.createDataFrame([("i1", "a b"), (None, "y z"), ("i2", "b c"), ("i3", "k l")], "item_id string, text string")
    got = benchmark_hits(docs, items, windows_per_block=block).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r.items) for r in got) == [
        (0, 0, []), (0, 2, []), (0, 3, ["i1", "i2"]), (1, 3, ["i1", "i2"]), (1, 3, ["i1", "i2"]),
    ]


def test_rules_decide_urls_before_the_model(spark):
    urls = ["http://A.Example.net/en/x?q", "ftp://b.net/", "http://b.net", "no url", None, "x://notnet/y"]
    rules = {"net/": "block", "example.net/en/": "allow"}
    got = filter_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("b.net", "/", "net/"), ("b.net", "", None), ("", "", None), ("", "", None), ("notnet", "/y", None),
    ]
    assert [r.verdict for r in got[:2]] == ["allow", "block"] and {r.verdict for r in got} <= {"allow", "block"}


def test_certain_personal_data_is_always_reported(spark):
    # Contact data made up for the test.
    texts = ["é a.b@c.example.org, 10.0.0.255 10.0.0.256", "4111 1111 1111 1111 4111 1111 1111 1112x", "+1 (555) 010-9999 + 12", None]
    got = find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(1, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0)]
    assert got[0].spans.startswith("email:2:19,ip:21:31")


def test_rare_forms_of_personal_data_teach_the_trees_too(spark):
    # Contact data made up for the test: one address in 150 texts, among very many numbers.
    rng = np.random.default_rng(6)
    numbers = [" ".join(f"order {n} left" for n in rng.integers(10**9, 10**10, 10)) for _ in range(6000)]
    texts = [f"{t} or n{i}.x@mail{i % 9}.example.org too" if i % 150 == 0 else t for i, t in enumerate(numbers)]
    hidden = ["or jo.doe(at)mail.example.org too", "order 4831190275 left"]
    got = {r.doc_id: r.spans for r in find_personal_data(frame(spark, [*texts, *hidden])).where("doc_id >= 6000").collect()}
    assert got == {6000: "email:3:29", 6001: ""}


def test_personal_data_without_its_mark_is_added(spark):
    # Contact data made up for the test.
    rng = np.random.default_rng(5)
    texts = []
    for i in range(300):
        a, b = rng.integers(200, 999), rng.integers(1000, 9999)
        texts.append(f"so it was +1 ({a}) 555-{b} then, or n{i}.x@mail{i % 9}.example.org too, order {rng.integers(10**9, 10**10)} left")
    hidden = ["so it was (312) 555-0147 then", "or jo.doe(at)mail.example.org too", "or jo.doe[at]mail.example.org too", "order 4831190275 left"]
    got = {r.doc_id: r.spans for r in find_personal_data(frame(spark, [*texts, *hidden * 20])).collect()}
    assert [got[300 + i] for i in range(4)] == ["phone:10:24", "email:3:29", "email:3:29", ""]
