"""Quality rules against a plain recount, on small made-up texts."""

import random
import re
from collections import Counter

from shoplane.llm.quality import judge_quality

SCHEMA = "doc_id long, text string, source string, host string, n_words string"


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated), failed


def test_figures_equal_a_recount(spark):
    random.seed(3)
    blanks = [" ", "  ", "\n", "\t", "\r\n", "\x0b", " \n"]
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e f", "x " * 12, "é😀 " * 30, "    a b", "long line " * 20000]
    for size in (6, 20, 80, 300) * 25:
        few = [random.choice(["a", "b", "cc", "#", "é|", "<x>"]) for _ in range(size)]
        many = [random.choice("abcdefghijklmnopqrst") + random.choice("abcdefghijkl") for _ in range(size)]
        texts.append("".join(w + random.choice(blanks) for w in random.choice([few, many, many + many[5:20]])))
    rows = [(i, t, random.choice(["a", "b", None]), "clash", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r[1:7]) for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: recount(t) for i, t in enumerate(texts)}


def test_a_host_decides_whether_symbols_count(spark):
    clean = "these words are plain and each of them stands here only once"
    marked = clean + " ## ** $$ %% && || << >>"
    texts = {"code": [marked] * 9 + [clean], "prose": [clean] * 40 + [marked], None: [clean] * 8 + [marked] * 2, "tiny": [marked]}
    rows = [(i, t, host, "", "") for i, (host, t) in enumerate((h, t) for h, all_ in texts.items() for t in all_)]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    dropped = Counter(r.host for r in got if not r.kept)
    assert dropped["code"] == 9 and dropped["prose"] == 0 and dropped[None] == 0
    assert all(r.broken == ["symbols"] for r in got if not r.kept)


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []
