"""The Merkle manifest against a plain recomputation, on small made-up rows."""

import hashlib
import random
import zlib

import pytest

from shoplane.llm.jobs import dataset_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The top above the nodes, and for each its (left, right) siblings up to there."""
    proofs, under, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        above, held = [], []
        for first in range(0, len(level), 16):
            run = level[first : first + 16]
            for k in range(len(run)):
                for i in under[first + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            held.append([i for u in under[first : first + 16] for i in u])
        level, under = above, held
    return level[0], proofs


def expected(rows):
    if not rows:
        return {}
    groups = {}
    for row in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0])):
        groups.setdefault(row[3], []).append(row)
    tops = {s: climb([leaf(r, r[1]) for r in group]) for s, group in groups.items()}
    root, upper = climb([top for top, _ in tops.values()])
    out = {}
    for (source, group), above in zip(groups.items(), upper):
        for row, own in zip(group, tops[source][1]):
            tampered = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
            text = "".join(c.lower() if c.isascii() else c for c in row[1]) if tampered else row[1]
            folded = leaf(row, text)
            for left, right in own + above:
                folded = digest(left, folded, right)
            proof = digest(*[s for step in own + above for s in step])
            out[row[0]] = (leaf(row, row[1]), tops[source][0], root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 16}, {None: 1, "b": 17, "é": 300, "": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_every_document_has_its_proof(spark, tmp_path, sizes):
    random.seed(5)
    sources = [source for source, n in sizes.items() for _ in range(n)]
    random.shuffle(sources)
    texts = ["Upper Case É", "lower case", "", None, "Long text " * 3000]
    rows = [(i * 7 - 50, texts[i % 5], random.choice(["en", None]), s, random.choice([None, i]), "clash") for i, s in enumerate(sources)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in dataset_manifest(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_rows_that_repeat_or_lack_an_id_have_proofs_too(spark, tmp_path):
    rows = [(None, "A", "en", "x", 1, "")] * 2 + [(3, "B", "en", "x", 1, "")] * 20
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = dataset_manifest(spark, str(tmp_path)).collect()
    assert len(got) == 22 and all(r.verified for r in got if r.doc_id is None)
    assert len({r.proof_sha256 for r in got if r.doc_id == 3}) > 1
