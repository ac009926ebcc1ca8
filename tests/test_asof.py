"""State as of a moment, against a plain scan, with one key that has most rows."""

import random

from shoplane.functions.asof import as_of, sum_before


def test_probes_see_only_earlier_changes(spark):
    random.seed(2)
    pick = lambda: random.choice([1, 1, 1, 1, 2, 3, None])
    changes = [(pick(), at, random.choice([None, at]), random.choice([None, (None,), (at * 2,)]), random.choice([1, -1])) for at in range(400)]
    probes = [(n, pick(), random.randrange(-5, 405)) for n in range(300)]
    made = spark.createDataFrame(changes, "key int, at long, a long, b struct<x: long>, n long").repartition(3)
    asked = spark.createDataFrame(probes, "probe int, key int, at long")

    def latest(key, at, column):
        seen = [c[column] for c in changes if key is not None and c[0] == key and c[1] < at and c[column] is not None]
        return seen[-1] if seen else None

    got = {r.probe: (r.a, r.b and tuple(r.b)) for r in as_of(asked, made, "key", "at", ["a", "b"]).collect()}
    assert got == {n: (latest(k, at, 2), latest(k, at, 3)) for n, k, at in probes}
    sums = {r.probe: r.n for r in sum_before(asked, made, "key", "at", "n").collect()}
    assert sums == {n: sum(c[4] for c in changes if k is not None and c[0] == k and c[1] < at) for n, k, at in probes}


def test_no_changes(spark):
    asked = spark.createDataFrame([(1, 2)], "key int, at long")
    none = spark.createDataFrame([], "key int, at long, v int")
    assert [tuple(r) for r in as_of(asked, none, "key", "at", ["v"]).collect()] == [(1, 2, None)]
