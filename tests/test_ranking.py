"""The skew-safe rank equals a plain window rank, including on a hot group and NULL keys."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplane.functions.ranking import rank_within, total_before


def test_rank_within_matches_row_number_on_skewed_groups(spark):
    # Made-up rows: group 1 holds a third of all rows; NULL is a group too.
    rows = [(i, 1 if i % 3 == 0 else (None if i % 17 == 0 else i % 50), (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, t bigint")
    order = [F.col("t").desc(), F.col("id").asc()]
    got = rank_within(df, ["g"], order, "r", partitions=7)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == 3000
    assert got.select("id", "r").exceptAll(want.select("id", "r")).count() == 0


def test_rank_within_without_groups_numbers_densely(spark):
    df = spark.range(1, 501).select((F.col("id") * 3).alias("k"))
    got = rank_within(df, [], [F.col("k").asc()], "r", partitions=5)
    values = sorted((r.k, r.r) for r in got.collect())
    assert [r for _, r in values] == list(range(1, 501))
    assert all(k == 3 * r for k, r in values)


def test_sums_of_earlier_rows_span_partitions(spark):
    rows = [(i % 2 or None, i, i % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "g INT, o INT, v INT")
    for g, o, v, before in total_before(df, "g", [F.col("o").asc()], "v").collect():
        assert before == sum(w for h, p, w in rows if h == g and p < o)
