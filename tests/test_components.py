"""Connected components of small graphs."""

from shoplane.functions.components import connected_components


def test_smallest_id_names_a_component_and_links_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = [(5, 4), (4, 3), (3, 9), (9, 5), (7, 7), (8, 6), (6, 8), (None, 1), (2, None), (3, 3)]
    links = spark.createDataFrame(rows, "a long, b long").mapInArrow(count, "a long, b long")
    got = sorted(tuple(r) for r in connected_components(links).collect())
    assert got == [(3, 3), (4, 3), (5, 3), (6, 6), (7, 7), (8, 6), (9, 3)]
    assert made.value == len(rows)


def test_few_links_take_few_tasks(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spark.sparkContext.setJobGroup("few links", "")
        assert {r.component for r in connected_components(links).collect()} == {0}
        tracker = spark.sparkContext.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("few links")]
        stages = {stage for job in jobs for stage in job.stageIds}
        tasks = sum(tracker.getStageInfo(stage).numTasks for stage in stages)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert tasks < 400
