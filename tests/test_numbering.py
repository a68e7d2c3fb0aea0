from pyspark.sql import functions as F

from gamepulse.operators.numbering import numbered


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000 % 50).alias("score"), "id")
    found = numbered(rows.repartition(5), [F.desc("score"), "id"], "place").orderBy("place").collect()
    assert [r.place for r in found] == list(range(1, 5001))
    assert [(r.score, r.id) for r in found] == sorted(((r.score, r.id) for r in found), key=lambda r: (-r[0], r[1]))
    assert numbered(rows.limit(0), ["id"]).count() == 0


def test_no_task_numbers_all_rows(spark):
    rows = spark.range(0, 20000, 1, 4).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = numbered(rows, ["id"])
        parts = plan.groupBy(F.floor((F.col("position") - 1) / 20000)).count().collect()
        assert [r["count"] for r in parts] == [20000]
        assert len(plan.inputFiles()) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
