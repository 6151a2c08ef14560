from __future__ import annotations

from pyspark.sql import functions as F

from harborlens.llm.skew import join_groups


def test_large_groups_join_like_the_others(spark):
    """One key holds most rows; keys without a group, groups without rows and null keys join nothing."""
    rows = spark.range(9000).select("id", F.when(F.col("id") % 3 > 0, F.lit(0)).otherwise(F.col("id") % 2000).cast("long").alias("key"))
    rows = rows.union(spark.createDataFrame([(-1, None), (-2, 5000)], "id long, key long"))
    groups = rows.where("key < 5000").groupBy("key").agg(F.count("*").alias("n"))
    groups = groups.union(spark.createDataFrame([(6000, 1)], "key long, n long"))

    joined = join_groups(rows, groups, ["key"], "n", rows.count())

    assert sorted(joined.collect()) == sorted(rows.join(groups, "key").select(*joined.columns).collect())


def test_empty_tables(spark):
    rows, groups = spark.createDataFrame([], "id long, key long"), spark.createDataFrame([], "key long, n long")
    assert join_groups(rows, groups, ["key"], "n", 0).collect() == []
