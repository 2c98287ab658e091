"""Splitting a wide table by a list of ids."""

from pyspark.sql import functions as F

from jobscope.llm.lookup import split_by_ids


def test_listed_rows_are_split_off_without_moving_the_table(spark):
    rows = spark.range(20_000).select((F.col("id") - 10_000).alias("doc_id"), F.lit("text").alias("text"))
    rows = rows.unionByName(spark.createDataFrame([(None, "no id"), (7, "again")], "doc_id long, text string"))
    ids = rows.filter("doc_id % 7 = 0").select("doc_id")
    listed, others = split_by_ids(rows, ids)
    assert listed.join(ids.distinct(), "doc_id", "left_semi").count() == ids.count()  # repeated ids too
    assert others.join(ids, "doc_id", "left_semi").count() == 0
    assert listed.count() + others.count() == 20_002
    assert listed.count() < ids.count() + 20


def test_rows_that_are_not_listed_are_not_shuffled(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    _, others = split_by_ids(docs, docs.filter("doc_id % 10 = 0"))
    plan = others._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_ids(spark):
    rows = spark.range(10).withColumnRenamed("id", "doc_id")
    listed, others = split_by_ids(rows, rows.filter("doc_id < 0"))
    assert (listed.count(), others.count()) == (0, 10)
