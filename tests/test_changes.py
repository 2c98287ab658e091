"""Changes of vacancies between fetches and batches, outliers, chart axes and row shuffling, on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F

from jobscope.functions import html_cards
from jobscope.operators import changes, partitioning, quality, reshape
from jobscope.operators.extract import parse_pages
from jobscope.operators.partitioning import spread
from tests.oracle import assert_same_rows, duckdb_rows

DAY = [dt.datetime(2026, 3, d) for d in range(1, 9)]


def card(link: str | None, name: str, salary: str = "10-15K", tags: tuple[str, ...] = ()) -> str:
    href = "" if link is None else f' href="{link}"'
    marks = "".join(f'<span class="tag-item">{t}</span>' for t in tags)
    return f'<div class="job-primary"><div class="job-name"><a{href}>{name}</a></div><div class="job-limit"><span class="red">{salary}</span></div>{marks}</div>'


def test_listing_changes(spark):
    fetches = [
        (1, "/a", DAY[0], card("/1?x=1&amp;y", "one") + card("/2", "two") + card(None, "no link")),
        (5, "/a", DAY[1], "<p>Please verify</p>"),
        (4, "/a", DAY[2], card("/3", "three") + card("/1?x=1&amp;y", "one", "12-15K", ("a",)) + card("/3", "again")),
        (6, "/a", DAY[2], card("/1?x=1&amp;y", "one", "12-15K", ("a",)) + card("/3", "three")),
        (7, "/b", DAY[3], card("/1", "one")),
    ]
    pages = spark.createDataFrame(fetches, "page_id long, url string, fetched_at timestamp, html string")
    got = {(r.page_id, r.previous_page_id, r.vacancy, r.change, tuple(r.changed_fields)) for r in changes.listing_changes(pages).collect()}
    assert got == {(4, 1, "/1?x=1&y", "changed", ("salary_text", "tags")), (4, 1, "/2", "vanished", ()), (4, 1, "/3", "appeared", ())}


def test_pay_changes(spark):
    header = "company_name,job_name,job_area,min_salary,max_salary,experience_requirement"
    files = {
        1: (DAY[0], ["f,n,a,10,20,", "f,n,a,8,15,", "f,other,a,1,2,"]),
        2: (DAY[3], ["f,n,a,9,21,x", "f,n,a,10,21,"]),
        3: (DAY[1], ["f,n,a,8,20,", "f,n,a,8,20,", "f,n,a,,20,", ",n,a,1,2,"]),
    }
    lines = [(b, at, i, line) for b, (at, rows) in files.items() for i, line in enumerate([header, *rows])]
    found = changes.pay_changes(spark.createDataFrame(lines, "batch_id long, saved_at timestamp, line_no int, line string"))
    assert [tuple(r)[1:] for r in found.collect()] == [("n", "a", None, None, DAY[1], DAY[3], 8, 20, 10, 21, 1.5)]


def test_salary_outliers_match_sql(spark, data_root):
    for part in ("odd", "sf0.001"):
        data_dir = os.path.join(data_root, part)
        got = quality.salary_outliers(spark.read.parquet(os.path.join(data_dir, "postings.parquet"))).collect()
        assert_same_rows(got, duckdb_rows(data_dir, quality.SALARY_OUTLIERS_SQL, ["postings"]), ordered=False)


def test_scale_axis_orders_by_first_label(spark):
    rows = [("b", "20-99", 1), ("a", "500-999", 1), ("a", "100-499", 2), ("c", "0-20", 9), (None, None, 1), ("b", "0-20", 1)]
    report = spark.createDataFrame(rows, "experience_requirement string, company_scale string, count long")
    axis = reshape.scale_axis(report).orderBy("position").collect()
    assert [tuple(r) for r in axis] == [(None, 0), ("100-499", 1), ("500-999", 2), ("0-20", 3), ("20-99", 4)]


def test_pages_in_many_files_are_not_moved(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("page_id"), F.lit("<p>").alias("html"))
    for files in (1, spark.sparkContext.defaultParallelism):
        path = str(tmp_path / str(files))
        rows.repartition(files).write.parquet(path)
        stored = spread(spark.read.parquet(path), "page_id")
        assert ("Exchange" in stored._jdf.queryExecution().executedPlan().toString()) == (files == 1)


def test_more_pages_make_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    files = spark.sparkContext.defaultParallelism
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.lit("<div class='job-primary'>").alias("html"), F.lit("/a/").alias("url"))
    pages.repartition(files).write.parquet(str(tmp_path / "pages"))
    parsed = parse_pages(spark.read.parquet(str(tmp_path / "pages")))
    tasks = parsed.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 90 and max(r["count"] for r in tasks) < 40
    assert parsed.filter("n_cards = 1 and url = '/a/'").count() == 1000


def test_cards_are_handed_on_before_many_pages_are_parsed():
    batch = pa.RecordBatch.from_pydict({"page_id": [*range(250)], "html": ["<i class=job-primary>"] * 250})
    parts = [*html_cards.parse_arrow_batches(iter([batch]))]
    assert [p.num_rows for p in parts] == [100, 100, 50]
    assert [i for p in parts for i in p.column("page_id").to_pylist()] == [*range(250)]


def test_pages_chosen_by_a_join_are_dealt_out_too(spark, tmp_path):
    ids = spark.range(20_000).select(F.col("id").alias("page_id"))
    ids.withColumn("html", F.lit("<div class='job-primary'>")).repartition(1).write.parquet(str(tmp_path / "pages"))
    chosen = ids.hint("merge").withColumn("listing_url", F.lit("/a/"))
    pages = spark.read.parquet(str(tmp_path / "pages")).join(chosen, "page_id")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        tasks = parse_pages(pages).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(tasks) == 20 and max(r["count"] for r in tasks) < 1_200
