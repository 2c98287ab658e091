"""Streaming jobs: input arrives in several files, the job stops and restarts,
and the final result equals the batch job on the whole table."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from jobscope.operators import extract, reports
from jobscope.plans import page_jobs
from jobscope.streaming import batch_streams, page_streams, posting_streams, sinks


def _stage(spark, df, key: str, parts: int) -> tuple[str, list[str]]:
    """Splits a table into ``parts`` Parquet folders by ranges of ``key``."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    staged = os.path.join(root, "staged")
    df.repartitionByRange(parts, key).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return staged, files


def _feed(src_dir: str, staged: str, files: list[str]) -> None:
    """Files arrive in key order: each gets a later modification time."""
    for f in files:
        target = os.path.join(src_dir, f)
        os.link(os.path.join(staged, f), target)
        stamp = 1_700_000_000 + int(f.split("-")[1]) * 10
        os.utime(target, (stamp, stamp))


def _run_in_two_halves(spark, df, key, start):
    """Runs ``start(stream, out, checkpoint)`` on the first half of the files, then
    again (a restart from the same checkpoint) after the rest arrive."""
    staged, files = _stage(spark, df, key, 6)
    src = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _feed(src, staged, files[:3])
    stream = sinks.table_stream(spark, src, df.schema, max_files=1)
    start(stream, out, ckpt)
    _feed(src, staged, files[3:])
    stream = sinks.table_stream(spark, src, df.schema, max_files=2)
    return start(stream, out, ckpt)


def _rows(df, order):
    return sorted((tuple(r) for r in df.select(*order).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_keyword_and_zone_counts_survive_restart(spark, data_root):
    postings = spark.read.parquet(os.path.join(data_root, "odd", "postings.parquet"))
    got = _run_in_two_halves(
        spark, postings, "idx", lambda s, o, c: posting_streams.run_keyword_counts(spark, s, o, c)
    )
    assert _rows(got, ["keyword", "count"]) == _rows(reports.keyword_popularity(postings), ["keyword", "count"])
    got = _run_in_two_halves(spark, postings, "idx", lambda s, o, c: posting_streams.run_zone_counts(spark, s, o, c))
    assert _rows(got, ["area", "count"]) == _rows(reports.postings_by_zone(postings), ["area", "count"])


def test_salary_report_stream_equals_batch(spark, data_root):
    postings = spark.read.parquet(os.path.join(data_root, "odd", "postings.parquet"))
    got = _run_in_two_halves(spark, postings, "idx", lambda s, o, c: posting_streams.run_salary_report(spark, s, o, c))
    cols = ["job_category", "min_salary_average", "max_salary_average", "year_salary_average"]
    assert [tuple(r) for r in got.select(*cols).collect()] == [
        tuple(r) for r in reports.salary_by_category(postings).select(*cols).collect()
    ]


def test_spans_cover_all_epochs_and_stay_few():
    for epochs in range(600):
        spans = sinks.live_spans(epochs)
        assert [e for a, b in spans for e in range(a, b)] == list(range(epochs))
        assert len(spans) <= 7 * 4
    assert sinks.live_spans(19) == [(0, 8), (8, 16), (16, 17), (17, 18), (18, 19)]


def test_latest_rows_survive_merges_and_replays(spark):
    folder = tempfile.mkdtemp(prefix="latest-")
    schema = "k STRING, at BIGINT, v STRING"
    expected = {}
    for epoch in range(10):
        rows = [("same", epoch, f"v{epoch}"), (None, -epoch, f"n{epoch}"), (f"k{epoch}", 0, "own")]
        batch = spark.createDataFrame(rows, schema)
        if epoch in (7, 9):  # a stop after the rows were written, before the epoch was marked as done
            first, end = sinks.live_spans(epoch + 1)[-1]
            batch.limit(1).write.parquet(f"{folder}/rows/span={first}-{end}")
        sinks.append_latest(batch, folder, epoch, ["k"], "at")
        sinks.append_latest(batch.limit(0), folder, epoch, ["k"], "at")  # already applied: changes nothing
        expected |= {"same": f"v{epoch}", f"k{epoch}": "own"}
    expected[None] = "n0"
    assert {r.k: r.v for r in sinks.read_latest(spark, folder, schema, ["k"], "at").collect()} == expected
    # The first eight epochs lie in one span: reading doesn't need their own files.
    assert sinks.live_spans(sinks.epochs_done(spark, folder)) == [(0, 8), (8, 9), (9, 10)]


def test_page_log_reads_only_touched_buckets(spark):
    folder = tempfile.mkdtemp(prefix="buckets-")
    schema = "k STRING, at BIGINT, bucket INT"
    sinks.append_latest(spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], schema), folder, 0, ["k"], "at", "bucket")
    for part in glob.glob(f"{folder}/rows/*/bucket=1/*.parquet"):
        with open(part, "wb") as file:  # made unreadable for the test: opening it would fail
            file.write(b"not a table")
    read = sinks.read_latest(spark, folder, schema, ["k"], "at", F.col("bucket").isin([2]))
    assert [r.k for r in read.collect()] == ["b"]


def test_page_store_and_streaming_extraction(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    pages = spark.read.parquet(os.path.join(data_dir, "listing_pages.parquet"))
    taxonomy = spark.read.parquet(os.path.join(data_dir, "taxonomy.parquet"))
    store = _run_in_two_halves(
        spark, pages, "page_id", lambda s, o, c: page_streams.run_upsert_latest_pages(spark, s, o, c)
    )
    latest = page_jobs.latest_page_per_url(spark, data_dir)
    assert _rows(store, ["url", "page_id"]) == _rows(latest, ["url", "page_id"])
    got = _run_in_two_halves(
        spark, pages, "page_id", lambda s, o, c: page_streams.run_extract_postings(spark, s, taxonomy, o, c)
    )
    expected = page_jobs.extracted_cards(pages, taxonomy).filter("valid")
    cols = got.columns
    assert _rows(got, cols) == _rows(expected.select(*cols), cols)


def test_pages_per_hour(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    pages = spark.read.parquet(os.path.join(data_dir, "listing_pages.parquet"))
    got = _run_in_two_halves(spark, pages, "page_id", lambda s, o, c: page_streams.run_pages_per_hour(spark, s, o, c))
    parsed = page_jobs.extract.parse_pages(pages).select("page_id", "n_cards")
    expected = (
        pages.join(parsed, "page_id")
        .groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("n_cards").cast("long").alias("cards"))
    )
    assert _rows(got, ["window_start", "pages", "cards"]) == _rows(expected, ["window_start", "pages", "cards"])


def test_stale_listings(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    taxonomy = spark.createDataFrame([(u, "n", "t") for u in ("/a/", "/b/", "/c/", "/d/")], "url string, name string, type string")
    fetches = [
        (1, "/a/", at(1)), (2, "/b/?page=2", at(3)), (3, "/c/", at(2)), (4, "/a/?page=15", at(9)), (5, "/c/?page=3", at(9)),
        (6, "/b/", at(1)), (7, "http://elsewhere/a/", at(10)), (8, "/c/", at(4)),
    ]
    pages = spark.createDataFrame(fetches, "page_id long, url string, fetched_at timestamp")
    run = lambda s, o, c: page_streams.run_stale_listings(spark, s, taxonomy, o, c)
    # /b/ was fetched exactly seven days before the latest page, so it isn't due yet.
    assert _rows(_run_in_two_halves(spark, pages, "page_id", run), ["listing_url", "last_fetched_at"]) == [("/a/", at(1)), ("/d/", None)]


def test_merge_log_stays_in_few_folders(spark):
    out = tempfile.mkdtemp(prefix="merge-log-")
    for epoch in range(10):
        lines = [(epoch, no, line) for no, line in enumerate(["job_name", *["x"] * (epoch % 3)])]
        batch_streams.append_batches(spark, spark.createDataFrame(lines, "batch_id long, line_no int, line string"), out, epoch)
    assert sinks.live_spans(sinks.epochs_done(spark, f"{out}/applied")) == [(0, 8), (8, 9), (9, 10)]
    merged = batch_streams.read_merged(spark, out).orderBy("row_index").collect()
    assert [(r.row_index, r.batch_id) for r in merged] == list(enumerate([1, 2, 2, 4, 5, 5, 7, 8, 8]))


def test_pages_of_one_file_are_counted_in_many_tasks(spark, tmp_path):
    pages = spark.range(2000).select(
        F.col("id").alias("page_id"), F.timestamp_seconds("id").alias("fetched_at"), F.lit("<div class='job-primary'>").alias("html")
    )
    pages.repartition(1).write.parquet(str(tmp_path / "pages"))
    stream = spark.readStream.schema(pages.schema).parquet(str(tmp_path / "pages"))
    tasks = []

    def note(batch, epoch_id):
        tasks.extend(batch.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("n_cards").alias("cards")).collect())

    sinks.run_batches(extract.count_cards(stream), note, str(tmp_path / "checkpoint"))
    assert sum(r.cards for r in tasks) == 2000
    assert len(tasks) > 8 and max(r.n for r in tasks) < 500
