"""Files written by other tools, saved reports, page selection, numbering and page markup, on hand-written rows."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from jobscope.functions import html_cards
from jobscope.operators import extract, reports
from jobscope.plans import page_jobs, stream_jobs
from jobscope.sources import files
from tests.oracle import assert_same_rows, duckdb_rows

CARD = (
    '<div class="job-primary"><div class="job-name"><a href=/job/1/>Title</a></div><span class="job-area">A·B·C</span>'
    '<div class="job-limit clearfix"><span class="red">10-15K</span><p>1-3年<em class="vline"/>本科</div>'
    '<div class="company-text"><div class="name"><a href="x"/>Firm</a></div><p><a class="false-link">IT</a><em class="vline"></em>20-99人<p>more</div>'
    '<div class="info-desc">tea</div></div>'
)


def parsed(spark, html):
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    return extract.card_fields(extract.explode_cards(extract.parse_pages(pages))).collect()


def csv_records(text: str) -> list[str]:
    """The records of a CSV text, read character by character; its last line break ends a record in any case."""
    records, start, i, field_start = [], 0, 0, True
    while i < len(text):
        if field_start and text[i] == '"':
            i += 1
            while i < len(text) and (text[i] != '"' or text[i + 1 : i + 2] == '"'):
                i += 2 if text[i] == '"' else 1
            i, field_start = i + 1, False
            continue
        field_start = text[i] in ",\n"
        if text[i] == "\n":
            records.append(text[start:i])
            start = i + 1
        i += 1
    return records + ([text[start:].removesuffix("\n")] if start < len(text) else [])


def test_files_read_in_many_splits_have_the_same_records(spark):
    rng = random.Random(17)
    folder = tempfile.mkdtemp(prefix="csv-")
    want = []
    for f in range(60):
        # Deliberately broken text made up for the test.
        text = "".join(rng.choice('"",,\n\nab ') for _ in range(rng.randrange(1, 200)))
        path = os.path.join(folder, f"{f}.csv")
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
        want += [(f"{f}.csv", i, record) for i, record in enumerate(csv_records(text))]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40b")
    try:
        got = files.read_batch_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((os.path.basename(r.batch_id), r.line_no, r.line) for r in got) == sorted(want)


def test_saved_reports_keep_empty_and_null_labels(spark):
    folder = tempfile.mkdtemp(prefix="report-") + "/r"
    report = spark.createDataFrame([("", 3), (None, 2), ("b,\"c\"", 1)], "label string, count long").coalesce(1)
    files.write_report(report, folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    assert files.read_report(spark, folder, report.schema).collect() == report.collect()


def test_markup_that_browsers_accept(spark):
    card, = parsed(spark, CARD)
    assert (card.job_name, card.company_name, card.company_scale, card.valid) == ("Title", "Firm", "20-99人", True)
    inner = CARD.replace('<div class="info-desc">tea</div></div>', CARD + '<div class="info-desc">late</div></div>')
    assert [c.company_welfare for c in parsed(spark, inner)] == ["late", "tea"]
    assert html_cards._class_tokens(' title="no class=next here"') == frozenset()


@pytest.mark.parametrize(
    ("cut", "reason"),
    [("job-name", "job_name"), ("job-area", "job_area"), ("red", "salary_missing"), ("false-link", "company_category"), ("info-desc", "company_welfare")],
)
def test_each_missing_element_rejects(spark, cut, reason):
    pages = spark.createDataFrame([(1, CARD.replace(cut, "other"))], "page_id long, html string")
    cards = extract.card_fields(extract.explode_cards(extract.parse_pages(pages)))
    assert [tuple(r) for r in cards.select("valid", extract.reject_code()).collect()] == [(False, reason)]


def test_only_pages_that_count_are_parsed(spark, monkeypatch):
    taxonomy = spark.createDataFrame([("/c1-p1/", "sub", "dev")], "url string, name string, type string")
    more = '<a class="next">'
    rows = [(1, "/c1-p1/", "stale"), (2, "/c1-p1/", CARD + more), (3, "x/c1-p1/", CARD), (4, "/c1-p1/?page=2", CARD), (5, "/c1-p1/?page=3", CARD)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    seen = []
    parse = extract.parse_pages
    monkeypatch.setattr(extract, "parse_pages", lambda html: seen.extend(r.page_id for r in html.collect()) or parse(html))
    cards = page_jobs.extracted_cards(pages, taxonomy).collect()
    assert sorted(seen) == [2, 4, 5]
    assert sorted((r.page_id, r.job_category) for r in cards) == [(2, "dev"), (4, "dev")]


def test_streams_read_tables_stored_as_folders(spark, small_dir):
    whole = stream_jobs.keyword_counts_stream(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="table-")
    spark.read.parquet(f"{small_dir}/postings.parquet").repartition(3).write.parquet(f"{folder}/postings.parquet")
    assert sorted(stream_jobs.keyword_counts_stream(spark, folder).collect()) == sorted(whole.collect())


def test_city_and_employer_reports_match_sql(spark, small_dir):
    postings = spark.read.parquet(f"{small_dir}/postings.parquet")
    for build, sql in ((reports.salary_by_city_category, reports.SALARY_BY_CITY_CATEGORY_SQL), (reports.employer_profile, reports.EMPLOYER_PROFILE_SQL)):
        assert_same_rows(build(postings).collect(), duckdb_rows(small_dir, sql, ["postings"]))


def test_rejected_cards_add_up_with_the_yield(spark, small_dir):
    rejected = {r.listing_url: r.n for r in page_jobs.reject_reasons(spark, small_dir).groupBy("listing_url").agg(F.sum("rejected").alias("n")).collect()}
    listing = page_jobs.listing_yield(spark, small_dir).collect()
    assert {r.listing_url: r.cards - r.valid_cards for r in listing if r.cards > r.valid_cards} == rejected
    unfinished = {r.listing_url for r in page_jobs.pages_to_fetch(spark, small_dir).collect()}
    assert {r.listing_url for r in listing if not r.kept_pages or r.kept_pages == 14} & unfinished == {r.listing_url for r in listing if not r.kept_pages}
