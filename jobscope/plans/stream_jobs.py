"""Streaming jobs over a data folder.

Each function streams one stored table of the folder, processes all
available input, and returns the job's current result. Checkpoints and
outputs go below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.plans.workspace import run_dir
from jobscope.sources.tables import load_table, table_path
from jobscope.streaming import batch_streams, page_streams, posting_streams, sinks


def table_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    return sinks.table_stream(spark, path, spark.read.parquet(path).schema)


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def keyword_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "keyword_counts_stream")
    return posting_streams.run_keyword_counts(spark, table_source(spark, data_dir, "postings"), out, ckpt)


def zone_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "zone_counts_stream")
    return posting_streams.run_zone_counts(spark, table_source(spark, data_dir, "postings"), out, ckpt)


def salary_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "salary_report_stream")
    return posting_streams.run_salary_report(spark, table_source(spark, data_dir, "postings"), out, ckpt)


def category_demand_from_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "category_demand_from_batches_stream")
    return batch_streams.run_category_demand(spark, table_source(spark, data_dir, "batch_lines"), out, ckpt)


def merge_batches_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "merge_batches_incremental")
    return batch_streams.run_merge_incremental(spark, table_source(spark, data_dir, "batch_lines"), out, ckpt)


def pages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "pages_per_hour")
    return page_streams.run_pages_per_hour(spark, table_source(spark, data_dir, "listing_pages"), out, ckpt)


def upsert_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "upsert_latest_pages")
    return page_streams.run_upsert_latest_pages(spark, table_source(spark, data_dir, "listing_pages"), out, ckpt)


def extract_postings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "extract_postings_stream")
    taxonomy = load_table(spark, data_dir, "taxonomy")
    pages = table_source(spark, data_dir, "listing_pages")
    return page_streams.run_extract_postings(spark, pages, taxonomy, out, ckpt)


def stale_listings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings due for a new crawl: not fetched for a week, or never."""
    out, ckpt = _dirs(spark, "stale_listings_stream")
    taxonomy = load_table(spark, data_dir, "taxonomy")
    return page_streams.run_stale_listings(spark, table_source(spark, data_dir, "listing_pages"), taxonomy, out, ckpt)
