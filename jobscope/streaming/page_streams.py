"""Streaming jobs over arriving listing pages.

* ``pages_per_hour``: event-time windows with a three-day watermark.
* ``upsert_latest_pages``: a page store keyed by URL; a micro-batch adds its
  own pages, and spans of the store are merged now and then.
* ``extract_postings``: pages are parsed once when they arrive and kept by
  URL. Each micro-batch re-derives the kept pages and checked cards of only
  the listings it touched and reads only their buckets of the page log. A
  later page that replaces or extends a listing is reflected.
* ``stale_listings``: the latest fetch of every listing is running state; the
  listings due for a new crawl follow from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import extract
from jobscope.schema import POSTING_COLUMNS
from jobscope.streaming import sinks


def pages_per_hour(pages_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Pages and job cards per hour of fetch time; rows up to ``lateness`` late count."""
    return (
        extract.count_cards(pages_stream)
        .withWatermark("fetched_at", lateness)
        .groupBy(F.window("fetched_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("n_cards").cast("long").alias("cards"))
        .select(F.col("w.start").alias("window_start"), "pages", "cards")
    )


def run_pages_per_hour(spark: SparkSession, pages_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    sinks.run_update_log(pages_per_hour(pages_stream), out, checkpoint, ["window_start"])
    return sinks.read_updates(spark, out, "window_start TIMESTAMP, pages BIGINT, cards BIGINT", ["window_start"])


# ---------------------------------------------------------------------------
# Page store


STORE_SCHEMA = "url STRING, page_id BIGINT, fetched_at TIMESTAMP, html STRING"


def upsert_pages(batch: DataFrame, store: str, epoch_id: int) -> None:
    """Adds one batch of pages to the store.

    A URL keeps the row with the highest ``page_id`` whichever order rows are
    applied in; re-applying a batch changes nothing.
    """
    sinks.append_latest(batch.select("url", "page_id", "fetched_at", "html"), store, epoch_id, ["url"], "page_id")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return sinks.read_latest(spark, store, STORE_SCHEMA, ["url"], "page_id")


def run_upsert_latest_pages(spark: SparkSession, pages_stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    sinks.run_batches(pages_stream, lambda b, e: upsert_pages(b, store, e), checkpoint)
    return read_store(spark, store)


# ---------------------------------------------------------------------------
# Extraction

#: The page log is stored by listing in so many buckets.
LISTING_BUCKETS = 256

PAGE_LOG_SCHEMA = (
    "url STRING, page_id BIGINT, listing_url STRING, page_no INT, has_next BOOLEAN, "
    f"cards ARRAY<{extract.CARD_TYPE.simpleString()}>, bucket INT"
)

CARD_COLUMNS = ["page_id", "card_no", *POSTING_COLUMNS, "valid", "reject_reason"]
CARD_LOG_SCHEMA = (
    "listing_url STRING, epoch BIGINT, checked ARRAY<STRUCT<page_id: BIGINT, card_no: INT, "
    + ", ".join(f"{c}: {'INT' if c in ('min_salary', 'max_salary') else 'STRING'}" for c in POSTING_COLUMNS)
    + ", valid: BOOLEAN, reject_reason: STRING>>"
)


def extract_batch(spark: SparkSession, batch: DataFrame, taxonomy: DataFrame, out: str, epoch_id: int) -> None:
    """Processes one micro-batch of pages for streaming extraction."""
    manifest = extract.listing_manifest(taxonomy)
    bucket = F.pmod(F.xxhash64("listing_url"), F.lit(LISTING_BUCKETS)).cast("int").alias("bucket")
    labelled = extract.label_pages(extract.parse_pages(batch.select("page_id", "url", "html")), manifest)
    sinks.append_latest(
        labelled.select("url", "page_id", "listing_url", "page_no", "has_next", "cards", bucket),
        f"{out}/pages", epoch_id, ["url"], "page_id", "bucket",
    )
    touched = extract.label_pages(batch.select("url"), manifest).select("listing_url", bucket).distinct()
    buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
    pages = sinks.read_latest(
        spark, f"{out}/pages", PAGE_LOG_SCHEMA, ["url"], "page_id", F.col("bucket").isin(buckets)
    ).join(touched.select("listing_url"), "listing_url")
    # A listing has few pages and a page few cards, so the cards of a listing fit in a row.
    labels = manifest.select("listing_url", "job_category", "job_sub_category").distinct()
    cards = extract.explode_cards(extract.until_last_page(pages).select("page_id", "listing_url", "cards").join(labels, "listing_url"))
    checked = (
        extract.card_fields(cards).groupBy("listing_url").agg(F.collect_list(F.struct(*CARD_COLUMNS)).alias("checked"))
    )
    # A listing that has lost its cards gets a row too: it replaces the earlier one.
    current = touched.select("listing_url", F.lit(epoch_id).cast("long").alias("epoch")).join(checked, "listing_url", "left")
    sinks.append_latest(current, f"{out}/cards", epoch_id, ["listing_url"], "epoch")


def current_cards(spark: SparkSession, out: str) -> DataFrame:
    """Checked cards of every listing as of the last micro-batch that touched it."""
    latest = sinks.read_latest(spark, f"{out}/cards", CARD_LOG_SCHEMA, ["listing_url"], "epoch")
    return latest.select("listing_url", F.inline("checked"))


def run_extract_postings(
    spark: SparkSession, pages_stream: DataFrame, taxonomy: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Processes the available pages; returns the current postings (valid cards).

    Rejected cards are available from ``current_cards(...).filter(~valid)``.
    """
    sinks.run_batches(pages_stream, lambda b, e: extract_batch(spark, b, taxonomy, out, e), checkpoint)
    return current_cards(spark, out).filter("valid").select("page_id", "card_no", *POSTING_COLUMNS)


# ---------------------------------------------------------------------------
# Listings due for a new crawl


def latest_fetches(pages_stream: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Latest fetch per listing; pages outside the taxonomy share a null listing, since they tell the time too."""
    manifest = extract.listing_manifest(taxonomy).select("page_url", "listing_url")
    labelled = pages_stream.select("url", "fetched_at").join(manifest, F.col("url") == F.col("page_url"), "left")
    return labelled.groupBy("listing_url").agg(F.max("fetched_at").alias("last_fetched_at"))


def stale_listings(latest: DataFrame, taxonomy: DataFrame, days: int = 7) -> DataFrame:
    """Listings never fetched, or last fetched over ``days`` times 24 hours before the latest fetch of all."""
    now = latest.agg(F.max(F.unix_micros("last_fetched_at"))).scalar()
    listings = taxonomy.select(F.col("url").alias("listing_url")).distinct().join(latest, "listing_url", "left")
    age = now - F.unix_micros("last_fetched_at")
    due = F.col("last_fetched_at").isNull() | (age > days * 24 * 3_600_000_000)
    return listings.filter(due).select("listing_url", "last_fetched_at")


def run_stale_listings(
    spark: SparkSession, pages_stream: DataFrame, taxonomy: DataFrame, out: str, checkpoint: str, days: int = 7
) -> DataFrame:
    """Processes the available pages; returns the listings due for a new crawl."""
    sinks.run_update_log(latest_fetches(pages_stream, taxonomy), out, checkpoint, ["listing_url"])
    latest = sinks.read_updates(spark, out, "listing_url STRING, last_fetched_at TIMESTAMP", ["listing_url"])
    return stale_listings(latest, taxonomy, days)
