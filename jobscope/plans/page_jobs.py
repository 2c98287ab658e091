"""Jobs over stored listing pages and the taxonomy of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import changes, extract, merge, quality, reports
from jobscope.plans.workspace import run_dir
from jobscope.schema import POSTING_COLUMNS
from jobscope.sources import files
from jobscope.sources.tables import load_table

# Cards that a listing page holds at most.
CARDS_PER_PAGE = 25

CARD_COLUMNS = [
    "page_id",
    "card_no",
    "job_name",
    "job_area",
    "salary_text",
    "requirement_html",
    "company_name",
    "company_html",
    "company_category",
    "company_welfare",
    "tags",
]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listing_pages")


def _taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "taxonomy")


def _all_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.explode_cards(extract.parse_pages(_pages(spark, data_dir).select("page_id", "html")))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of every stored page with its raw fields."""
    return _all_cards(spark, data_dir).select(*CARD_COLUMNS)


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary bounds and bonus label of every card that shows a salary."""
    cards = _all_cards(spark, data_dir).filter(F.col("salary_text").isNotNull())
    return extract.with_salary_range(cards).select(
        "page_id", "card_no", "salary_text", "min_salary", "max_salary", "annual_bonus"
    )


def split_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience and education labels of every card with requirement markup."""
    cards = _all_cards(spark, data_dir).filter(F.col("requirement_html").isNotNull())
    return extract.with_requirements(cards).select(
        "page_id",
        "card_no",
        "experience_requirement",
        "education_requirement",
        F.col("requirement_pieces").cast("int").alias("pieces"),
    )


def company_scale_from_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount band of every card with company markup."""
    cards = _all_cards(spark, data_dir).filter(F.col("company_html").isNotNull())
    return extract.with_company_scale(cards).select("page_id", "card_no", "company_scale")


def keywords_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored keyword string of every card."""
    return extract.with_keywords(_all_cards(spark, data_dir)).select("page_id", "card_no", "keywords")


def validate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each card yields a posting, and why not.

    Rejected cards are also written to their own table under the session's
    shared folder.
    """
    checked = extract.card_fields(_all_cards(spark, data_dir)).select(
        "page_id", "card_no", "valid", "reject_reason"
    )
    out = run_dir(spark, "validate_cards")
    checked.write.mode("overwrite").parquet(f"{out}/cards")
    result = spark.read.parquet(f"{out}/cards")
    result.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/rejects")
    return result


def listing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages 1 to 14 of every taxonomy listing."""
    return extract.listing_manifest(_taxonomy(spark, data_dir))


def label_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages with the listing, page number and labels they were crawled under."""
    manifest = extract.listing_manifest(_taxonomy(spark, data_dir))
    pages = _pages(spark, data_dir).select("page_id", "url")
    return extract.label_pages(pages, manifest).select(
        "page_id", "listing_url", "page_no", "job_category", "job_sub_category"
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies that appeared, vanished or changed between two fetches of a listing page."""
    return changes.listing_changes(_pages(spark, data_dir))


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently stored copy of every page URL."""
    return extract.latest_page_per_url(_pages(spark, data_dir).select("url", "page_id", "fetched_at"))


def _read_pages(pages: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Pages that a sequential crawler would have read, parsed and labelled.

    Only the copies that count are parsed; their HTML is looked up by id.
    """
    chosen = extract.latest_listing_pages(pages, extract.listing_manifest(taxonomy))
    html = pages.select("page_id", "html").join(chosen, "page_id")
    return extract.until_last_page(extract.parse_pages(html))


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages a sequential crawler would have read, per listing."""
    read = _read_pages(_pages(spark, data_dir), _taxonomy(spark, data_dir))
    return read.select("listing_url", "page_no", "page_id", "has_next")


def extracted_cards(pages: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Checked cards of the kept pages, labelled with their taxonomy entry.

    ``pages`` has ``page_id, url, html``.
    """
    return extract.card_fields(extract.explode_cards(_read_pages(pages, taxonomy)))


def extract_postings_to(spark: SparkSession, pages: DataFrame, taxonomy: DataFrame, out: str) -> DataFrame:
    """Extracts postings and writes them, returning the valid card rows.

    Writes ``out/cards`` (all checked cards, Parquet; it cuts the lineage so
    the parse runs once), ``out/postings`` (CSV with a 0-based row index under
    an empty header name, in page and card order) and ``out/rejects``
    (``page_id, card_no, reason``).
    """
    checked = extracted_cards(pages, taxonomy)
    keep = ["page_id", "card_no", *POSTING_COLUMNS, "valid", "reject_reason"]
    checked.select(*keep).write.mode("overwrite").parquet(f"{out}/cards")
    cards = spark.read.parquet(f"{out}/cards")
    postings = cards.filter("valid").select("page_id", "card_no", *POSTING_COLUMNS)
    rejects = cards.filter(~F.col("valid")).select("page_id", "card_no", F.col("reject_reason").alias("reason"))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    indexed = merge.with_ordered_index(postings, ["page_id", "card_no"], name="idx", per_key=CARDS_PER_PAGE)
    files.write_postings(indexed, f"{out}/postings", index_col="idx")
    return postings


def pages_to_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: stored pages to the pay-by-category report."""
    checked = extracted_cards(_pages(spark, data_dir), _taxonomy(spark, data_dir))
    return reports.salary_by_category(checked.filter("valid").select(*POSTING_COLUMNS))


def listing_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl health per listing: pages stored and kept, cards found and accepted."""
    taxonomy = _taxonomy(spark, data_dir)
    pages = _pages(spark, data_dir)
    labelled = extract.label_pages(pages.select("page_id", "url"), extract.listing_manifest(taxonomy))
    stored = labelled.groupBy("listing_url").agg(F.count_distinct("page_no").alias("stored_pages"))
    out = run_dir(spark, "listing_yield")
    _read_pages(pages, taxonomy).write.parquet(out)  # read twice below, parsed once
    kept = spark.read.parquet(out)
    valid = (
        extract.card_fields(extract.explode_cards(kept))
        .filter("valid")
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("_valid"))
    )
    kept_stats = (
        kept.select("listing_url", "page_id", "page_no", "has_next", "n_cards")
        .join(valid, "page_id", "left")
        .groupBy("listing_url")
        .agg(
            F.count(F.lit(1)).alias("kept_pages"),
            F.sum("n_cards").alias("cards"),
            F.sum(F.coalesce("_valid", F.lit(0))).alias("valid_cards"),
            F.max(F.when((F.col("page_no") == extract.MAX_PAGES) & F.col("has_next"), True)).alias("_capped"),
        )
    )
    return (
        taxonomy.select(F.col("url").alias("listing_url"))
        .join(stored, "listing_url", "left")
        .join(kept_stats, "listing_url", "left")
        .select(
            "listing_url",
            F.coalesce("stored_pages", F.lit(0)).cast("long").alias("stored_pages"),
            F.coalesce("kept_pages", F.lit(0)).cast("long").alias("kept_pages"),
            F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
            F.coalesce("valid_cards", F.lit(0)).cast("long").alias("valid_cards"),
            F.coalesce("_capped", F.lit(False)).alias("capped"),
        )
    )


def pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unfinished listing, the next page a resumed crawl must fetch."""
    taxonomy = _taxonomy(spark, data_dir)
    last = (
        _read_pages(_pages(spark, data_dir), taxonomy)
        .groupBy("listing_url")
        .agg(F.max("page_no").alias("last_page"), F.max_by("has_next", "page_no").alias("last_has_next"))
    )
    nxt = (
        F.when(F.col("last_page").isNull(), F.lit(1))
        .when(F.col("last_has_next") & (F.col("last_page") < extract.MAX_PAGES), F.col("last_page") + 1)
        .cast("int")
    )
    return (
        taxonomy.select(F.col("url").alias("listing_url"))
        .join(last, "listing_url", "left")
        .withColumn("next_page", nxt)
        .filter(F.col("next_page").isNotNull())
        .select(
            "listing_url",
            "next_page",
            F.when(F.col("next_page") == 1, F.col("listing_url"))
            .otherwise(F.concat("listing_url", F.lit("?page="), F.col("next_page").cast("string")))
            .alias("page_url"),
        )
    )


def taxonomy_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-category names that sit under more than one job category."""
    return quality.taxonomy_name_conflicts(_taxonomy(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected cards per listing and reason, to find page layouts that break extraction."""
    cards = extract.card_fields(extract.explode_cards(_read_pages(_pages(spark, data_dir), _taxonomy(spark, data_dir))))
    return (
        cards.filter(~F.col("valid"))
        .groupBy("listing_url", extract.reject_code().alias("reason"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
