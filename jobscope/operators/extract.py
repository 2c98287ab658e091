"""From stored listing pages to validated posting records.

Pages are chosen before they are parsed: ids and URLs alone tell which stored
copy of a listing page counts, so stale copies and foreign pages never reach
the parser. The parsed pages of a listing are then cut off where a sequential
crawler would have stopped. Card fields are parsed with Spark expressions.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions import html_cards, salary
from jobscope.operators.partitioning import spread

# Pages a crawler reads per listing.
MAX_PAGES = 14

CARD_TYPE = T.StructType(
    [
        T.StructField("card_no", T.IntegerType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("job_area", T.StringType()),
        T.StructField("salary_text", T.StringType()),
        T.StructField("requirement_html", T.StringType()),
        T.StructField("requirement_parts", T.ArrayType(T.StringType())),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_html", T.StringType()),
        T.StructField("company_parts", T.ArrayType(T.StringType())),
        T.StructField("company_category", T.StringType()),
        T.StructField("company_welfare", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("job_link", T.StringType()),
    ]
)

PARSED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("has_next", T.BooleanType()),
        T.StructField("n_cards", T.IntegerType()),
        T.StructField("cards", T.ArrayType(CARD_TYPE)),
    ]
)

def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, has_next, n_cards, cards`` and the other columns of ``pages``.

    ``pages`` needs ``page_id`` and ``html``. This is the only Python stage of
    extraction; pages are first dealt out evenly over the tasks. The
    parser module is shipped to the Python workers with the task, so workers
    need no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(html_cards)
    others = [field for field in pages.schema if field.name not in ("page_id", "html")]
    schema = T.StructType([*PARSED_PAGE_SCHEMA, *others])
    return spread(pages, "page_id").mapInArrow(html_cards.parse_arrow_batches, schema)


def count_cards(pages: DataFrame) -> DataFrame:
    """``page_id, fetched_at, n_cards`` for every page (batch or streaming input)."""
    cloudpickle.register_pickle_by_value(html_cards)
    fetched = pages.select("page_id", F.unix_micros("fetched_at").alias("ts"), "html")
    counted = spread(fetched, "page_id").mapInArrow(
        html_cards.count_arrow_batches, "page_id BIGINT, ts BIGINT, n_cards INT"
    )
    return counted.select("page_id", F.timestamp_micros("ts").alias("fetched_at"), "n_cards")


def listing_manifest(taxonomy: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Every page a crawl may read: pages 1..max_pages of each taxonomy URL.

    Page 1 is the listing URL itself; page N adds ``?page=N``.
    """
    return (
        taxonomy.select(
            F.col("url").alias("listing_url"),
            F.col("type").alias("job_category"),
            F.col("name").alias("job_sub_category"),
            F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page_no"),
        )
        .withColumn(
            "page_url",
            F.when(F.col("page_no") == 1, F.col("listing_url")).otherwise(
                F.concat(F.col("listing_url"), F.lit("?page="), F.col("page_no").cast("string"))
            ),
        )
        .select("page_url", "listing_url", "page_no", "job_category", "job_sub_category")
    )


def label_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attaches listing, page number and labels to pages whose URL is in the manifest.

    The URL must match exactly; repeated URLs give one row per stored page.
    Extra columns of ``pages`` are kept.
    """
    return pages.join(manifest, pages["url"] == manifest["page_url"], "inner").drop("page_url")


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """One row per URL: the highest ``page_id`` (arrival order) and its ``fetched_at``."""
    return pages.groupBy("url").agg(
        F.max("page_id").alias("page_id"),
        F.max_by("fetched_at", "page_id").alias("fetched_at"),
    )


def reachable_pages(labelled: DataFrame) -> DataFrame:
    """Pages a sequential crawler would have read.

    ``labelled`` has ``page_id, listing_url, page_no, has_next`` (plus labels).
    The latest copy of each page number is used. Page N of a listing is kept
    when pages 1..N are all present and pages 1..N-1 all have an enabled
    "next" control. The window holds at most ``MAX_PAGES`` rows per listing.
    """
    label_cols = [c for c in ("job_category", "job_sub_category") if c in labelled.columns]
    latest = labelled.groupBy("listing_url", "page_no", *label_cols).agg(
        F.max("page_id").alias("page_id"),
        F.max_by("has_next", "page_id").alias("has_next"),
    )
    return until_last_page(latest)


def latest_listing_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """The copy that counts of every listing page: its highest ``page_id``, with listing, page number and labels."""
    labels = ["listing_url", "page_no", "job_category", "job_sub_category"]
    return label_pages(pages.select("page_id", "url"), manifest).groupBy(*labels).agg(F.max("page_id").alias("page_id"))


def until_last_page(latest: DataFrame) -> DataFrame:
    """Rows of each listing up to its first missing page or disabled "next"; one row per page number."""
    w = Window.partitionBy("listing_url").orderBy("page_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        latest.withColumn("_rn", F.row_number().over(w))
        .withColumn("_all_next", F.coalesce(F.bool_and("has_next").over(before), F.lit(True)))
        .filter((F.col("_rn") == F.col("page_no")) & F.col("_all_next"))
        .drop("_rn", "_all_next")
    )


def explode_cards(parsed: DataFrame) -> DataFrame:
    """One row per card of the parsed pages, with its raw fields.

    Page columns other than the parse results (such as labels) are kept.
    """
    page_cols = [c for c in parsed.columns if c not in ("cards", "has_next", "n_cards")]
    return parsed.select(*page_cols, F.explode("cards").alias("c")).select(*page_cols, "c.*")


def with_salary_range(cards: DataFrame) -> DataFrame:
    """Adds ``min_salary, max_salary, annual_bonus`` parsed from ``salary_text``."""
    parts = salary.salary_text_parts(F.col("salary_text"))
    return cards.select("*", *[v.alias(k) for k, v in parts.items()])


def with_requirements(cards: DataFrame) -> DataFrame:
    """Adds experience (piece 1) and education (piece 2) of the requirement markup."""
    parts = F.col("requirement_parts")
    return cards.withColumns(
        {
            "experience_requirement": F.get(parts, 0),
            "education_requirement": F.get(parts, 1),
            "requirement_pieces": F.size(parts),
        }
    )


def with_company_scale(cards: DataFrame) -> DataFrame:
    """Adds the headcount band: the last piece of the company markup."""
    return cards.withColumn("company_scale", F.try_element_at(F.col("company_parts"), F.lit(-1)))


def with_keywords(cards: DataFrame) -> DataFrame:
    """Adds the stored keyword string: every tag prefixed by ``#``, in page order."""
    return cards.withColumn(
        "keywords", F.array_join(F.transform("tags", lambda t: F.concat(F.lit("#"), t)), "")
    )


# Required elements, in the order their absence is reported.
REQUIRED_ELEMENTS = [
    ("job_name", "missing .job-name a"),
    ("job_area", "missing .job-area"),
    ("salary_text", "missing .job-limit .red"),
    ("requirement_html", "missing .job-limit.clearfix > p"),
    ("company_name", "missing .company-text .name a"),
    ("company_html", "missing .company-text > p"),
    ("company_category", "missing .company-text .false-link"),
    ("company_welfare", "missing .info-desc"),
]


def reject_reason() -> Column:
    """First failing check of a card, or null when the card yields a posting."""
    out = None
    for col, reason in REQUIRED_ELEMENTS:
        cond = F.col(col).isNull()
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    out = out.when(F.col("min_salary").isNull() | F.col("max_salary").isNull(), F.lit("salary is not two integers"))
    return out.when(F.size("requirement_parts") < 2, F.lit("requirements have fewer than two pieces"))


def reject_code() -> Column:
    """Short name of the first thing that a card lacks, in the order of the page; null for a valid card."""
    lacks = {
        "job_name": F.col("job_name").isNull(),
        "job_area": F.col("job_area").isNull(),
        "salary_missing": F.col("salary_text").isNull(),
        "salary_unreadable": F.col("min_salary").isNull() | F.col("max_salary").isNull(),
        "requirements_missing": F.col("requirement_html").isNull(),
        "requirements_incomplete": F.size("requirement_parts") < 2,
        "company_name": F.col("company_name").isNull(),
        "company_markup": F.col("company_html").isNull(),
        "company_category": F.col("company_category").isNull(),
        "company_welfare": F.col("company_welfare").isNull(),
    }
    return F.coalesce(*[F.when(cond, F.lit(code)) for code, cond in lacks.items()])


def card_fields(cards: DataFrame) -> DataFrame:
    """All derived card fields plus ``valid`` and ``reject_reason``."""
    return (
        cards.transform(with_salary_range)
        .transform(with_requirements)
        .transform(with_company_scale)
        .transform(with_keywords)
        .withColumn("reject_reason", reject_reason())
        .withColumn("valid", F.col("reject_reason").isNull())
    )
