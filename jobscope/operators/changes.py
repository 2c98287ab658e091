"""What changed: vacancies on a listing page from fetch to fetch, and their pay from batch to batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.batches import batch_headers, read_batches
from jobscope.operators.extract import parse_pages

#: What a job card says about its vacancy, by name.
CARD_FACTS = {
    "company_category": lambda c: c["company_category"],
    "company_name": lambda c: c["company_name"],
    "company_scale": lambda c: F.try_element_at(c["company_parts"], F.lit(-1)),
    "company_welfare": lambda c: c["company_welfare"],
    "education_requirement": lambda c: F.get(c["requirement_parts"], 1),
    "experience_requirement": lambda c: F.get(c["requirement_parts"], 0),
    "job_area": lambda c: c["job_area"],
    "job_name": lambda c: c["job_name"],
    "salary_text": lambda c: c["salary_text"],
    "tags": lambda c: c["tags"],
}

#: What tells vacancies in posting batches apart; a posting has no id.
VACANCY = ["company_name", "job_name", "job_area", "experience_requirement", "education_requirement"]


def _linked(cards: Column) -> Column:
    """(vacancy, facts) of the cards that link to a vacancy."""
    facts = lambda c: F.struct(*[read(c).alias(name) for name, read in CARD_FACTS.items()])
    return F.transform(F.filter(cards, lambda c: c["job_link"].isNotNull()), lambda c: F.struct(c["job_link"].alias("vacancy"), facts(c).alias("facts")))


def listing_changes(pages: DataFrame) -> DataFrame:
    """Vacancies that appeared on a listing page, vanished from it or changed since its fetch before.

    ``pages``: page_id, url, fetched_at, html. A vacancy is the link of its
    card; the first card with a link counts. Fetches without any card, such as
    verification pages, are passed over, and a URL's first fetch has nothing to
    be compared with. Both fetches stand in one row when they are compared, so
    cards are shuffled once, by URL.
    """
    parsed = parse_pages(pages.select("page_id", "url", "fetched_at", "html")).filter("n_cards > 0")
    fetches = parsed.select("page_id", "url", "fetched_at", _linked(F.col("cards")).alias("new"))
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pairs = fetches.withColumn("previous_page_id", F.lag("page_id").over(order)).withColumn("old", F.lag("new").over(order))
    seen = F.array_union(F.transform("old", lambda c: c["vacancy"]), F.transform("new", lambda c: c["vacancy"]))
    one = pairs.filter(F.col("previous_page_id").isNotNull()).withColumn("vacancy", F.explode(seen))
    facts = lambda side: F.get(F.filter(side, lambda c: c["vacancy"] == F.col("vacancy")), F.lit(0))["facts"]
    one = one.withColumn("before", facts("old")).withColumn("now", facts("new"))
    differs = F.array_compact(F.array(*[F.when(~F.col("before")[n].eqNullSafe(F.col("now")[n]), F.lit(n)) for n in CARD_FACTS]))
    change = F.when(F.col("before").isNull(), "appeared").when(F.col("now").isNull(), "vanished").otherwise("changed")
    return (
        one.withColumn("change", change)
        .withColumn("changed_fields", F.when(F.col("change") == "changed", differs).otherwise(F.array().cast("array<string>")))
        .filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))
        .select("url", "fetched_at", "page_id", "previous_page_id", "vacancy", "change", "changed_fields")
    )


def pay_changes(batch_lines: DataFrame) -> DataFrame:
    """Sightings of a vacancy at which its pay differs from the sighting before.

    All records of a vacancy in batches saved at the same time are one
    sighting, which pays from their lowest minimum to their highest maximum.
    They are combined before the shuffle, so a vacancy that is repeated very
    often costs one row for each sighting.
    """
    known = F.col("company_name").isNotNull() & F.col("job_name").isNotNull() & F.col("job_area").isNotNull()
    rows = read_batches(batch_lines).filter(known & F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull())
    saved = batch_headers(batch_lines).select("batch_id", F.col("saved_at").alias("seen_at"))
    pay = [F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary")]
    sightings = rows.groupBy("batch_id", *VACANCY).agg(*pay).join(saved, "batch_id").groupBy(*VACANCY, "seen_at").agg(*pay)
    order = Window.partitionBy(*VACANCY).orderBy("seen_at")
    before = {f"previous_{c}": F.lag(c).over(order) for c in ("seen_at", "min_salary", "max_salary")}
    moved = (F.col("min_salary") != F.col("previous_min_salary")) | (F.col("max_salary") != F.col("previous_max_salary"))
    total = lambda prefix: F.col(f"{prefix}min_salary").cast("long") + F.col(f"{prefix}max_salary")
    return sightings.withColumns(before).filter(moved).select(
        *VACANCY,
        "previous_seen_at",
        "seen_at",
        "previous_min_salary",
        "previous_max_salary",
        "min_salary",
        "max_salary",
        ((total("") - total("previous_")) / 2).alias("midpoint_change"),
    )
