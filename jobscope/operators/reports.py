"""Grouped reports over postings.

Every report is one aggregation (map-side partial aggregation absorbs hot
keys such as a dominant employer) followed by a sort of the small result.
Means are exact means rounded half-even to one decimal (see
``jobscope.functions.rounding``). Null group keys form their own group, and
ties in the sort are broken by the group keys ascending, so results never
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions import salary, text
from jobscope.functions.rounding import mean_half_even
from jobscope.schema import AREA_DOT


def _mid_total() -> Column:
    return salary.midpoint_total(F.col("min_salary"), F.col("max_salary"))


def _annual_total() -> Column:
    return salary.annual_total(F.col("min_salary"), F.col("max_salary"), F.col("annual_bonus"))


def _salary_aggs() -> list[Column]:
    """Exact partial sums for the min, max and annual means."""
    return [
        F.sum(F.col("min_salary").cast("long")).alias("_min_sum"),
        F.count("min_salary").alias("_min_n"),
        F.sum(F.col("max_salary").cast("long")).alias("_max_sum"),
        F.count("max_salary").alias("_max_n"),
        F.sum(_annual_total()).alias("_year_sum"),
        F.count(_annual_total()).alias("_year_n"),
    ]


def _salary_means() -> list[Column]:
    return [
        mean_half_even(F.col("_min_sum"), F.col("_min_n")).alias("min_salary_average"),
        mean_half_even(F.col("_max_sum"), F.col("_max_n")).alias("max_salary_average"),
        # annual = months * (min + max) / 20
        mean_half_even(F.col("_year_sum"), F.col("_year_n") * 20).alias("year_salary_average"),
    ]


def _midpoint_aggs() -> list[Column]:
    return [F.sum(_mid_total()).alias("_mid_sum"), F.count(_mid_total()).alias("count")]


def _midpoint_mean() -> Column:
    # midpoint = (min + max) / 2
    return mean_half_even(F.col("_mid_sum"), F.col("count") * 2).alias("salary_average")


def salary_by_category(postings: DataFrame) -> DataFrame:
    """Mean monthly minimum, maximum and annual pay per job category.

    Ordered by the rounded annual mean ascending (nulls first), ties by
    category.
    """
    return (
        postings.groupBy("job_category")
        .agg(*_salary_aggs())
        .select("job_category", *_salary_means())
        .orderBy(F.col("year_salary_average").asc_nulls_first(), F.col("job_category").asc_nulls_first())
    )


def demand_and_pay_by_category(postings: DataFrame) -> DataFrame:
    """Postings and mean pay per job category, ordered as ``salary_by_category``."""
    return (
        postings.groupBy("job_category")
        .agg(F.count(F.lit(1)).alias("postings"), *_salary_aggs())
        .select("job_category", "postings", *_salary_means())
        .orderBy(F.col("year_salary_average").asc_nulls_first(), F.col("job_category").asc_nulls_first())
    )


def salary_by_sub_category(postings: DataFrame) -> DataFrame:
    """Pay per (category, sub-category) pair, with the posting count."""
    return (
        postings.groupBy("job_category", "job_sub_category")
        .agg(F.count(F.lit(1)).alias("postings"), *_salary_aggs())
        .select("job_category", "job_sub_category", "postings", *_salary_means())
        .orderBy(
            F.col("job_category").asc_nulls_first(),
            F.col("year_salary_average").asc_nulls_first(),
            F.col("job_sub_category").asc_nulls_first(),
        )
    )


def postings_by_category(postings: DataFrame) -> DataFrame:
    """Demand: rows per job category, most first."""
    return (
        postings.groupBy("job_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("job_category").asc_nulls_first())
    )


def keyword_popularity(postings: DataFrame) -> DataFrame:
    """Occurrences per keyword, most first; keywords compare exactly."""
    return (
        postings.select(F.explode(text.keyword_list(F.col("keywords"))).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("keyword").asc())
    )


def keyword_popularity_by_category(postings: DataFrame) -> DataFrame:
    """Keyword occurrences within each job category."""
    return (
        postings.select("job_category", F.explode(text.keyword_list(F.col("keywords"))).alias("keyword"))
        .groupBy("job_category", "keyword")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("job_category").asc_nulls_first(), F.col("count").desc(), F.col("keyword").asc())
    )


def _salary_by_label(postings: DataFrame, label: str, more_than: int) -> DataFrame:
    return (
        postings.groupBy(label)
        .agg(*_midpoint_aggs())
        .filter(F.col("count") > more_than)
        .select(label, _midpoint_mean(), "count")
        .orderBy(F.col("salary_average").asc_nulls_first(), F.col(label).asc_nulls_first())
    )


def salary_by_experience(postings: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean monthly midpoint per experience label with more than ``more_than`` salaried postings."""
    return _salary_by_label(postings, "experience_requirement", more_than)


def salary_by_education(postings: DataFrame, more_than: int = 10) -> DataFrame:
    """Mean monthly midpoint per education label with more than ``more_than`` salaried postings."""
    return _salary_by_label(postings, "education_requirement", more_than)


def salary_by_category_experience(postings: DataFrame) -> DataFrame:
    """Mean monthly midpoint per (category, experience) pair; every observed pair."""
    return (
        postings.groupBy("job_category", "experience_requirement")
        .agg(*_midpoint_aggs())
        .select("job_category", "experience_requirement", _midpoint_mean(), "count")
        .orderBy(
            F.col("job_category").asc_nulls_first(),
            F.col("salary_average").asc_nulls_first(),
            F.col("experience_requirement").asc_nulls_first(),
        )
    )


def _by_scale(postings: DataFrame, label: str) -> DataFrame:
    return (
        postings.groupBy(label, "company_scale")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col(label).asc_nulls_first(), F.col("company_scale").asc_nulls_first())
    )


def experience_by_scale(postings: DataFrame) -> DataFrame:
    """Rows per observed (experience, company scale) pair, both keys ascending as strings."""
    return _by_scale(postings, "experience_requirement")


def education_by_scale(postings: DataFrame) -> DataFrame:
    """Rows per observed (education, company scale) pair, both keys ascending as strings."""
    return _by_scale(postings, "education_requirement")


def postings_by_company(postings: DataFrame) -> DataFrame:
    """Titled postings per (employer, headcount band, industry); counts can be 0."""
    keys = ["company_name", "company_scale", "company_category"]
    return (
        postings.groupBy(*keys)
        .agg(F.count("job_name").alias("count"))
        .orderBy(F.col("count").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def _zone_rows(postings: DataFrame) -> DataFrame:
    seg = text.area_segments(F.col("job_area"))
    return (
        postings.select(seg.alias("_seg"))
        .filter(F.size("_seg") >= 3)
        .select(F.get("_seg", 1).alias("district"), F.get("_seg", 2).alias("zone"))
    )


def postings_by_zone(postings: DataFrame) -> DataFrame:
    """Rows per ``district·zone`` for paths reaching zone level, most first."""
    return (
        _zone_rows(postings)
        .select(F.concat("district", F.lit(AREA_DOT), "zone").alias("area"))
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("area").asc())
    )


def postings_by_district(postings: DataFrame) -> DataFrame:
    """Rows per district among postings whose path reaches zone level, most first."""
    return (
        _zone_rows(postings)
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("district").asc())
    )


def salary_by_district(postings: DataFrame) -> DataFrame:
    """Postings, salaried postings and mean monthly midpoint per district."""
    seg = text.area_segments(F.col("job_area"))
    return (
        postings.select(seg.alias("_seg"), "min_salary", "max_salary")
        .filter(F.size("_seg") >= 3)
        .withColumn("district", F.get("_seg", 1))
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("postings"), *_midpoint_aggs())
        .select(
            "district",
            "postings",
            F.col("count").alias("salaried"),
            _midpoint_mean(),
        )
        .orderBy(F.col("salary_average").desc_nulls_last(), F.col("district").asc())
    )


def postings_by_city(postings: DataFrame) -> DataFrame:
    """Postings and mean monthly midpoint per city (first path segment)."""
    return (
        postings.filter(F.col("job_area").isNotNull())
        .withColumn("city", text.city_of(F.col("job_area")))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("postings"), *_midpoint_aggs())
        .select("city", "postings", _midpoint_mean())
        .orderBy(F.col("postings").desc(), F.col("city").asc())
    )


def salary_by_city_category(postings: DataFrame) -> DataFrame:
    """Mean monthly midpoint per city and job category, to compare what the same work pays in different cities."""
    return (
        postings.filter(F.col("job_area").isNotNull())
        .groupBy(text.city_of(F.col("job_area")).alias("city"), "job_category")
        .agg(*_midpoint_aggs())
        .select("city", "job_category", _midpoint_mean(), "count")
        .orderBy("city", F.col("salary_average").asc_nulls_first(), F.col("job_category").asc_nulls_first())
    )


def employer_profile(postings: DataFrame) -> DataFrame:
    """Postings, job categories, headcount bands and mean monthly midpoint of every employer, largest first."""
    return (
        postings.filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.array_sort(F.collect_set("job_category")).alias("categories"),
            F.array_sort(F.collect_set("company_scale")).alias("scales"),
            *_midpoint_aggs(),
        )
        .select("company_name", "postings", "categories", "scales", _midpoint_mean())
        .orderBy(F.col("postings").desc(), "company_name")
    )


def salary_by_keyword(postings: DataFrame) -> DataFrame:
    """Which skills pay: postings and mean monthly midpoint per keyword.

    A posting counts once per keyword occurrence, as in keyword popularity.
    Every keyword has a row, those without a salaried posting last and without
    a mean; ordered by the mean descending, ties by keyword.
    """
    return (
        postings.select(F.explode(text.keyword_list(F.col("keywords"))).alias("keyword"), "min_salary", "max_salary")
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("postings"), *_midpoint_aggs())
        .select("keyword", "postings", _midpoint_mean(), F.col("count").alias("salaried"))
        .orderBy(F.col("salary_average").desc_nulls_last(), F.col("keyword").asc())
    )


def salary_by_scale(postings: DataFrame) -> DataFrame:
    """Postings and mean monthly midpoint per company headcount band."""
    return (
        postings.groupBy("company_scale")
        .agg(F.count(F.lit(1)).alias("postings"), *_midpoint_aggs())
        .select("company_scale", "postings", _midpoint_mean(), F.col("count").alias("salaried"))
        .orderBy(F.col("company_scale").asc_nulls_first())
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, used by the tests as an oracle. The
# tables are registered as views under their own names.


def sql_mean_half_even(num: str, den: str) -> str:
    """DuckDB text for ``num / den`` rounded half-even to one decimal, exactly."""
    a = f"(abs(CAST(({num}) * 1000000 AS HUGEINT)) * 10)"
    d = f"(CAST(({den}) AS HUGEINT) * 1000000)"
    q = f"({a} // {d})"
    r = f"({a} % {d})"
    bump = f"CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(CASE WHEN ({num}) IS NOT NULL AND ({den}) > 0 THEN CAST(sign({num}) * ({q} + {bump}) AS DOUBLE) / 10 END)"


_MONTHS_SQL = (
    "CASE WHEN annual_bonus IS NULL THEN 12::DECIMAL(16,6) "
    "ELSE TRY_CAST(trim(left(annual_bonus, length(annual_bonus) - 1)) AS DECIMAL(16,6)) END"
)
_ANNUAL_TOTAL_SQL = f"(({_MONTHS_SQL}) * (min_salary::BIGINT + max_salary::BIGINT))"
_MID_TOTAL_SQL = "(min_salary::BIGINT + max_salary::BIGINT)"

_SALARY_MEANS_SQL = f"""
  {sql_mean_half_even("sum(min_salary::BIGINT)", "count(min_salary)")} AS min_salary_average,
  {sql_mean_half_even("sum(max_salary::BIGINT)", "count(max_salary)")} AS max_salary_average,
  {sql_mean_half_even(f"sum({_ANNUAL_TOTAL_SQL})", f"20 * count({_ANNUAL_TOTAL_SQL})")} AS year_salary_average"""

_MID_MEAN_SQL = sql_mean_half_even(f"sum({_MID_TOTAL_SQL})", f"2 * count({_MID_TOTAL_SQL})")

SALARY_BY_CATEGORY_SQL = f"""
SELECT job_category, {_SALARY_MEANS_SQL}
FROM postings GROUP BY job_category
ORDER BY year_salary_average ASC NULLS FIRST, job_category ASC NULLS FIRST
"""

SALARY_BY_SUB_CATEGORY_SQL = f"""
SELECT job_category, job_sub_category, count(*) AS postings, {_SALARY_MEANS_SQL}
FROM postings GROUP BY job_category, job_sub_category
ORDER BY job_category ASC NULLS FIRST, year_salary_average ASC NULLS FIRST, job_sub_category ASC NULLS FIRST
"""

POSTINGS_BY_CATEGORY_SQL = """
SELECT job_category, count(*) AS count FROM postings GROUP BY job_category
ORDER BY count DESC, job_category ASC NULLS FIRST
"""

_KEYWORDS_SQL = """
SELECT job_category, keyword FROM (
  SELECT job_category, unnest(string_split(keywords, '#')) AS keyword FROM postings WHERE keywords IS NOT NULL)
WHERE keyword <> ''
"""

KEYWORD_POPULARITY_SQL = f"""
SELECT keyword, count(*) AS count FROM ({_KEYWORDS_SQL}) GROUP BY keyword ORDER BY count DESC, keyword
"""

KEYWORD_POPULARITY_BY_CATEGORY_SQL = f"""
SELECT job_category, keyword, count(*) AS count FROM ({_KEYWORDS_SQL}) GROUP BY job_category, keyword
ORDER BY job_category ASC NULLS FIRST, count DESC, keyword
"""


def _salary_by_label_sql(label: str, more_than: int = 10) -> str:
    return f"""
SELECT {label}, {_MID_MEAN_SQL} AS salary_average, count({_MID_TOTAL_SQL}) AS count
FROM postings GROUP BY {label} HAVING count({_MID_TOTAL_SQL}) > {more_than}
ORDER BY salary_average ASC NULLS FIRST, {label} ASC NULLS FIRST
"""


SALARY_BY_EXPERIENCE_SQL = _salary_by_label_sql("experience_requirement")
SALARY_BY_EDUCATION_SQL = _salary_by_label_sql("education_requirement")

SALARY_BY_CATEGORY_EXPERIENCE_SQL = f"""
SELECT job_category, experience_requirement, {_MID_MEAN_SQL} AS salary_average, count({_MID_TOTAL_SQL}) AS count
FROM postings GROUP BY job_category, experience_requirement
ORDER BY job_category ASC NULLS FIRST, salary_average ASC NULLS FIRST, experience_requirement ASC NULLS FIRST
"""

EXPERIENCE_BY_SCALE_SQL = """
SELECT experience_requirement, company_scale, count(*) AS count FROM postings
GROUP BY experience_requirement, company_scale
ORDER BY experience_requirement ASC NULLS FIRST, company_scale ASC NULLS FIRST
"""

EDUCATION_BY_SCALE_SQL = """
SELECT education_requirement, company_scale, count(*) AS count FROM postings
GROUP BY education_requirement, company_scale
ORDER BY education_requirement ASC NULLS FIRST, company_scale ASC NULLS FIRST
"""

POSTINGS_BY_COMPANY_SQL = """
SELECT company_name, company_scale, company_category, count(job_name) AS count FROM postings
GROUP BY company_name, company_scale, company_category
ORDER BY count DESC, company_name ASC NULLS FIRST, company_scale ASC NULLS FIRST, company_category ASC NULLS FIRST
"""

_ZONES_SQL = """
SELECT seg[2] AS district, seg[3] AS zone, min_salary, max_salary FROM (
  SELECT string_split(regexp_replace(job_area, '·+$', ''), '·') AS seg, min_salary, max_salary
  FROM postings WHERE job_area IS NOT NULL)
WHERE len(seg) >= 3
"""

POSTINGS_BY_ZONE_SQL = f"""
SELECT district || '·' || zone AS area, count(*) AS count FROM ({_ZONES_SQL})
GROUP BY area ORDER BY count DESC, area
"""

POSTINGS_BY_DISTRICT_SQL = f"""
SELECT district, count(*) AS count FROM ({_ZONES_SQL}) GROUP BY district ORDER BY count DESC, district
"""

SALARY_BY_DISTRICT_SQL = f"""
SELECT district, count(*) AS postings, count({_MID_TOTAL_SQL}) AS salaried, {_MID_MEAN_SQL} AS salary_average
FROM ({_ZONES_SQL}) GROUP BY district ORDER BY salary_average DESC NULLS LAST, district
"""

POSTINGS_BY_CITY_SQL = f"""
SELECT city, count(*) AS postings, {_MID_MEAN_SQL} AS salary_average FROM (
  SELECT string_split(regexp_replace(job_area, '·+$', ''), '·')[1] AS city, min_salary, max_salary
  FROM postings WHERE job_area IS NOT NULL)
GROUP BY city ORDER BY postings DESC, city
"""

SALARY_BY_KEYWORD_SQL = f"""
SELECT keyword, count(*) AS postings, {_MID_MEAN_SQL} AS salary_average, count({_MID_TOTAL_SQL}) AS salaried
FROM (SELECT keyword, min_salary, max_salary FROM (
        SELECT unnest(string_split(keywords, '#')) AS keyword, min_salary, max_salary
        FROM postings WHERE keywords IS NOT NULL) WHERE keyword <> '')
GROUP BY keyword
ORDER BY salary_average DESC NULLS LAST, keyword
"""

SALARY_BY_CITY_CATEGORY_SQL = f"""
SELECT string_split(rtrim(job_area, '·'), '·')[1] AS city, job_category, {_MID_MEAN_SQL} AS salary_average,
       count({_MID_TOTAL_SQL}) AS count
FROM postings WHERE job_area IS NOT NULL GROUP BY ALL
ORDER BY city, salary_average ASC NULLS FIRST, job_category ASC NULLS FIRST
"""

EMPLOYER_PROFILE_SQL = f"""
SELECT company_name, count(*) AS postings,
       coalesce(list_sort(list(DISTINCT job_category) FILTER (job_category IS NOT NULL)), []) AS categories,
       coalesce(list_sort(list(DISTINCT company_scale) FILTER (company_scale IS NOT NULL)), []) AS scales,
       {_MID_MEAN_SQL} AS salary_average
FROM postings WHERE company_name IS NOT NULL GROUP BY company_name ORDER BY postings DESC, company_name
"""

SALARY_BY_SCALE_SQL = f"""
SELECT company_scale, count(*) AS postings, {_MID_MEAN_SQL} AS salary_average, count({_MID_TOTAL_SQL}) AS salaried
FROM postings GROUP BY company_scale ORDER BY company_scale ASC NULLS FIRST
"""
