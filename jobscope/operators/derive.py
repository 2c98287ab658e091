"""Per-posting derived columns: annual pay, monthly midpoint, keywords, area parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import salary, text


def with_annual_salary(postings: DataFrame, name: str = "annual_salary") -> DataFrame:
    """Adds yearly pay in ten-thousand CNY (unrounded double).

    ``months * (min + max) / 20`` where months is 12 for a null bonus, else the
    bonus label without its last character read as a number. An unreadable
    bonus or a null bound gives null.
    """
    return postings.withColumn(
        name, salary.annual_salary(F.col("min_salary"), F.col("max_salary"), F.col("annual_bonus"))
    )


def with_monthly_midpoint(postings: DataFrame, name: str = "midpoint") -> DataFrame:
    """Adds ``(min + max) / 2`` in thousand CNY; the bonus is ignored."""
    return postings.withColumn(name, salary.monthly_midpoint(F.col("min_salary"), F.col("max_salary")))


def explode_keywords(postings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty ``#``-separated keyword occurrence.

    ``keep`` lists the posting columns carried along (default: ``idx``).
    """
    keep = ["idx"] if keep is None else keep
    return postings.select(*keep, F.explode(text.keyword_list(F.col("keywords"))).alias("keyword"))


def with_area_parts(postings: DataFrame) -> DataFrame:
    """Keeps postings whose path reaches zone level and adds district and zone.

    Trailing dots are dropped before splitting, so ``city·d1·`` stops at the
    district. Later segments are ignored.
    """
    seg = text.area_segments(F.col("job_area"))
    return (
        postings.withColumn("_seg", seg)
        .filter(F.size("_seg") >= 3)
        .withColumn("district", F.get("_seg", 1))
        .withColumn("zone", F.get("_seg", 2))
        .drop("_seg")
    )


ANNUAL_SALARY_SQL = """
WITH p AS (
  SELECT idx, min_salary, max_salary, annual_bonus,
         CASE WHEN annual_bonus IS NULL THEN 12::DECIMAL(16,6)
              ELSE TRY_CAST(trim(left(annual_bonus, length(annual_bonus) - 1)) AS DECIMAL(16,6)) END AS months
  FROM postings)
SELECT idx, CAST(months * (min_salary::BIGINT + max_salary::BIGINT) AS DOUBLE) / 20 AS annual_salary FROM p
"""

MONTHLY_MIDPOINT_SQL = """
SELECT idx, (min_salary::BIGINT + max_salary::BIGINT) / 2.0 AS midpoint FROM postings
"""

EXPLODE_KEYWORDS_SQL = """
SELECT idx, keyword FROM (
  SELECT idx, unnest(string_split(keywords, '#')) AS keyword FROM postings WHERE keywords IS NOT NULL)
WHERE keyword <> ''
"""

AREA_PARTS_SQL = """
WITH s AS (
  SELECT idx, string_split(regexp_replace(job_area, '·+$', ''), '·') AS seg
  FROM postings WHERE job_area IS NOT NULL)
SELECT idx, seg[2] AS district, seg[3] AS zone FROM s WHERE len(seg) >= 3
"""
