"""Approximate and sampled views of postings.

These answer exploratory questions in one pass with bounded memory per key:
HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles, and a seeded hash for sampling that does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import salary, text


def keyword_heavy_hitters(postings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keywords with their counts.

    Keyword vocabularies are small next to the posting count, so the counts
    are exact: partial aggregation bounds the shuffle by the number of
    distinct keywords per task, and the top ``k`` is taken without a full sort.
    Ties are broken by the keyword.
    """
    counts = (
        postings.select(F.explode(text.keyword_list(F.col("keywords"))).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("estimate"))
    )
    top = counts.orderBy(F.col("estimate").desc(), F.col("keyword").asc()).limit(k)
    w = Window.orderBy(F.col("estimate").desc(), F.col("keyword").asc())
    # At most k rows reach this window.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "keyword", "estimate")


def distinct_employers_by_district(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employer names per district (HyperLogLog++).

    Districts are those of paths reaching zone level. ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (
        postings.select(text.district_of(F.col("job_area")).alias("district"), "company_name")
        .filter(F.size(text.area_segments(F.col("job_area"))) >= 3)
        .groupBy("district")
        .agg(F.approx_count_distinct("company_name", rsd).alias("employers"))
    )


def salary_quantiles_by_category(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the monthly midpoint per job category.

    Each quartile is a value present in the group whose rank is within
    ``n / accuracy`` of the exact rank; ``n`` is exact.
    """
    mid = salary.monthly_midpoint(F.col("min_salary"), F.col("max_salary"))
    return (
        postings.select("job_category", mid.alias("midpoint"))
        .filter(F.col("midpoint").isNotNull())
        .groupBy("job_category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("midpoint", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .select(
            "job_category",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def sample_postings(postings: DataFrame, fraction: float = 0.01, seed: int = 0, key: str = "idx") -> DataFrame:
    """Keeps each row independently with probability ``fraction``.

    The decision is a seeded hash of the row key, so the same seed keeps the
    same rows on any partitioning or file order.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return postings.filter(u < F.lit(fraction))
