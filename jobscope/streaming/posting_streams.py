"""Reports kept up to date while merged postings arrive.

Each job is a streaming aggregation in ``update`` mode: Spark keeps the
running per-key state in the checkpoint and emits only the keys a micro-batch
changed; the sink logs them and readers take the latest value per key. Means are kept as exact sums and counts in the state and rounded only
when read, never from rounded partial means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import salary, text
from jobscope.functions.rounding import mean_half_even
from jobscope.schema import AREA_DOT
from jobscope.streaming import sinks


def keyword_counts(postings: DataFrame) -> DataFrame:
    """Running keyword occurrence counts (streaming or batch input)."""
    return (
        postings.select(F.explode(text.keyword_list(F.col("keywords"))).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def zone_counts(postings: DataFrame) -> DataFrame:
    """Running posting counts per ``district·zone``."""
    seg = text.area_segments(F.col("job_area"))
    return (
        postings.select(seg.alias("_seg"))
        .filter(F.size("_seg") >= 3)
        .select(F.concat(F.get("_seg", 1), F.lit(AREA_DOT), F.get("_seg", 2)).alias("area"))
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def salary_sums(postings: DataFrame) -> DataFrame:
    """Running exact sums and counts behind the pay-by-category means."""
    mn, mx, bonus = F.col("min_salary"), F.col("max_salary"), F.col("annual_bonus")
    annual = salary.annual_total(mn, mx, bonus)
    return postings.groupBy("job_category").agg(
        F.sum(mn.cast("long")).alias("min_sum"),
        F.count(mn).alias("min_n"),
        F.sum(mx.cast("long")).alias("max_sum"),
        F.count(mx).alias("max_n"),
        F.sum(annual).alias("year_sum"),
        F.count(annual).alias("year_n"),
    )


def salary_report_from_sums(sums: DataFrame) -> DataFrame:
    """The pay-by-category report from exact sums, rounded half-even once."""
    return sums.select(
        "job_category",
        mean_half_even(F.col("min_sum"), F.col("min_n")).alias("min_salary_average"),
        mean_half_even(F.col("max_sum"), F.col("max_n")).alias("max_salary_average"),
        mean_half_even(F.col("year_sum"), F.col("year_n") * 20).alias("year_salary_average"),
    ).orderBy(F.col("year_salary_average").asc_nulls_first(), F.col("job_category").asc_nulls_first())


def run_keyword_counts(spark: SparkSession, postings_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Processes the available postings and returns the current keyword counts."""
    sinks.run_update_log(keyword_counts(postings_stream), out, checkpoint, ["keyword"])
    return sinks.read_updates(spark, out, "keyword STRING, count BIGINT", ["keyword"])


def run_zone_counts(spark: SparkSession, postings_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Processes the available postings and returns the current zone counts."""
    sinks.run_update_log(zone_counts(postings_stream), out, checkpoint, ["area"])
    return sinks.read_updates(spark, out, "area STRING, count BIGINT", ["area"])


SUMS_SCHEMA = (
    "job_category STRING, min_sum BIGINT, min_n BIGINT, max_sum BIGINT, max_n BIGINT, "
    "year_sum DECIMAL(38,6), year_n BIGINT"
)


def run_salary_report(spark: SparkSession, postings_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Processes the available postings and returns the current pay-by-category report."""
    sinks.run_update_log(salary_sums(postings_stream), out, checkpoint, ["job_category"])
    return salary_report_from_sums(sinks.read_updates(spark, out, SUMS_SCHEMA, ["job_category"]))
