"""Collected batches over time: how long postings are seen, and demand by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.rounding import mean_half_even
from jobscope.functions.salary import midpoint_total
from jobscope.operators.batches import batch_headers, read_batches
from jobscope.schema import POSTING_COLUMNS

_DAY = 86_400


def week_start(at: Column) -> Column:
    """The Monday, in UTC, of the week that a timestamp falls into, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(at) / _DAY).cast("int")
    # Day 0 of the epoch was a Thursday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def _dated(per_batch: DataFrame, batch_lines: DataFrame) -> DataFrame:
    return per_batch.join(batch_headers(batch_lines).select("batch_id", "saved_at"), "batch_id")


def posting_history(batch_lines: DataFrame) -> DataFrame:
    """When each distinct posting was first and last collected, and how often.

    Postings are the same when all fourteen columns are equal, nulls included.
    Records are counted per batch first, so a posting repeated very often is
    combined before it is shuffled.
    """
    per_batch = read_batches(batch_lines).groupBy("batch_id", *POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        _dated(per_batch, batch_lines)
        .groupBy(*POSTING_COLUMNS)
        .agg(
            F.sum("n").alias("records"),
            F.count(F.lit(1)).alias("batches"),
            F.min("saved_at").alias("first_seen"),
            F.max("saved_at").alias("last_seen"),
        )
    )


def weekly_category_trend(batch_lines: DataFrame) -> DataFrame:
    """Records, share of the week's records and mean monthly midpoint per week and job category."""
    total = midpoint_total(F.col("min_salary"), F.col("max_salary"))
    per_batch = read_batches(batch_lines).groupBy("batch_id", "job_category").agg(
        F.count(F.lit(1)).alias("n"), F.sum(total).alias("total"), F.count(total).alias("salaried")
    )
    weekly = (
        _dated(per_batch, batch_lines)
        .groupBy(week_start(F.col("saved_at")).alias("week_start"), "job_category")
        .agg(F.sum("n").alias("postings"), F.sum("total").alias("total"), F.sum("salaried").alias("salaried"))
    )
    all_categories = F.sum("postings").over(Window.partitionBy("week_start"))
    return weekly.select(
        "week_start",
        "job_category",
        "postings",
        (F.col("postings") / all_categories).alias("share"),
        mean_half_even(F.col("total"), F.col("salaried") * 2).alias("salary_average"),
    ).orderBy("week_start", F.col("job_category").asc_nulls_first())
