"""Chart tables: reports reshaped into axes, series and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPANY_KEYS = ["company_name", "company_scale", "company_category"]


def top_companies(company_report: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows of the company report with their rank.

    Rows sharing a name are not merged. Ties in count are broken by the keys
    ascending (nulls first), so the cut at rank ``n`` is stable.
    """
    order = [F.col("count").desc()] + [F.col(k).asc_nulls_first() for k in COMPANY_KEYS]
    top = company_report.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "company_name", "count"
    )


def scale_axis(by_scale_report: DataFrame, label_col: str = "experience_requirement") -> DataFrame:
    """Distinct company scales in order of first appearance in a by-scale report.

    The report is ordered by label then scale, ascending with nulls first, so a
    scale first appears at its smallest label; positions rank the scales by
    that label, then by the scale itself.
    """
    first = by_scale_report.groupBy("company_scale").agg(
        F.min(F.struct(F.col(label_col).isNotNull().alias("has_label"), F.col(label_col).alias("label"))).alias(
            "first_label"
        )
    )
    w = Window.orderBy(F.col("first_label").asc_nulls_first(), F.col("company_scale").asc_nulls_first())
    # One row per distinct scale reaches this window.
    return first.select("company_scale", (F.row_number().over(w) - 1).cast("int").alias("position"))


def requirement_matrix(by_scale_report: DataFrame, label_col: str, labels: list[str]) -> DataFrame:
    """One count column per listed label, one row per company scale; gaps are 0.

    Labels outside ``labels`` are left out, and every listed label gets a
    column even when no posting carries it.
    """
    return (
        by_scale_report.groupBy("company_scale")
        .pivot(label_col, labels)
        .agg(F.sum("count"))
        .na.fill(0, subset=labels)
    )


def report_series(report: DataFrame, label_col: str, measures: list[str]) -> DataFrame:
    """Long ``(series, label, value)`` rows, one per report row and measure."""
    wide = report.select(
        F.col(label_col).cast("string").alias("label"), *[F.col(m).cast("double").alias(m) for m in measures]
    )
    return wide.unpivot("label", measures, "series", "value").select("series", "label", "value")
