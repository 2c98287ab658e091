"""Data-quality reports on postings and the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.schema import EDUCATION_LABELS, EXPERIENCE_LABELS, POSTING_COLUMNS, SCALE_LABELS

# Columns with a fixed label set, and that set.
LABEL_SETS = {
    "experience_requirement": EXPERIENCE_LABELS,
    "education_requirement": EDUCATION_LABELS,
    "company_scale": SCALE_LABELS,
}


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Posting value combinations (all fourteen columns) that occur at least twice.

    Two nulls count as equal, as in any grouping. Partial aggregation keeps a
    heavily repeated posting from landing on one task.
    """
    return (
        postings.groupBy(*POSTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def employer_scale_conflicts(postings: DataFrame) -> DataFrame:
    """Employer names recorded with two or more distinct headcount bands.

    Aggregates per (name, band) first, so the second step sees one row per
    band even for an employer holding a large share of all postings.
    """
    per_band = (
        postings.filter(F.col("company_name").isNotNull())
        .groupBy("company_name", "company_scale")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most postings first, then the smallest band string.
    rank_key = F.when(F.col("company_scale").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "company_scale"))
    return (
        per_band.groupBy("company_name")
        .agg(
            F.count("company_scale").alias("scales"),
            F.sum("n").alias("postings"),
            F.min_by("company_scale", rank_key).alias("top_scale"),
        )
        .filter(F.col("scales") >= 2)
    )


def nonstandard_labels(postings: DataFrame) -> DataFrame:
    """Non-null requirement and headcount values outside their fixed label sets."""
    cols = list(LABEL_SETS)
    long = postings.select(*cols).unpivot([], cols, "column_name", "value")
    outside = None
    for col, labels in LABEL_SETS.items():
        cond = (F.col("column_name") == col) & ~F.col("value").isin(labels)
        outside = cond if outside is None else (outside | cond)
    return (
        long.filter(F.col("value").isNotNull() & outside)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def taxonomy_name_conflicts(taxonomy: DataFrame) -> DataFrame:
    """Sub-category names that sit under more than one job category."""
    return (
        taxonomy.groupBy("name")
        .agg(F.count_distinct("type").alias("types"), F.count(F.lit(1)).alias("listings"))
        .filter(F.col("types") >= 2)
    )


DUPLICATE_POSTINGS_SQL = f"""
SELECT {", ".join(POSTING_COLUMNS)}, count(*) AS copies FROM postings
GROUP BY ALL HAVING count(*) >= 2
"""

EMPLOYER_SCALE_CONFLICTS_SQL = """
WITH b AS (SELECT company_name, company_scale, count(*) AS n FROM postings
           WHERE company_name IS NOT NULL GROUP BY ALL),
     t AS (SELECT company_name, company_scale AS top_scale,
                  row_number() OVER (PARTITION BY company_name ORDER BY n DESC, company_scale) AS r
           FROM b WHERE company_scale IS NOT NULL)
SELECT b.company_name, count(b.company_scale) AS scales, sum(b.n)::BIGINT AS postings, any_value(t.top_scale) AS top_scale
FROM b JOIN t ON b.company_name = t.company_name AND t.r = 1
GROUP BY b.company_name HAVING count(b.company_scale) >= 2
"""


def _label_sql(values: list[str]) -> str:
    return ", ".join("'" + v + "'" for v in values)


NONSTANDARD_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{col}' AS column_name, {col} AS value, count(*) AS count FROM postings "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN ({_label_sql(labels)}) GROUP BY {col}"
    for col, labels in LABEL_SETS.items()
)

TAXONOMY_NAME_CONFLICTS_SQL = """
SELECT name, count(DISTINCT type) AS types, count(*) AS listings FROM taxonomy
GROUP BY name HAVING count(DISTINCT type) >= 2
"""


def salary_outliers(postings: DataFrame, width: float = 3.0) -> DataFrame:
    """Postings whose midpoint lies far outside the middle half of comparable ones: idx, midpoint, low, high.

    Comparable are postings with the same job category and experience
    requirement. low and high lie ``width`` times the distance of the quartiles
    beyond them. Quartiles are exact; they are counted by distinct midpoint, of
    which even a group with most of the rows has few.
    """
    peers = ["job_category", "experience_requirement"]
    paid = postings.select("idx", *peers, ((F.col("min_salary").cast("long") + F.col("max_salary")) / 2).alias("midpoint")).filter("midpoint is not null")
    quartiles = paid.groupBy(*peers).agg(F.percentile("midpoint", [0.25, 0.75]).alias("q"))
    spread = width * (F.col("q")[1] - F.col("q")[0])
    limits = quartiles.select(*[F.col(c).alias(f"_{c}") for c in peers], (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in peers]
    found = paid.join(limits, same[0] & same[1])
    return found.filter((F.col("midpoint") < F.col("low")) | (F.col("midpoint") > F.col("high"))).select("idx", "midpoint", "low", "high")


SALARY_OUTLIERS_SQL = """
WITH paid AS (
  SELECT idx, job_category, experience_requirement, (min_salary::BIGINT + max_salary) / 2 AS midpoint
  FROM postings WHERE min_salary IS NOT NULL AND max_salary IS NOT NULL
), quartiles AS (
  SELECT job_category, experience_requirement, quantile_cont(midpoint, 0.25) AS q1, quantile_cont(midpoint, 0.75) AS q3
  FROM paid GROUP BY ALL
)
SELECT idx, midpoint, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM paid JOIN quartiles q ON paid.job_category IS NOT DISTINCT FROM q.job_category
  AND paid.experience_requirement IS NOT DISTINCT FROM q.experience_requirement
WHERE midpoint < q1 - 3 * (q3 - q1) OR midpoint > q3 + 3 * (q3 - q1)
"""
