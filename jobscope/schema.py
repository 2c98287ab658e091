"""Posting record layout and the fixed label sets used by reports and charts."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen posting columns, in the order the collector writes them.
POSTING_COLUMNS = [
    "job_category",
    "job_sub_category",
    "job_name",
    "job_area",
    "min_salary",
    "max_salary",
    "annual_bonus",
    "experience_requirement",
    "education_requirement",
    "company_name",
    "company_category",
    "company_scale",
    "company_welfare",
    "keywords",
]

INT_COLUMNS = ("min_salary", "max_salary")

POSTING_FIELDS = [
    T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.StringType(), True)
    for c in POSTING_COLUMNS
]

POSTING_SCHEMA = T.StructType(POSTING_FIELDS)

# The merged dataset carries a row index in front of the posting columns.
INDEXED_POSTING_SCHEMA = T.StructType([T.StructField("idx", T.LongType(), True)] + POSTING_FIELDS)

# Experience labels, in chart display order.
EXPERIENCE_LABELS = ["经验不限", "在校/应届", "1年以内", "1-3年", "3-5年", "5-10年", "10年以上"]

# Education labels, in chart display order.
EDUCATION_LABELS = ["初中及以下", "中专/中技", "高中", "大专", "本科", "硕士", "博士", "学历不限"]

# Company headcount bands, smallest first.
SCALE_LABELS = ["0-20人", "20-99人", "100-499人", "500-999人", "1000-9999人", "10000人以上"]

# The separator between the parts of a work location path (U+00B7).
AREA_DOT = "·"

# Category taxonomy as stored in its JSON file.
TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
    ]
)
