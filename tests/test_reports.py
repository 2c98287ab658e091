"""Posting reports agree with DuckDB on the stored tables and on odd rows."""

from __future__ import annotations

import os

import pytest

from jobscope.operators import derive, reports
from jobscope.plans import posting_jobs
from tests.oracle import assert_same_rows, duckdb_rows

ORDERED_REPORTS = [
    ("salary_by_category", reports.SALARY_BY_CATEGORY_SQL),
    ("salary_by_sub_category", reports.SALARY_BY_SUB_CATEGORY_SQL),
    ("salary_by_category_experience", reports.SALARY_BY_CATEGORY_EXPERIENCE_SQL),
    ("postings_by_category", reports.POSTINGS_BY_CATEGORY_SQL),
    ("keyword_popularity", reports.KEYWORD_POPULARITY_SQL),
    ("keyword_popularity_by_category", reports.KEYWORD_POPULARITY_BY_CATEGORY_SQL),
    ("salary_by_experience", reports.SALARY_BY_EXPERIENCE_SQL),
    ("salary_by_education", reports.SALARY_BY_EDUCATION_SQL),
    ("experience_by_scale", reports.EXPERIENCE_BY_SCALE_SQL),
    ("education_by_scale", reports.EDUCATION_BY_SCALE_SQL),
    ("postings_by_company", reports.POSTINGS_BY_COMPANY_SQL),
    ("postings_by_zone", reports.POSTINGS_BY_ZONE_SQL),
    ("postings_by_district", reports.POSTINGS_BY_DISTRICT_SQL),
    ("salary_by_district", reports.SALARY_BY_DISTRICT_SQL),
    ("postings_by_city", reports.POSTINGS_BY_CITY_SQL),
    ("salary_by_keyword", reports.SALARY_BY_KEYWORD_SQL),
    ("salary_by_scale", reports.SALARY_BY_SCALE_SQL),
]

ROW_QUERIES = [
    ("annual_salary", derive.ANNUAL_SALARY_SQL),
    ("monthly_midpoint", derive.MONTHLY_MIDPOINT_SQL),
    ("explode_keywords", derive.EXPLODE_KEYWORDS_SQL),
    ("area_parts", derive.AREA_PARTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", ORDERED_REPORTS, ids=[n for n, _ in ORDERED_REPORTS])
def test_report_matches_duckdb(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    got = getattr(posting_jobs, name)(spark, data_dir).collect()
    assert_same_rows(got, duckdb_rows(data_dir, sql, ["postings"]), ordered=True)


@pytest.mark.parametrize("name,sql", ROW_QUERIES, ids=[n for n, _ in ROW_QUERIES])
def test_row_query_matches_duckdb(spark, data_root, name, sql):
    data_dir = os.path.join(data_root, "odd")
    got = getattr(posting_jobs, name)(spark, data_dir).collect()
    assert_same_rows(got, duckdb_rows(data_dir, sql, ["postings"]), ordered=False)
