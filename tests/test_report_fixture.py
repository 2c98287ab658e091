"""Reports on six hand-written postings with half-even ties and odd values.

The rows are made up for the test. Columns not listed are constant.
"""

from __future__ import annotations

import pytest

from jobscope.operators import derive, reports
from jobscope.schema import INDEXED_POSTING_SCHEMA

ROWS = [
    # job_category, job_name, job_area, min, max, bonus, company_name, keywords
    ("A", "dev", "city·d1·z1", 10, 15, "13薪", "X", "#Java#SQL"),
    ("A", "dev", "city·d1·z1", 10, 20, None, "X", "#Java##Java"),
    ("A", None, "city·d2·z1·x", 10, 12, "14薪", "X", "#C##java"),
    ("A", "ops", "city·d1·", 11, 14, None, "Y", None),
    ("B", None, "city·d1", 5, 8, None, "Z", "#"),
    ("B", "qa", None, None, 9, None, "Y", "#C"),
]


@pytest.fixture(scope="module")
def postings(spark):
    full = [
        (i, c, "S", n, a, lo, hi, b, "1-3年", "本科", comp, "IT", "0-20人", "w", k)
        for i, (c, n, a, lo, hi, b, comp, k) in enumerate(ROWS)
    ]
    return spark.createDataFrame(full, INDEXED_POSTING_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_salary_by_category_ties(postings):
    assert rows(reports.salary_by_category(postings)) == [("B", 5.0, 8.5, 7.8), ("A", 10.2, 15.2, 16.2)]


def test_demand_and_keywords(postings):
    assert rows(reports.postings_by_category(postings)) == [("A", 4), ("B", 2)]
    assert rows(reports.keyword_popularity(postings)) == [("Java", 3), ("C", 2), ("SQL", 1), ("java", 1)]


def test_threshold_reports(postings):
    assert rows(reports.salary_by_experience(postings)) == []
    assert rows(reports.salary_by_education(postings)) == []
    assert rows(reports.salary_by_experience(postings, more_than=0)) == [("1-3年", 11.5, 5)]


def test_company_and_area_reports(postings):
    assert rows(reports.postings_by_company(postings)) == [("X", "0-20人", "IT", 2), ("Y", "0-20人", "IT", 2), ("Z", "0-20人", "IT", 0)]
    assert rows(reports.postings_by_zone(postings)) == [("d1·z1", 2), ("d2·z1", 1)]
    assert rows(reports.postings_by_district(postings)) == [("d1", 2), ("d2", 1)]


def test_annual_salary_rules(spark):
    df = spark.createDataFrame(
        [(0, 10, 20, None), (1, 10, 20, "13薪"), (2, 10, 20, "13"), (3, 10, 20, "十三薪"), (4, None, 20, None), (5, 10, 20, " 14 薪")],
        "idx long, min_salary int, max_salary int, annual_bonus string",
    )
    got = {r.idx: r.annual_salary for r in derive.with_annual_salary(df).collect()}
    assert got == {0: 18.0, 1: 19.5, 2: 1.5, 3: None, 4: None, 5: 21.0}
