"""Cleaned postings, keyword pairs and batch history, checked against plain Python."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jobscope.operators import clean, history
from jobscope.plans import posting_jobs
from jobscope.schema import INT_COLUMNS, INDEXED_POSTING_SCHEMA, POSTING_COLUMNS

SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _clean(row) -> tuple:
    out = []
    for c in POSTING_COLUMNS:
        v = row[c]
        if c == "keywords":
            found = []
            for k in (v or "").split("#"):
                k = re.sub(f"^{SPACE}+|{SPACE}+\\Z", "", unicodedata.normalize("NFKC", k))
                k = re.sub("[A-Z]", lambda m: m[0].lower(), k)
                if k and k not in found:
                    found.append(k)
            v = tuple(found)
        elif c not in INT_COLUMNS and v is not None:
            v = re.sub(f"^{SPACE}+|{SPACE}+\\Z", "", v)
            if c in clean.LABEL_COLUMNS:
                v = re.sub(SPACE, "", v)
            if c == "job_area":
                v = v.replace("・", "·")
            v = v or None
        out.append(v)
    return tuple(out)


def _values(row) -> tuple:
    return tuple(tuple(row[c]) if c == "keywords" else row[c] for c in POSTING_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_postings_and_pairs_match_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = defaultdict(list)
    for r in spark.read.parquet(os.path.join(data_dir, "postings.parquet")).collect():
        want[_clean(r)].append(r.idx)
    got = {_values(r): (r.idx, r.copies) for r in posting_jobs.clean_postings(spark, data_dir).collect()}
    assert got == {k: (min(ids), len(ids)) for k, ids in want.items()}

    lists = [k[-1] for k in want if k[-1]]
    single = Counter(w for words in lists for w in words)
    both = Counter(pair for words in lists for pair in combinations(sorted(words), 2))
    rows = posting_jobs.keyword_pairs(spark, data_dir).collect()
    assert {(r.keyword_a, r.keyword_b): r.postings for r in rows} == both
    for r in rows:
        assert r.lift == pytest.approx(r.postings * len(lists) / (single[r.keyword_a] * single[r.keyword_b]), rel=1e-12)
    assert rows == sorted(rows, key=lambda r: (-r.postings, r.keyword_a, r.keyword_b))


def test_clean_postings_by_hand(spark):
    def row(idx, **values):
        return (idx, *[values.get(c) for c in POSTING_COLUMNS])

    rows = [
        row(5, job_name=" a b　", company_scale="0-20 人", job_area="x・y", keywords="#Ｊａｖａ# java #C##É"),
        row(3, job_name="a b", company_scale="0-20人", job_area="x·y", keywords="java#c#É"),
        row(9, job_name=" ", keywords=None),
        row(8, keywords=""),
    ]
    got = clean.clean_postings(spark.createDataFrame(rows, INDEXED_POSTING_SCHEMA)).collect()
    assert {(r.idx, r.job_name, r.company_scale, r.job_area, tuple(r.keywords), r.copies) for r in got} == {
        (3, "a b", "0-20人", "x·y", ("java", "c", "É"), 2),
        (8, None, None, None, (), 2),
    }


def test_keyword_pairs_of_nothing(spark):
    assert clean.keyword_pairs(spark.createDataFrame([([],)], "keywords array<string>")).collect() == []


def test_weeks_start_on_monday(spark):
    cases = {"2026-03-01 23:59:59": date(2026, 2, 23), "2026-03-02 00:00:00": date(2026, 3, 2), "1969-12-28 12:00:00": date(1969, 12, 22)}
    df = spark.createDataFrame([(k,) for k in cases], "at string")
    got = df.select("at", history.week_start(F.col("at").cast("timestamp")).alias("week")).collect()
    assert {r["at"]: r.week for r in got} == cases
    assert all(datetime.combine(w, datetime.min.time()).weekday() == 0 for w in cases.values())
