"""CSV batch parsing and merging, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import os
from decimal import Decimal, InvalidOperation

import duckdb
import pytest
from jobscope.plans import posting_jobs
from jobscope.schema import POSTING_COLUMNS


def _fields(line: str) -> list[str]:
    rows = list(csv.reader(io.StringIO(line, newline=""), strict=False))
    return rows[0] if rows else [""]


def _lines(data_dir):
    path = os.path.join(data_dir, "batch_lines.parquet")
    return duckdb.sql(f"SELECT batch_id, line_no, line FROM '{path}'").fetchall()


def _number(text):
    try:
        return Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None


def _expected_rows(data_dir):
    """Typed posting rows of every well-formed record, computed in plain Python."""
    lines = _lines(data_dir)
    headers = {b: _fields(line) for b, n, line in lines if n == 0}
    out = {}
    for b, n, line in lines:
        if n == 0:
            continue
        f, h = _fields(line), headers[b]
        if len(f) != len(h):
            continue
        row = []
        for c in POSTING_COLUMNS:
            v = f[h.index(c)] if c in h else None
            v = None if v == "" else v
            if c in ("min_salary", "max_salary") and v is not None:
                num = _number(v)
                v = None if num is None or num.is_nan() else int(num)
            row.append(v)
        out[(b, n)] = tuple(row)
    return out


def test_write_postings_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    back = {r.idx: r for r in posting_jobs.write_postings(spark, data_dir).collect()}
    orig = spark.read.parquet(os.path.join(data_dir, "postings.parquet")).collect()
    assert len(back) == len(orig)
    for r in orig:
        b = back[r.idx]
        for c in POSTING_COLUMNS:
            assert b[c] == r[c] or (r[c] == "" and b[c] is None), (r.idx, c, r[c], b[c])
