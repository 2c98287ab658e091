"""Runs of repeated wording against a direct search. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from jobscope.llm import periodic_runs


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = lambda p: all(words[k] == words[k + p] for k in range(i, i + length - p))
            if j > i and length >= max(6, 4 * q) and not any(smaller(p) for p in range(1, q)):
                found.append((i, q, length))
            i = j + 1
    return sorted(found)


def expected(rows) -> list[tuple]:
    out = []
    for i, text in rows:
        words = (text or "").split()
        runs = runs_by_search(words)
        gone = {k for s, q, n in runs for k in range(s + q, s + n)}
        out.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def found(df) -> list[tuple]:
    return sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in df.collect()], key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(41)

    def text(n: int) -> str:
        words: list[str] = []
        while len(words) < n:
            piece = [rng.choice("abc") for _ in range(rng.randrange(1, max(2, n // 5)))]
            words += piece * rng.choice([1, 1, 2, 4, 5, 9]) + piece[: rng.randrange(len(piece))]
        return " ".join(words[:n])

    texts = [text(rng.randrange(1, 150)) for _ in range(150)] + [text(700), "w " * 900, "a b\n" * 3, "a " * 5, "a " * 6, "", None]
    rows = list(enumerate(texts))
    return [*rows, rows[3], (None, texts[150]), (None, texts[151])]


def test_matches_direct_search(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, start int, runs string").repartition(4)
    assert found(periodic_runs.find_runs(docs)) == expected(rows)
    assert periodic_runs.find_runs(docs.filter("false")).count() == 0


def test_parts_from_many_tiles_are_joined(spark, rows, monkeypatch):
    # Workers import the module anew, so the tiles are cut and searched here.
    import pyarrow as pa

    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 16)
    monkeypatch.setattr(periodic_runs, "SEARCH_WORDS", 100)
    texts = [(i, 0, (t or "").encode()) for i, t in rows if i is not None]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*texts)], ["doc_id", "text_hash", "text"])
    cut = list(periodic_runs._cut([batch]))
    assert sum(b.num_rows for b in cut) > 10 * len(texts) / 2
    parts = [tuple(r.values()) for b in periodic_runs._solve(cut) for r in b.to_pylist()]
    joined = periodic_runs._joined(spark.createDataFrame(parts, periodic_runs.PART)).collect()
    got = {(r.doc_id, r.start, r.period, r.end - r.start + r.period) for r in joined}
    want = {(i, *run) for i, t in rows if i is not None for run in runs_by_search((t or "").split())}
    assert {r for r in got if r[3] >= max(6, 4 * r[2])} == want


def test_strongest_run_and_digests(spark):
    docs = spark.createDataFrame([(1, "x x x x x x y " + "a b " * 6 + "z"), (2, "plain text")], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.find_runs(docs)).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 0, 6, 1, 6000)
    assert got[2].n_runs == 0 and got[2].start is None and got[2].exponent_milli is None
