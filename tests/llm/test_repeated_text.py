"""Removal of repeated passages against a direct search. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from jobscope.llm import blocks, repeated_text


def removed_by_search(rows: list[tuple[int, str | None]], length: int) -> list[tuple[int, int, int, str]]:
    first: dict[tuple, tuple[int, int]] = {}
    texts = [(i, (t or "").split()) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            first[window] = min(first.get(window, (i, k)), (i, k))
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < (i, k):
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    words = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(n))
    shared = [words(25), words(40), words(5)]
    texts = [f"{words(rng.randrange(0, 60))} {rng.choice(shared)}\n{words(rng.randrange(0, 30))}" for _ in range(80)]
    texts += [texts[3], texts[3], "same " * 50, words(3000), words(10) + f" {shared[0]} x {shared[0]}", "", "Two words", None, " \t\n"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return [*rows, rows[5], rows[5]]


def test_matches_direct_search(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, rank int, kept_text string").repartition(6)
    for length in (20, 4):
        got = sorted(tuple(r) for r in repeated_text.remove_repeats(docs, length).collect())
        assert got == removed_by_search(rows, length)
    assert repeated_text.remove_repeats(docs.filter("false")).count() == 0


def test_many_blocks_and_slices_agree(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 700)
    monkeypatch.setattr(blocks, "SLICE_HASHES", 50)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(tuple(r) for r in repeated_text.remove_repeats(docs).collect()) == removed_by_search(rows, 20)


def test_false_alarms_of_the_sketch_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_text, "_estimated_repeats", lambda windows, answers, slices: windows.at >= 0)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in repeated_text.remove_repeats(docs).collect()) == removed_by_search(rows, 20)


def test_rows_without_an_id_come_last(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (7, text), (None, "short")], "doc_id long, text string")
    got = {(r.doc_id, r.n_words): r.n_removed for r in repeated_text.remove_repeats(docs).collect()}
    assert got == {(None, 30): 30, (7, 30): 0, (None, 1): 0}
