"""Phrase mining against direct counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobscope.llm import blocks, collocations


def mined_directly(rows, min_count: int, top: int) -> list[tuple]:
    count: dict[str, Counter] = {}
    for lang, text in rows:
        own = count.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * b >= 80 * a for q, b in frequent.items()):
                found.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(31)
    phrases = ["New York", "as well as", "in the middle of", "ping ping ping", "é ü", "x", "the", "of"]
    text = lambda: "".join(rng.choice(phrases) + rng.choice([" ", " ", " ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(0, 60)))
    return [(rng.choice(["en", "en", "de", None]), text()) for _ in range(150)] + [("en", None), ("fr", ""), ("en", "word"), ("en", "a b c " * 400)]


def test_matches_direct_counts(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, rank int, phrase string").repartition(5)
    assert sorted(tuple(r) for r in collocations.mine_collocations(docs, min_count=12, top=25).collect()) == mined_directly(rows, 12, 25)
    assert collocations.mine_collocations(docs.filter("false")).count() == 0


def test_many_blocks_and_slices_agree(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 900)
    monkeypatch.setattr(blocks, "SLICE_HASHES", 40)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(tuple(r) for r in collocations.mine_collocations(docs, min_count=12).collect()) == mined_directly(rows, 12, 2000)


def test_shared_fingerprints_are_told_apart():
    def sent(block: int, second: int, at: int, times: int) -> dict:
        kinds = {"hash": np.uint64(5), "second": np.uint32(second), "words": np.uint8(2), "at": np.uint32(at), "times": np.uint32(times)}
        return {"slice": 0, "block": block} | {k: v.tobytes() for k, v in kinds.items()}

    table = pa.Table.from_pylist([sent(9, 1, 70, 20), sent(4, 2, 80, 20), sent(3, 1, 90, 15), sent(8, 3, 10, 1)])
    assert [tuple(r.values()) for r in collocations._add_up(table, 18).to_pylist()] == [(3, 90, 2, 35), (4, 80, 2, 20)]
