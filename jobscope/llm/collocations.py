"""Phrases whose words keep company, mined per language from fingerprints.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials over
its block of text. A phrase can only be frequent if all pairs of neighbouring
words in it are, so the blocks first learn which of their words and pairs may be
frequent. Then they send the fingerprints of what is left, each with its count
and a pointer to one occurrence, and the counts are added up. Phrases that share
a fingerprint are told apart by a second one, and only frequent phrases are
read from the text that their pointer leads to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm import blocks
from jobscope.llm.storage import stored

#: Language of rows without one.
NO_LANGUAGE = "und"
#: A word: a run of characters other than white space and the marks that end a piece of text.
PHRASE_WORD = "[^\\x20\\x09-\\x0D.,;:!?]+"

#: Marks that end a piece become a dot, a tab becomes a space, A-Z become a-z.
_PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"......... abcdefghijklmnopqrstuvwxyz")


class _Words:
    """The words of a block, one language after the other, with a dot between pieces."""

    def __init__(self, table: pa.Table):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(table.column("lang").to_pylist(), table.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text or b"")
        self.langs = sorted(texts)
        self.words, ends = [], []
        for lang in self.langs:
            self.words += b".".join(texts[lang] + [b""]).translate(_PLAIN).replace(b".", b" . ").split()
            ends.append(len(self.words))
        self.lang = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        digests = b"".join(map(xxhash.xxh3_128_digest, self.words))
        self.halves = np.frombuffer(digests, "<u8").reshape(len(self.words), 2).astype(np.uint64)
        self.dots = np.cumsum([0] + [w == b"." for w in self.words])

    def phrases(self, n: int) -> np.ndarray:
        """Places where ``n`` words in one piece begin."""
        return np.flatnonzero(self.dots[n:] == self.dots[: max(len(self.dots) - n, 0)])

    def fingerprints(self, n: int, at: np.ndarray, which: int = 0) -> np.ndarray:
        """Fingerprints of the ``n`` words from each place on; equal only for the same language and length."""
        salts = np.array([xxhash.xxh3_64_intdigest(f"{n} {lang}") for lang in self.langs], dtype=np.uint64)
        return blocks.window_hashes(self.halves[:, which], n, which)[at] + salts[self.lang[at]]


def _may_be_frequent(words: _Words, answers: pa.Table, slices: int) -> list[np.ndarray]:
    """For single words and pairs: True at each place where one begins that may be frequent."""
    places = [words.phrases(n) for n in (1, 2)]
    found, own = np.unique(np.concatenate([words.fingerprints(n, at) for n, at in enumerate(places, 1)]), return_inverse=True)
    frequent = blocks.read_answers(answers, found, slices)[own]
    marks = [np.zeros(len(words.words), dtype=bool) for _ in places]
    marks[0][places[0]], marks[1][places[1]] = frequent[: len(places[0])], frequent[len(places[0]) :]
    return marks


def _groups(key: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each group of equal rows in sorted columns."""
    first = np.flatnonzero(np.concatenate([[len(key) > 0], (key[1:] != key[:-1]) | (second[1:] != second[:-1])])[: len(key)])
    return first, np.diff(first, append=len(key))


def _add_up(table: pa.Table, min_count: int) -> pa.Table:
    """The frequent ones among the phrases that blocks sent to one slice, each with a pointer to the first block that has it."""
    read = lambda name, kind: np.concatenate([np.frombuffer(c, kind) for c in table.column(name).to_pylist()])
    key, second, times = read("hash", np.uint64), read("second", np.uint32), read("times", np.uint32)
    block = np.repeat(table.column("block").to_numpy(), [len(c) // 8 for c in table.column("hash").to_pylist()])
    order = np.lexsort((block, second, key))
    first, _ = _groups(key[order], second[order])
    total = np.add.reduceat(times[order].astype(np.int64), first)
    chosen = order[first][total >= min_count]
    return pa.table({"block": block[chosen], "at": read("at", np.uint32)[chosen].astype(np.int64), "words": read("words", np.uint8)[chosen].astype(np.int32), "count": total[total >= min_count]})


def frequent_phrases(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """lang, phrase and count of all phrases of up to ``max_words`` words that occur ``min_count`` times; ``texts``: lang, text (binary)."""
    packed = blocks.pack_blocks(texts, "phrases")
    slices = 1 + int(packed.agg(F.sum("n_bytes")).first()[0] or 0) // (6 * blocks.SLICE_HASHES)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                words = _Words(blocks.unpack(rows.as_py()))
                found, counts = np.unique(np.concatenate([words.fingerprints(n, words.phrases(n)) for n in (1, 2)]), return_counts=True)
                for s, a, b in blocks.in_slices(found, slices):
                    cells, times = found[a:b].astype(np.uint32).tobytes(), counts[a:b].astype(np.uint32).tobytes()
                    yield pa.RecordBatch.from_pydict({"slice": pa.array([s], pa.int32()), "block": [block], "cells": [cells], "times": [times]})

    def reply(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(c, np.uint32) for c in table.column("cells").to_pylist()]
        times = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("times").to_pylist()])
        _, cell = np.unique(np.concatenate(own), return_inverse=True)
        return blocks.answer(table, (np.bincount(cell, weights=times) >= min_count)[cell], map(len, own))

    asked = packed.select("block", "rows").mapInArrow(ask, "slice int, block bigint, cells binary, times binary")
    answers = asked.groupBy("slice").applyInArrow(reply, blocks.ANSWERS)

    def count(block: pa.Table, replies: pa.Table) -> pa.Table:
        words = _Words(blocks.unpack(block.column("rows")[0].as_py()))
        single, pair = _may_be_frequent(words, replies, slices)
        places = [np.flatnonzero(single), np.flatnonzero(pair)]
        for n in range(3, max_words + 1):
            at = places[-1]
            places.append(at[np.isin(at + 1, places[-1], assume_unique=True) & pair[np.minimum(at + n - 2, len(pair) - 1)]])
        columns = [
            np.concatenate([words.fingerprints(n, at) for n, at in enumerate(places, 1)]),
            np.concatenate([words.fingerprints(n, at, which=1) >> np.uint64(32) for n, at in enumerate(places, 1)]).astype(np.uint32),
            np.concatenate([np.full(len(at), n, dtype=np.uint8) for n, at in enumerate(places, 1)]),
            np.concatenate(places).astype(np.uint32),
        ]
        order = np.lexsort((columns[1], columns[0]))
        first, times = _groups(columns[0][order], columns[1][order])
        columns = [c[order][first] for c in columns] + [times.astype(np.uint32)]
        parts = list(blocks.in_slices(columns[0], slices))
        sent = {"slice": pa.array([s for s, _, _ in parts], pa.int32()), "block": pa.array([block.column("block")[0].as_py()] * len(parts), pa.int64())}
        for name, column in zip(("hash", "second", "words", "at", "times"), columns):
            sent[name] = pa.array([column[a:b].tobytes() for _, a, b in parts], pa.binary())
        return pa.table(sent)

    def read_phrases(block: pa.Table, pointers: pa.Table) -> pa.Table:
        if not len(pointers):
            return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.binary()), "count": pa.array([], pa.int64())})
        words = _Words(blocks.unpack(block.column("rows")[0].as_py()))
        at, n = pointers.column("at").to_pylist(), pointers.column("words").to_pylist()
        phrases = pa.array([b" ".join(words.words[a : a + k]) for a, k in zip(at, n)], pa.binary())
        return pa.table({"lang": [words.langs[words.lang[a]] for a in at], "phrase": phrases, "count": pointers.column("count")})

    by_block = lambda rows: rows.groupBy("block")
    counted = by_block(packed).cogroup(by_block(answers)).applyInArrow(
        count, "slice int, block bigint, hash binary, second binary, words binary, at binary, times binary"
    )
    pointers = stored(counted.groupBy("slice").applyInArrow(lambda table: _add_up(table, min_count), "block bigint, at bigint, words int, count bigint"), "phrases")
    # Each pointer leads to the first block that has the phrase, so few blocks are read again.
    needed = packed.join(pointers.select("block").distinct(), "block", "left_semi")
    found = by_block(needed).cogroup(by_block(pointers)).applyInArrow(read_phrases, "lang string, phrase binary, count bigint")
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
    covered_percent: int = 80,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Case of A-Z doesn't count; a phrase lies within a piece of text between
    punctuation marks or line breaks. a is how often it occurs, l and r how
    often the two parts of its weakest cut do, n all words of the language, and
    score two million times a / (l + r), rounded down. A phrase inside a longer
    frequent one that accounts for ``covered_percent`` of its occurrences is
    left out. Ties go to the more frequent phrase, then by spelling.

    Null and empty texts have no words. Rows without a language form the
    language "und". Repeated rows count each for itself. Other columns are
    ignored.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    totals = docs.groupBy(lang).agg(F.sum(F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(PHRASE_WORD))).cast("long").alias("n"))
    phrases = stored(frequent_phrases(docs.select(lang, F.col(text_col).cast("binary").alias("text")), min_count, max_words), "phrases")

    candidates = phrases.filter(F.col("phrase").contains(" ")).withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words")).alias("right"))
    counts = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(19))) div cast(l + r as decimal(20))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    # Every run of words inside a phrase, of two words at least and shorter than the phrase.
    inner = candidates.filter(F.size("words") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    covered = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    free = F.col("longer").isNull() | (F.col("longer").cast("decimal(22)") * 100 < F.col("a").cast("decimal(22)") * covered_percent)

    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    return (
        weakest.join(covered, ["lang", "phrase"], "left").filter(free)
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
