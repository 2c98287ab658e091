"""Passages that occur earlier in the corpus, found exactly after a count-min prefilter.

A window is a run of ``length`` words. First the blocks of text add their
windows to a count-min sketch: its slices hold 2**32 counters each, grow in
number with the corpus and are kept sparse, so one row of counters is enough. A
counter is at least the number of its windows, so no repeated window is missed.
The second pass groups only the windows whose counter says "repeated", by a
128-bit hash, and finds where each of them starts first. The third removes the
words that the other occurrences cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm import blocks
from jobscope.llm.storage import stored

WINDOW_WORDS = 20


class _Windows:
    """The words of a block's texts, and the hash and place of every window that lies in one text."""

    def __init__(self, table: pa.Table, length: int):
        self.rank = table.column("rank").to_numpy()
        self.words = [(t or b"").split() for t in table.column("text").to_pylist()]
        self.ends = np.cumsum([len(w) for w in self.words], dtype=np.int64)
        total = int(self.ends[-1]) if len(self.ends) else 0
        digests = b"".join([xxhash.xxh3_128_digest(w) for words in self.words for w in words])
        halves = np.frombuffer(digests, "<u8").reshape(total, 2).astype(np.uint64)
        self.text = np.repeat(np.arange(len(self.words)), np.diff(self.ends, prepend=0))
        self.at = np.arange(max(total - length + 1, 0))
        self.at = self.at[self.at + length <= self.ends[self.text[: len(self.at)]]]
        self.hashes = blocks.window_hashes(halves[:, 0], length)[self.at]
        self.length, self.halves = length, halves

    def keep(self, chosen: np.ndarray) -> None:
        """Leaves only the chosen windows, equal ones side by side and each group's first occurrence in front."""
        at = self.at[chosen]
        start = at - (self.ends - np.diff(self.ends, prepend=0))[self.text[at]]
        seconds = blocks.window_hashes(self.halves[:, 1], self.length, which=1)
        keys = self.hashes[chosen], seconds[at], self.rank[self.text[at]], start
        order = np.lexsort(keys[::-1])
        self.at, (self.hashes, self.seconds, self.ranks, self.starts) = at[order], (k[order] for k in keys)
        self.new = _changes(self.hashes, self.seconds)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0) if len(changed) > 1 else True
    return changed


def _estimated_repeats(windows: _Windows, answers: pa.Table, slices: int) -> np.ndarray:
    """True for the windows whose counter is above one."""
    distinct, own, counts = np.unique(windows.hashes, return_inverse=True, return_counts=True)
    return ((counts > 1) | blocks.read_answers(answers, distinct, slices))[own]


def _rows_of(answers: pa.Table, step: int) -> pa.Table:
    return answers.filter(pa.array(answers.column("step").to_numpy() == step))


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row.

    Removed is each word covered by a window of ``length`` words that also
    starts earlier: in a row with a smaller id, or earlier in the same text.
    kept_text is the other words, joined by one space. All windows are judged
    on the input. A null text is an empty one. Rows that share an id are one
    document whose texts all start at its first word. Rows without an id stand
    after all others, in an order that follows from their texts. Texts shorter
    than a window stay whole. Other columns are ignored.
    """
    doc_id = F.col(id_col).cast("long")
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text_col), 2)
    texts = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, last).alias("rank"), F.col(text_col).cast("binary").alias("text"))
    packed = blocks.pack_blocks(texts, "repeats")
    # A word has two bytes at least, its space included; most have more.
    slices = 1 + int(packed.agg(F.sum("n_bytes")).first()[0] or 0) // (6 * blocks.SLICE_HASHES)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                found = np.unique(_Windows(blocks.unpack(rows.as_py()), length).hashes)
                for s, a, b in blocks.in_slices(found, slices):
                    yield pa.RecordBatch.from_pydict({"slice": pa.array([s], pa.int32()), "block": [block], "cells": [found[a:b].astype(np.uint32).tobytes()]})

    def count(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(c, np.uint32) for c in table.column("cells").to_pylist()]
        _, cell, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        return blocks.answer(table, (counts > 1)[cell], map(len, own))

    asked = packed.select("block", "rows").mapInArrow(sketch, "slice int, block bigint, cells binary")
    estimates = stored(asked.groupBy("slice").applyInArrow(count, blocks.ANSWERS), "repeats").withColumn("step", F.lit(1))

    def ask_first(block: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(blocks.unpack(block.column("rows")[0].as_py()), length)
        windows.keep(_estimated_repeats(windows, answers, slices))
        columns = [c[windows.new] for c in (windows.hashes, windows.seconds, windows.ranks, windows.starts.astype(np.int32))]
        parts = list(blocks.in_slices(columns[0], slices))
        ask = {"slice": pa.array([s for s, _, _ in parts], pa.int32()), "block": pa.array([block.column("block")[0].as_py()] * len(parts), pa.int64())}
        for name, column in zip(("hash", "second", "rank", "start"), columns):
            ask[name] = pa.array([column[a:b].tobytes() for _, a, b in parts], pa.binary())
        return pa.table(ask)

    def find_first(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(c, kind) for c in table.column(name).to_pylist()])
        keys = read("hash", np.uint64), read("second", np.uint64), read("rank", np.int64), read("start", np.int32)
        order = np.lexsort(keys[::-1])
        group = np.cumsum(_changes(keys[0][order], keys[1][order])) - 1
        place = np.cumsum(_changes(*[k[order] for k in keys]))
        leads = np.empty(len(order), dtype=bool)
        # Several rows may hold the first occurrence when they share an id.
        leads[order] = place == place[np.flatnonzero(np.diff(group, prepend=-1))][group]
        return blocks.answer(table, leads, [len(c) // 8 for c in table.column("hash").to_pylist()])

    by_block = lambda rows: rows.groupBy("block")
    exact = by_block(packed).cogroup(by_block(estimates)).applyInArrow(
        ask_first, "slice int, block bigint, hash binary, second binary, rank binary, start binary"
    )
    firsts = stored(exact.groupBy("slice").applyInArrow(find_first, blocks.ANSWERS), "repeats").withColumn("step", F.lit(2))

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        table = blocks.unpack(block.column("rows")[0].as_py())
        windows = _Windows(table, length)
        windows.keep(_estimated_repeats(windows, _rows_of(answers, 1), slices))
        leads = blocks.read_answers(_rows_of(answers, 2), windows.hashes[windows.new], slices)
        first = np.flatnonzero(windows.new)
        group = np.cumsum(windows.new) - 1
        own_first = (windows.ranks == windows.ranks[first][group]) & (windows.starts == windows.starts[first][group])
        later = windows.at[~(own_first & leads[group])]
        edges = np.zeros(len(windows.text) + 1, dtype=np.int64)
        np.add.at(edges, later, 1)
        np.add.at(edges, later + length, -1)
        covered = np.cumsum(edges[:-1]) > 0
        kept, start = [], 0
        for words, end in zip(windows.words, windows.ends.tolist()):
            gone = covered[start:end]
            kept.append(b" ".join([w for w, g in zip(words, gone) if not g] if gone.any() else words))
            start = end
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[windows.ends], prepend=0)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": [len(w) for w in windows.words], "n_removed": removed, "kept": pa.array(kept, pa.binary())})

    found = by_block(packed).cogroup(by_block(estimates.unionByName(firsts))).applyInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    )
    return found.select("doc_id", "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
