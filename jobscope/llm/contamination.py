"""Benchmark decontamination with an FM-index per shard of documents.

Each task gathers documents into shards, indexes a shard's words (Burrows-
Wheeler transform, wavelet matrix for ranks, sampled suffix positions) and
searches all benchmark phrases in it at once, backwards from their last word.
Occurrences are merged into spans of words to remove.

Words that no benchmark item uses can't be part of an occurrence, so the index
holds only the runs of benchmark words that are long enough for a phrase. That
changes no result and keeps the index small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.storage import stored

WINDOW = 13
#: A shard is closed once it has this many words.
SHARD_WORDS = 4_000_000
#: Characters of benchmark text that one pass over the documents looks for; they take about 80 bytes each in memory.
PASS_CHARS = 1_000_000
#: Every so many text positions keep their place in the suffix order.
SAMPLE_STEP = 16

#: Bytes between words become blanks and A-Z lower case; digits, letters and all bytes of other characters stay.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of benchmark items, as numbers of words, and the items that have them."""

    def __init__(self, items: Sequence[tuple[str, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            # 0 ends the text of an index, 1 parts its runs.
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in split_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).add(item_id)
        self.owners = [sorted(v) for v in owners.values()]
        self.lengths = np.array([len(p) for p in owners], dtype=np.int64)
        self.shortest = int(self.lengths.min()) if owners else 0
        width = int(self.lengths.max()) if owners else 0
        self.backwards = np.zeros((len(owners), width), dtype=np.int64)  # last word first
        for row, phrase in zip(self.backwards, owners):
            row[: len(phrase)] = phrase[::-1]


class Bits:
    """A bit vector with ranks: ones before a position from counts per 64 bits."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in sorted order, by doubling the compared length."""
    n, step = len(text), 1
    _, rank = np.unique(text, return_inverse=True)
    while True:
        later = np.full(n, -1, dtype=np.int64)
        later[: n - step] = rank[step:]
        key = rank.astype(np.int64) * (n + 1) + later + 1
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        new = np.empty(n, dtype=np.int64)
        new[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
        rank, step = new, step * 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Backward search and location over a text of small numbers that ends with its only 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, Bits, int]] = []
        symbols = len(self.first) - 1
        start = np.zeros(symbols, dtype=np.int64)
        every = np.arange(symbols)
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bit = (last >> shift) & 1
            level = (shift, Bits(bit.astype(np.uint8)), int((bit == 0).sum()))
            self.levels.append(level)
            start = self._down(level, every, start)
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        self.start = start
        self.sampled = Bits((order % SAMPLE_STEP == 0).astype(np.uint8))
        self.samples = order[order % SAMPLE_STEP == 0]

    @staticmethod
    def _down(level: tuple[int, Bits, int], symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        shift, bits, zeros = level
        ones = bits.rank(at)
        return np.where((symbol >> shift) & 1, zeros + ones, at - ones)

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row of the suffixes that start with ``symbol`` and go on like those before row ``at``."""
        for level in self.levels:
            at = self._down(level, symbol, at)
        return self.first[symbol] + at - self.start[symbol]

    def search(self, backwards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of suffixes that begin with each phrase: first and end."""
        low, high = np.zeros(len(backwards), dtype=np.int64), np.full(len(backwards), self.size, dtype=np.int64)
        for column in backwards.T:
            live = np.flatnonzero((column > 0) & (low < high))
            known = column[live] < len(self.start)
            high[live[~known]] = low[live[~known]]
            live = live[known]
            low[live], high[live] = self.step(column[live], low[live]), self.step(column[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back through the text until one is sampled."""
        rows, found, left = rows.copy(), np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for back in range(SAMPLE_STEP):
            here = self.sampled.get(rows[left]) == 1
            done = left[here]
            found[done] = self.samples[self.sampled.rank(rows[done])] + back
            left = left[~here]
            if not len(left):
                break
            at, symbol = rows[left], np.zeros(len(left), dtype=np.int64)
            for shift, bits, zeros in self.levels:
                bit, ones = bits.get(at).astype(np.int64), bits.rank(at)
                symbol |= bit << shift
                at = np.where(bit, zeros + ones, at - ones)
            rows[left] = self.first[symbol] + at - self.start[symbol]
        return found


def search_shard(docs: list[np.ndarray], phrases: Phrases) -> tuple[list[list[dict]], list[list[str]]]:
    """Merged spans of benchmark words and the items found, for each document's word numbers (0: no benchmark word)."""
    spans: list[list[dict]] = [[] for _ in docs]
    items: list[set[str]] = [set() for _ in docs]
    sizes = np.array([len(d) + 1 for d in docs])
    words = np.zeros(int(sizes.sum()), dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    for at, doc in zip(starts, docs):
        words[at : at + len(doc)] = doc
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (words > 0).view(np.int8), [0]])))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= max(1, phrases.shortest)
    begins, ends = begins[long], ends[long]
    if not len(begins) or not len(phrases.lengths):
        return spans, [[] for _ in docs]
    # Runs one after the other, each with the 0 behind it, which becomes the mark between runs.
    lengths = ends - begins + 1
    place = np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    index = FMIndex(np.concatenate([np.maximum(words[place], 1), [0]]))
    low, high = index.search(phrases.backwards)
    counts = high - low
    phrase = np.repeat(np.arange(len(counts)), counts)
    if not len(phrase):
        return spans, [[] for _ in docs]
    rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(phrase))
    at = place[index.locate(rows)]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[phrase], -1)
    hit = np.diff(np.concatenate([[0], (np.cumsum(change)[:-1] > 0).view(np.int8), [0]]))
    for begin, end in zip(np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)):
        doc = int(np.searchsorted(starts, begin, side="right")) - 1
        spans[doc].append({"start": int(begin - starts[doc]), "end": int(end - starts[doc])})
    pairs = np.unique(np.stack([np.searchsorted(starts, at, side="right") - 1, phrase]), axis=1)
    for doc, which in pairs.T:
        items[doc].update(phrases.owners[which])
    return spans, [sorted(x) for x in items]


FOUND = pa.struct({"n_words": pa.int64(), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "items": pa.list_(pa.string())})
FOUND_DDL = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


def _find(rows: DataFrame, phrases: Phrases) -> DataFrame:
    """Adds ``found`` to (row, text)."""
    shared = rows.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        waiting: list[tuple[pa.RecordBatch, int]] = []
        docs: list[np.ndarray] = []

        def close() -> Iterator[pa.RecordBatch]:
            spans, items = search_shard(docs, known)
            at = 0
            for batch in waiting:
                end = at + batch.num_rows
                found = [{"n_words": len(docs[i]), "spans": spans[i], "items": items[i]} for i in range(at, end)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, FOUND)], [*batch.schema.names, "found"])
                at = end
            waiting.clear()
            docs.clear()

        gathered = 0
        for batch in batches:
            for text in batch.column("text"):
                words = split_words(text.as_py())
                docs.append(np.fromiter((known.vocabulary.get(w, 0) for w in words), np.int32, len(words)))
                gathered += len(words)
            waiting.append(batch)
            if gathered >= SHARD_WORDS:
                yield from close()
                gathered = 0
        if waiting:
            yield from close()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, found {FOUND_DDL}")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Benchmark text in every document.

    ``benchmark``: item_id, text. A phrase is ``window`` consecutive words of
    an item, or the whole item if it has fewer. Returns, after the columns of
    ``docs`` named in ``keep``: doc_id, n_words, n_hit (words inside any
    occurrence), n_items, items (their ids as strings, sorted), spans (merged
    runs of such words: start, end, counted in words) and contaminated (the hit
    words are at least ``min_share`` of all).

    Null and empty texts have no words. Repeated documents and items change
    nothing for the others; items that share an id are one item. The benchmark
    is looked for in as many passes as its size needs, so no part of it that is
    sent to the tasks grows without bound.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, ceil(chars / PASS_CHARS))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    rows = docs.select(
        *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    rest = rows.columns[:-1]
    found = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        rows = _find(rows, Phrases([(r.item_id, r.text) for r in part], window)).withColumnRenamed("found", f"found_{k}")
        # A pass is written before the next one begins, so a task holds the phrases of one pass only.
        rows = rows.drop("text") if k == passes - 1 else stored(rows, "contamination")
        found.append(f"found_{k}")
    spans = F.array_sort(F.flatten(F.array(*[f"{f}.spans" for f in found])))
    merged = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("hit"), F.greatest(a["end"], s["end"]).alias("end")
        ),
    )["hit"]
    results = {
        "doc_id": F.col("doc_id"),
        "n_words": F.col("found_0.n_words"),
        "n_hit": F.col("n_hit"),
        "n_items": F.size("items").cast("long"),
        "items": F.col("items"),
        "spans": F.col("spans"),
        "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * min_share),
    }
    return (
        rows.select(*rest, F.col("found_0.n_words").alias("n_words"), *found)
        .withColumn("n_hit", merged)
        .withColumn("spans", spans)
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{f}.items" for f in found])))))
        .select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], *[v.alias(k) for k, v in results.items() if k not in keep])
    )
