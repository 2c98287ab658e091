"""Stretches of text that repeat with a period, found in tiles.

A run is a stretch of words in which each word equals the one a period later.
Periods are sought octave by octave. Each text is cut into overlapping tiles
whose length follows the octave, so a tile sees four periods of every run that
reaches into it. In a tile a block of words is looked up among the following
ones; the smallest step at which it recurs is the period, and the Z-values at
both ends (how many words on equal those a period later) give the part of the
run that lies in the tile. The parts are shuffled by text and period and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm import blocks

#: A tile moves on by this many words at least; octaves whose tiles are no longer share them.
TILE_WORDS = 8_192
#: Tiles of texts with more bytes are dealt out over all tasks.
LONG_TEXT_BYTES = 8_000_000
#: Words that are searched together.
SEARCH_WORDS = 500_000

TILE = "doc_id bigint, text_hash bigint, first int, last int, start bigint, words binary"
PART = "doc_id bigint, text_hash bigint, period bigint, start bigint, end bigint"


def tiles(n: int) -> Iterator[tuple[int, int, int, int]]:
    """(first octave, last octave, start, end) of the tiles of a text of ``n`` words.

    An octave o holds the periods from 2**o up to twice that. Tiles overlap by
    five times 2**o words, so the text around each border is whole in one of them.
    """
    top = max(n // 4, 1).bit_length() - 1
    first = 0
    while first <= top and n >= 6:
        last = min(max(first, (TILE_WORDS // 16).bit_length() - 1), top)
        step = max(TILE_WORDS, 16 << last)
        for start in range(0, n, step):
            yield first, last, start, min(start + step + (5 << last), n)
        first = last + 1


class _Search:
    """Tiles laid end to end; words of different tiles never count as equal."""

    def __init__(self, words: list[np.ndarray]):
        self.ends = np.cumsum([len(w) for w in words])
        self.tile = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # Word numbers become hashes by a multiplication and a shift, apart for each tile.
        mixed = (np.concatenate(words).astype(np.uint64) + (self.tile.astype(np.uint64) << np.uint64(32)) + np.uint64(1)) * blocks.BASES[0]
        self.words = (mixed ^ (mixed >> np.uint64(29))) * blocks.BASES[1]

    def z_values(self, at: np.ndarray, period: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from each place on (or before it) equal those a period later, within the tile."""
        begin = self.ends[self.tile[at]] - np.bincount(self.tile, minlength=len(self.ends))[self.tile[at]]
        low, high = np.zeros_like(at), (at - begin) if back else self.ends[self.tile[at]] - at - period
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            start = at - middle if back else at
            same = self._hash(start, middle) == self._hash(start + period, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def _hash(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.inverse[start]

    def parts(self, octaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(tile, period, start, end) of stretches whose words equal those a period later; ``octaves``: first and last of each tile."""
        self.prefix, self.inverse = blocks.prefix_hashes(self.words)
        for octave in range(int(octaves[:, 0].min()), int(octaves[:, 1].max()) + 1):
            step, block = 1 << octave, 2 << octave
            hashes = blocks.window_hashes(self.words, block)
            at = np.arange(0, len(hashes), step)
            own = self.tile[at]
            at = at[(octaves[own, 0] <= octave) & (octave <= octaves[own, 1]) & (at + step + block <= self.ends[own])]
            if not len(at):
                continue
            steps = np.arange(1, block)
            again = hashes[np.minimum(at[:, None] + steps, len(hashes) - 1)] == hashes[at][:, None]
            period = again.argmax(axis=1) + 1
            # A shorter period belongs to a lower octave.
            found = again.any(axis=1) & (period >= step) & (at + period + block <= self.ends[self.tile[at]])
            at, period = at[found], period[found]
            start, end = at - self.z_values(at, period, back=True), at + self.z_values(at, period)
            for tile, q, a, b in np.unique(np.stack([self.tile[at], period, start, end], axis=1), axis=0).tolist():
                yield tile, q, a, b


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to tiles of word numbers; equal words of a text have equal numbers."""
    for batch in batches:
        rows: list[tuple] = []
        waiting = 0
        for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
            words, numbers = (text or b"").split(), {}
            ids = np.fromiter(map(numbers.setdefault, words, count()), np.uint32, len(words))
            for first, last, start, end in tiles(len(ids)):
                rows.append((doc_id, text_hash, first, last, start, ids[start:end].tobytes()))
                waiting += end - start
                if waiting >= SEARCH_WORDS:
                    yield _batch(rows, TILE_SCHEMA)
                    rows, waiting = [], 0
        yield _batch(rows, TILE_SCHEMA)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles to the parts of runs in them."""
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        sizes = np.array([len(w) // 4 for w in columns[5]], dtype=np.int64)
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // SEARCH_WORDS)) + 1):
            if not len(rows):
                continue
            search = _Search([np.frombuffer(columns[5][r], np.uint32) for r in rows])
            octaves = np.array([(columns[2][r], columns[3][r]) for r in rows])
            begins = (search.ends - sizes[rows]).tolist()
            found = []
            for tile, period, start, end in search.parts(octaves):
                r = rows[tile]
                shift = columns[4][r] - begins[tile]
                found.append((columns[0][r], columns[1][r], period, start + shift, end + shift))
            yield _batch(found, PART_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
TILE_SCHEMA, PART_SCHEMA = (pa.schema([(n, _TYPES[t]) for n, t in (c.split() for c in s.split(", "))]) for s in (TILE, PART))


def _joined(parts: DataFrame) -> DataFrame:
    """Parts of the same text and period that overlap or touch, joined; ``end`` is where equality with a period later ends."""
    key = ["doc_id", "text_hash", "period"]
    before = Window.partitionBy(*key).orderBy("start", "end")
    fresh = F.col("start") > F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    numbered = parts.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*key, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = (text or b"").split()
            gone = np.zeros(len(words), dtype=bool)
            for run in runs:
                gone[run["start"] + run["period"] : run["start"] + run["length"]] = True
            texts.append(b" ".join([w for w, g in zip(words, gone) if not g] if runs else words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])


def find_runs(docs: DataFrame, times: int = 4, min_words: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, runs and collapsed_text of every row.

    A run repeats its smallest period ``times`` times or more (four at least),
    has ``min_words`` words (six at least) and can't be extended on either
    side. runs holds start, period and length of each, in words, by start, then
    period. collapsed_text lacks every word that some run contains after its
    first period; the others are joined by one space.

    A null text is an empty one; it has no runs. Rows equal in id and text get
    equal results, with or without an id. Other columns are ignored.
    """
    if times < 4 or min_words < 6:
        raise ValueError("runs of fewer than four periods or six words can't be found")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    )
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > LONG_TEXT_BYTES
    cut = texts.filter(~long).mapInArrow(_cut, TILE).unionByName(texts.filter(long).mapInArrow(_cut, TILE).repartition("text_hash", "first", "start"))
    length = F.col("end") - F.col("start") + F.col("period")
    runs = (
        _joined(cut.mapInArrow(_solve, PART)).withColumn("length", length)
        .filter((F.col("length") >= min_words) & (F.col("length") >= times * F.col("period")))
        .groupBy(F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_hash") == F.col("run_hash"))
    found = texts.join(runs, same, "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"))
    collapsed = found.mapInArrow(_collapse, f"doc_id bigint, runs {runs.schema['runs'].dataType.simpleString()}, collapsed binary")
    return collapsed.select("doc_id", "runs", F.col("collapsed").cast("string").alias("collapsed_text"))


def strongest_run(runs: Column) -> Column:
    """start, period and length of the run with the most periods; the first of equals, null if there is none."""
    # Quotients of whole numbers below 2**26 are equal as doubles only if they are equal.
    ranked = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)


def run_digests(found: DataFrame) -> DataFrame:
    """One line per document of ``find_runs``: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = strongest_run(F.col("runs"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
