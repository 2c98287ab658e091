"""Near-duplicate documents: links between texts whose word shingles overlap.

Every document is a set of hashed shingles. Counting the hashes by group gives
a point; the overlap of two sets is at most the sum of the smaller counts of
their points. Documents that may be alike meet in blocks, an R-tree over the
points of a block finds those whose bound is high enough, and only documents
that hang together this way have their whole sets compared.

Equal sets are one node from the start. In a block, documents are walked
through from neighbour to neighbour, so a large group of near copies costs one
edge per document, not one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.components import components
from jobscope.llm.lookup import split_by_ids
from jobscope.llm.storage import stored

SHINGLE_WORDS = 3
GROUPS = 64
#: Two sets that are just alike enough miss each other once in 10**MISS_DIGITS pairs at most.
MISS_DIGITS = 8
#: A block with more documents is dealt into parts, and every two parts meet in a block of their own.
BLOCK_DOCS = 4_000
#: The same for comparing whole sets, in shingles.
BLOCK_SHINGLES = 2_000_000
#: Parts into which the rows of a block are dealt while they look up whether it is heavy.
SALTS = 64
#: Rows that one task takes from several small blocks.
TASK_ROWS = 100_000

_ODD = [np.uint64(int(xxhash.xxh3_64_intdigest(str(i)) | 1)) for i in range(3)]


def _orders(percent: int) -> list[np.uint64]:
    """Factors that order hashes anew, as many as let sets with ``percent`` in common share a smallest hash under one."""
    n = 1 if percent >= 100 else ceil(round(MISS_DIGITS / -log10(1 - percent / 100), 6))
    return [np.uint64(int(xxhash.xxh3_64_intdigest(f"order {i}") | 1)) for i in range(n)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[-1]
    x = (x ^ (x >> np.uint64(29))) * _ODD[-2]
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, an empty one has none."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = min(words, len(hashes))
    if not n:
        return hashes
    total = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = _mixed(total * _ODD[-3] + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(total)


class CountTree:
    """An R-tree over count vectors; a node keeps the largest count of each group and the smallest set below it."""

    FAN = 16

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        # Sets of like size stand together, and among them those alike in their fullest groups.
        self.order = np.lexsort((counts.argmax(axis=1), sizes))
        self.levels = [(counts[self.order].astype(np.int64), sizes[self.order])]
        while len(self.levels[-1][1]) > self.FAN:
            high, low = self.levels[-1]
            at = np.arange(0, len(low), self.FAN)
            self.levels.append((np.maximum.reduceat(high, at), np.minimum.reduceat(low, at)))

    def search(self, counts: np.ndarray, size: int, percent: int, live: np.ndarray) -> np.ndarray:
        """Live points whose sets may have ``percent`` of the union in common with the given one."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, low = self.levels[depth]
            if depth == 0:
                at = at[live[self.order[at]]]
            overlap = np.minimum(high[at], counts).sum(axis=1)
            at = at[overlap * (100 + percent) >= percent * (low[at] + size)]
            if depth:
                at = (at[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


def _walk(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """(first, other) for all points that hang together with ``first``; each point is asked for neighbours once."""
    live = np.ones(n, dtype=bool)
    for first in range(n):
        if not live[first]:
            continue
        live[first] = False
        waiting = [first]
        while waiting:
            near = neighbours(waiting.pop(), live)
            live[near] = False
            for other in near.tolist():
                yield first, other
                waiting.append(other)


def _edges(pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _blocks(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of each key that at least two rows have."""
    order = np.argsort(keys, kind="stable")
    ends = np.flatnonzero(np.diff(keys[order])) + 1
    for a, b in zip([0, *ends], [*ends, len(order)]):
        if b - a > 1:
            yield order[a:b]


def _possible_links(table: pa.Table, percent: int) -> pa.Table:
    """Edges between documents of a block whose count vectors allow a link."""
    ids, sizes = table.column("doc_id").to_numpy(), table.column("n").to_numpy()
    vectors = table.column("counts").to_pylist()
    pairs: list[tuple[int, int]] = []
    for rows in _blocks(table.column("block").to_numpy()):
        counts = np.array([np.frombuffer(vectors[r], np.uint8 if len(vectors[r]) == GROUPS else np.uint32) for r in rows], dtype=np.int64)
        tree = CountTree(counts, sizes[rows])
        found = _walk(len(rows), lambda i, live: tree.search(counts[i], int(sizes[rows[i]]), percent, live))
        pairs.extend((int(ids[rows[a]]), int(ids[rows[b]])) for a, b in found)
    return _edges(sorted(set(pairs)))


def _true_links(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Edges between documents of a block whose whole sets are alike enough."""
    ids, texts = table.column("doc_id").to_numpy(), table.column("text")
    pairs: list[tuple[int, int]] = []
    for rows in _blocks(table.column("block").to_numpy()):
        sets = [shingles(texts[int(r)].as_py(), words) for r in rows]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        distinct, members = np.unique(np.concatenate(sets), return_inverse=True)
        counts = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets])
        tree, marked = CountTree(counts, sizes), np.zeros(len(distinct), dtype=np.int64)

        def alike(i: int, live: np.ndarray) -> np.ndarray:
            near = tree.search(counts[i], int(sizes[i]), percent, live)
            own = members[ends[i] - sizes[i] : ends[i]]
            marked[own] = 1
            shared = np.array([marked[members[ends[j] - sizes[j] : ends[j]]].sum() for j in near], dtype=np.int64)
            marked[own] = 0
            return near[shared * 100 >= percent * (sizes[i] + sizes[near] - shared)]

        pairs.extend((int(ids[rows[a]]), int(ids[rows[b]])) for a, b in _walk(len(rows), alike))
    return _edges(sorted(set(pairs)))


def _dealt(rows: DataFrame, weight: str, most: int) -> DataFrame:
    """Splits blocks (column ``block``) that weigh more than ``most`` into parts and lets every two parts meet."""
    heavy = rows.groupBy("block").agg(F.sum(weight).alias("total")).filter(F.col("total") > most)
    heavy = heavy.select("block", F.ceil(F.col("total") / most).cast("int").alias("parts"))
    # Heavy blocks are few; a copy of their line for every salt lets the rows of one block be dealt over many tasks.
    heavy = heavy.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part))
    )
    return rows.join(heavy, ["block", "salt"], "left").withColumn("meeting", F.explode(meets)).withColumn("block", F.xxhash64("block", "meeting")).drop("meeting", "parts", "salt")


def _sketches(docs: DataFrame, words: int, orders: list[np.uint64]) -> DataFrame:
    """n (shingles), set (a hash of the whole set), smallest (hashes to meet by) and counts of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                own = shingles(text.as_py(), words)
                counts = np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=GROUPS)
                smallest = [int((_mixed(own * order)).min().view(np.int64)) for order in orders] if len(own) else []
                kind = np.uint8 if counts.max() < 256 else np.uint32
                rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), smallest, counts.astype(kind).tobytes()))
            n, whole, smallest, counts = zip(*rows) if rows else ([], [], [], [])
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(whole, pa.binary()), pa.array(smallest, pa.list_(pa.int64())), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "set", "smallest", "counts"])

    return docs.mapInArrow(run, "doc_id bigint, n bigint, set binary, smallest array<bigint>, counts binary")


def link_similar(
    docs: DataFrame, percent: int = 90, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of ``words``-word shingles have at least
    ``percent`` of their union in common; component_id is the smallest doc_id
    that links lead to. A null or empty text has no shingles and links with
    nothing. Rows that share an id are one document with several texts. Rows
    without an id stay without a component. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    orders = _orders(percent)
    sketches = stored(_sketches(rows, words, orders), "sketches")
    nodes = sketches.filter("n > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "n", "smallest", "counts")).alias("first")
    firsts = stored(nodes.groupBy("set").agg(first).select("set", "first.*"), "sketches")
    same = firsts.select("set", F.col("doc_id").alias("node"))

    meetings = firsts.select("doc_id", "n", "counts", F.posexplode("smallest").alias("which", "least"), F.lit(1).alias("one"))
    meetings = meetings.withColumn("block", F.xxhash64("which", "least")).drop("which", "least")
    tasks = lambda amount, most: max(1, -(-int(amount or 0) // most))
    spread = tasks(firsts.count() * len(orders), TASK_ROWS)
    possible = (
        _dealt(meetings, "one", BLOCK_DOCS).select("doc_id", "n", "counts", "block")
        .groupBy(F.pmod("block", F.lit(spread)).alias("task"))
        .applyInArrow(lambda table: _possible_links(table, percent), "a bigint, b bigint")
    )
    clusters = stored(components(possible).select(F.col("node").alias("doc_id"), F.col("component").alias("block")), "similar")

    compared = _dealt(clusters.join(firsts.groupBy("doc_id").agg(F.sum("n").alias("n")), "doc_id"), "n", BLOCK_SHINGLES)
    spread = tasks(compared.agg(F.sum("n")).first()[0], BLOCK_SHINGLES)
    texts, _ = split_by_ids(rows, clusters)
    links = (
        texts.join(compared.select("doc_id", "block"), "doc_id").groupBy(F.pmod("block", F.lit(spread)).alias("task"))
        .applyInArrow(lambda table: _true_links(table, words, percent), "a bigint, b bigint")
    )
    # A document and the first one with the same set are linked too.
    found = components(links).withColumnRenamed("component", "component_id")
    return (
        sketches.join(same, "set", "left").join(found, "node", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.when(F.col("n") > 0, F.coalesce("component_id", "node")).otherwise(F.col("doc_id"))).alias("component_id"),
        )
    )
