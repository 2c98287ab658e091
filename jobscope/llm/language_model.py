"""Language-model scores from a trie of word sequences in Elias-Fano form.

The corpus is cut into blocks of encoded texts. A block asks for each of its
distinct words, pairs and triples once, and tells in the same message how often
it saw them in training texts. Messages go to shards by word and by context; a
shard adds the counts up, builds its part of the trie and answers every block.
So a frequent word costs one entry per block, however often it occurs, and no
part of the model has to fit on one machine.

A shard's trie holds contexts of one word and of two, with monotone pointers
(Elias-Fano: one bit per successor and one per context) to their successors,
and the successors, searched within their context, with the quantised share of
the sequence. The levels lie in memory-mapped files that have no name and
vanish with the task.

Model: p(w | u v) = (count(u v w) + prior * p(w | v)) / (count(u v) + prior);
p(w | v) follows in the same way from pairs and from p(w), the word's smoothed
share of the training tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.storage import stored

#: Tokens per block and, on average, per shard.
BLOCK_TOKENS = 3_000_000
#: A context's successors are dealt over at least so many shards, and over one in so many of a large corpus's shards:
#: the messages about a frequent word grow with the number of blocks.
CONTEXT_PARTS, CONTEXT_SHARE = 16, 256
#: Added to the count of every word, known or not.
ADDED = 0.1

END = xxhash.xxh3_64_intdigest(b"end of text")
START = np.uint64(xxhash.xxh3_64_intdigest(b"start of text"))
#: Turns the hashes of a context and its successor into one of the longer context.
FACTOR = np.uint64(xxhash.xxh3_64_intdigest(b"context") | 1)
#: A probability p is stored as 1 - log10(p) * CODES_PER_DIGIT; 0 stands for a pair that training texts don't have.
CODES_PER_DIGIT = 4000.0


def packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """The values compressed, their first bytes together, then their second ones; of ascending ones the gaps."""
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory-mapped file that the system removes when they are no longer used."""
    if not len(values):
        return values
    with TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


class Pointers:
    """Where each context's successors begin, as a bit per successor (1) and context (0)."""

    def __init__(self, sizes: np.ndarray):
        bits = np.ones((int(sizes.sum()) + len(sizes)) // 64 * 64 + 64, dtype=np.uint8)
        bits[np.cumsum(sizes + 1) - 1] = 0
        self.words = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        self.zeros = mapped(np.cumsum(64 - np.bitwise_count(self.words).astype(np.int64)))

    def ends(self, context: np.ndarray) -> np.ndarray:
        """Successors up to the end of each context: ones before its zero."""
        found = np.empty(len(context), dtype=np.int64)
        for a in range(0, len(context), 1 << 18):
            part = context[a : a + (1 << 18)]
            word = np.searchsorted(self.zeros, part, side="right")
            earlier = np.where(word > 0, self.zeros[word - 1], 0)
            bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            place = (np.cumsum(1 - bits, axis=1, dtype=np.uint8) == (part - earlier + 1)[:, None]).argmax(axis=1)
            found[a : a + len(part)] = word * 64 + place - part
        return found


class SequenceTrie:
    """Contexts, their successors and the quantised share of each pair in the training tokens."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray, tokens: int):
        first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(contexts) else np.zeros(0, np.int64)
        self.contexts = mapped(contexts[first])
        self.pointers = Pointers(np.diff(np.append(first, len(contexts))))
        self.successors = mapped(successors)
        self.codes = mapped((1 + np.rint(np.log10(tokens / counts) * CODES_PER_DIGIT)).astype(np.uint16))

    def codes_of(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Codes of pairs: ``contexts`` with ``sizes`` successors each."""
        if not len(self.contexts):
            return np.zeros(len(successors), dtype=np.uint16)
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        end = self.pointers.ends(at)
        begin = np.where(at > 0, self.pointers.ends(np.maximum(at - 1, 0)), 0)
        end = np.where(self.contexts[at] == contexts, end, begin)
        low, high = np.repeat(begin, sizes), np.repeat(end, sizes)
        last = high.copy()
        live = np.flatnonzero(low < high)
        while len(live):  # the first successor in the context that isn't smaller
            middle = (low[live] + high[live]) >> 1
            less = self.successors[middle] < successors[live]
            low[live[less]] = middle[less] + 1
            high[live[~less]] = middle[~less]
            live = live[low[live] < high[live]]
        inside = np.flatnonzero(low < last)
        codes = np.zeros(len(successors), dtype=np.uint16)
        hit = inside[self.successors[low[inside]] == successors[inside]]
        codes[hit] = self.codes[low[hit]]
        return codes


def _encode(rows: DataFrame) -> DataFrame:
    """Blocks of texts: doc_ids, train, lengths, tokens (numbers into words) and words (hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        ids: list = []
        train: list[bool] = []
        texts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
            block = {
                "block": (TaskContext.get().partitionId() << 24) + number,
                "doc_ids": ids, "train": train, "lengths": [len(t) for t in texts],
                "tokens": packed(tokens.astype(np.uint32)), "words": packed(words, ascending=True),
                "train_tokens": sum(len(t) for t, learn in zip(texts, train) if learn),
                "n_tokens": len(tokens),
            }
            return pa.RecordBatch.from_pylist([block], BLOCKS)

        gathered = 0
        for batch in batches:
            for doc_id, text, learn in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                texts.append(np.append(hashes, np.uint64(END)))
                ids.append(doc_id)
                train.append(learn)
                gathered += len(texts[-1])
                if gathered >= BLOCK_TOKENS:
                    yield close()
                    ids, train, texts, gathered, number = [], [], [], 0, number + 1
        if texts:
            yield close()

    return rows.mapInArrow(run, BLOCKS_DDL)


BLOCKS = pa.schema(
    {
        "block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "train": pa.list_(pa.bool_()), "lengths": pa.list_(pa.int32()),
        "tokens": pa.binary(), "words": pa.binary(), "train_tokens": pa.int64(), "n_tokens": pa.int64(),
    }
)
BLOCKS_DDL = "block bigint, doc_ids array<bigint>, train array<boolean>, lengths array<int>, tokens binary, words binary, train_tokens bigint, n_tokens bigint"
REQUEST_DDL = "block bigint, shard int, words binary, word_counts binary, contexts binary, sizes binary, successors binary, counts binary"
ANSWER_DDL = "block bigint, shard int, word_counts binary, codes binary, distinct bigint"


class Block:
    """A block's distinct words and sequences of ``order`` words or fewer, in the order in which they are asked for.

    A sequence is a context, its words but the last, and a successor. ``levels``
    tells for each length which sequence ends at each token, and ``before``
    which shorter one is its context.
    """

    def __init__(self, row: dict, shards: int, order: int):
        self.ids, self.lengths = row["doc_ids"], np.array(row["lengths"], dtype=np.int64)
        self.words = unpacked(row["words"], np.uint64, ascending=True)
        self.tokens = unpacked(row["tokens"], np.uint32)
        self.train = np.repeat(np.array(row["train"], dtype=bool), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.levels: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        contexts, successors, places = [], [], []
        shorter, hashes = self.tokens, self.words
        for _ in range(order - 1):
            hashes = np.append(hashes, START + np.uint64(len(self.levels)))  # what comes before a text's first word
            before = np.roll(shorter, 1)
            before[self.starts] = len(hashes) - 1
            found, ends = np.unique(before.astype(np.int64) * len(self.words) + self.tokens, return_inverse=True)
            shorter = ends.astype(np.uint32)
            del ends
            context, word = np.divmod(found, len(self.words))
            context, word = hashes[context], self.words[word]
            part = word % np.uint64(max(CONTEXT_PARTS, shards // CONTEXT_SHARE)) if not self.levels else np.uint64(0)
            places.append((((context >> np.uint64(8)) + part) % np.uint64(shards)).astype(np.int32))
            contexts.append(context.astype(np.uint32))
            successors.append((word >> np.uint64(32)).astype(np.uint32))
            self.levels.append(shorter)
            self.before.append(before)
            hashes = (context ^ (context >> np.uint64(29))) * FACTOR + word
        self.sizes = [len(c) for c in contexts]
        self.context, self.successor, self.shard = map(np.concatenate, (contexts, successors, places))
        self.word_shard = (self.words % np.uint64(shards)).astype(np.int32)
        self.word_order = np.argsort(self.word_shard, kind="stable")
        # Within a shard by context, then by successor.
        self.order = np.lexsort((self.successor, self.context, self.shard))

    def requests(self, block: int, shards: int) -> Iterator[dict]:
        word_counts = np.bincount(self.tokens[self.train], minlength=len(self.words)).astype(np.uint32)
        counts = np.concatenate([np.bincount(x[self.train], minlength=n).astype(np.uint32) for x, n in zip(self.levels, self.sizes)])
        asked = np.flatnonzero(np.bincount(self.word_shard, minlength=shards) + np.bincount(self.shard, minlength=shards))
        parts = lambda order, shard: np.split(order, np.searchsorted(shard[order], asked[1:]))
        for shard, words, own in zip(asked.tolist(), parts(self.word_order, self.word_shard), parts(self.order, self.shard)):
            contexts, sizes = np.unique(self.context[own], return_counts=True)
            yield {
                "block": block, "shard": shard, "words": packed(self.words[words], ascending=True), "word_counts": packed(word_counts[words]),
                "contexts": packed(contexts, ascending=True), "sizes": packed(sizes.astype(np.uint32)),
                "successors": packed(self.successor[own]), "counts": packed(counts[own]),
            }


def _summed(keys: tuple[np.ndarray, ...], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order (the first array leads) with their summed counts; those that count 0 are left out."""
    counted = counts > 0
    keys, counts = tuple(k[counted] for k in keys), counts[counted]
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    if not len(order):
        return list(keys), counts
    new = np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])
    first = np.flatnonzero(new)
    return [k[first] for k in keys], np.add.reduceat(counts[order], first)


def _answer(table: pa.Table, tokens: int) -> pa.Table:
    """Adds up the counts of a shard and answers each of its messages."""
    read = lambda name, kind, ascending=False: [unpacked(x.as_py(), kind, ascending) for x in table.column(name)]
    words, word_counts = read("words", np.uint64, True), read("word_counts", np.uint32)
    contexts, sizes = read("contexts", np.uint32, True), read("sizes", np.uint32)
    successors, counts = read("successors", np.uint32), read("counts", np.uint32)
    (known,), totals = _summed((np.concatenate(words),), np.concatenate(word_counts).astype(np.int64))
    spelled = np.concatenate([np.repeat(c, s) for c, s in zip(contexts, sizes)])
    (context, successor), seen = _summed((spelled, np.concatenate(successors)), np.concatenate(counts).astype(np.int64))
    trie = SequenceTrie(context, successor, seen, tokens)
    answers: list[bytes] = []
    for own in words:
        at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
        answers.append(packed(np.where(known[at] == own, totals[at], 0) if len(known) else np.zeros(len(own), np.int64)))
    codes = [packed(trie.codes_of(c, s, w)) for c, s, w in zip(contexts, sizes, successors)]
    distinct = pa.array([len(known)] * len(words), pa.int64())
    columns = [table.column("block"), table.column("shard"), pa.array(answers, pa.binary()), pa.array(codes, pa.binary()), distinct]
    return pa.table(columns, names=["block", "shard", "word_counts", "codes", "distinct"])


def _score(row: dict, answers: list[dict], shards: int, tokens: int, distinct: int, priors: Sequence[float]) -> pa.Table:
    """Scores of a block's texts from the answers of all shards."""
    block = Block(row, shards, len(priors) + 1)
    answers = sorted(answers, key=lambda a: a["shard"])
    counts, codes = np.empty(len(block.words), dtype=np.int64), np.empty(len(block.order), dtype=np.uint16)
    counts[block.word_order] = np.concatenate([unpacked(a["word_counts"], np.int64) for a in answers])
    codes[block.order] = np.concatenate([unpacked(a["codes"], np.uint16) for a in answers])
    share = (counts + ADDED) / (tokens + ADDED * (distinct + 1))
    texts = counts[block.words == np.uint64(END)]  # as many texts start as end
    p, shorter = share[block.tokens], counts
    for level, before, own, prior in zip(block.levels, block.before, np.split(codes, np.cumsum(block.sizes)[:-1]), priors):
        seen = np.where(own > 0, tokens * 10 ** ((1.0 - own) / CODES_PER_DIGIT), 0.0)
        p = (seen[level] + prior * p) / (np.append(shorter, texts)[before] + prior)
        shorter = seen
    of_text = lambda values: np.add.reduceat(values, block.starts)
    return pa.table(
        {
            "doc_id": pa.array(block.ids, pa.int64()),
            "n_tokens": block.lengths,
            "n_known": of_text((counts[block.tokens] > 0).astype(np.int64)),
            "base_score": of_text(np.log10(share)[block.tokens]),
            "score": of_text(np.log10(np.minimum(p, 1.0))),
        }
    )


def score_texts(
    docs: DataFrame, held_out: Column, priors: Sequence[float] = (2000.0, 20.0), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of every text under a model of the texts that aren't held out.

    ``held_out``: a boolean column expression over ``docs``. ``priors``: how many
    tokens the estimate from the shorter context counts for in contexts of one
    word, of two words and so on; their number sets how long contexts get. Returns doc_id,
    held_out, n_tokens, n_known (tokens that training texts have),
    train_tokens, base_score (each word by its own share) and score. Words are
    lower-cased in A-Z; every text ends with an end token.

    A null or empty text is a lone end token; repeated rows are scored, and
    learnt from, as often as they occur; a null ``held_out`` counts as false.
    With nothing to learn from, all words are equally unknown. Other columns
    are ignored.
    """
    learn = ~F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), learn.alias("train"))
    blocks = stored(_encode(rows), "lm-blocks")
    size = blocks.agg(F.sum("train_tokens").alias("train"), F.sum("n_tokens").alias("all")).first()
    tokens, shards = size["train"] or 0, max(1, -(-(size["all"] or 0) // BLOCK_TOKENS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for request in Block(row, shards, len(priors) + 1).requests(row["block"], shards):
                    yield pa.RecordBatch.from_pylist([request], REQUESTS)

    answers = stored(
        blocks.mapInArrow(ask, REQUEST_DDL).groupBy("shard").applyInArrow(lambda table: _answer(table, tokens), ANSWER_DDL), "lm-answers"
    )
    distinct = answers.groupBy("shard").agg(F.first("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0

    def finish(block: pa.Table, answer: pa.Table) -> pa.Table:
        return _score(block.to_pylist()[0], answer.to_pylist(), shards, tokens, distinct, priors)

    scored = (
        blocks.groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(finish, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    )
    return scored.withColumn("train_tokens", F.lit(size["train"] or 0).cast("long"))


REQUESTS = pa.schema(
    [("block", pa.int64()), ("shard", pa.int32())]
    + [(name, pa.binary()) for name in ("words", "word_counts", "contexts", "sizes", "successors", "counts")]
)
