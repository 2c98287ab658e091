"""Texts in blocks that ask about their windows of words.

A question such as "does this window occur anywhere else" spans all texts, and
the table that answers it fits no single task. Both sides are therefore split:
texts are packed in blocks of bounded size, and the space of window hashes in
slices of bounded size. A block sends every slice its share of the block's
distinct hashes; the slice answers with one bit for each. What is moved follows
the text, and a window that very many texts share costs each block one hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobscope.llm.storage import stored

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 6_000_000
#: Hashes that a slice answers for.
SLICE_HASHES = 4_000_000

ANSWERS = "block bigint, slice int, bits binary"

BASES = np.array([0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
_INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in BASES], dtype=np.uint64)


def pack_blocks(texts: DataFrame, job: str) -> DataFrame:
    """A stored table of blocks: block (a random id), n_bytes and rows (the rows of ``texts`` as an Arrow stream).

    The column ``text`` of ``texts`` is binary.
    """

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for batch in batches:
                writer.write_batch(batch)
        block = int.from_bytes(os.urandom(8), "little") >> 1
        size = sum(int(text_bytes(b).sum()) for b in batches)
        return pa.RecordBatch.from_pydict({"block": [block], "n_bytes": [size], "rows": [sink.getvalue().to_pybytes()]})

    def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            ends = size + np.cumsum(text_bytes(batch))
            start = 0
            while start < batch.num_rows:
                end = min(int(np.searchsorted(ends, BLOCK_BYTES)) + 1, batch.num_rows)
                waiting.append(batch.slice(start, end - start))
                if ends[end - 1] >= BLOCK_BYTES:
                    yield packed(waiting)
                    waiting, ends = [], ends - ends[end - 1]
                start = end
            size = int(ends[-1]) if batch.num_rows else size
        if waiting:
            yield packed(waiting)

    return stored(texts.mapInArrow(run, "block bigint, n_bytes bigint, rows binary"), job)


def unpack(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def prefix_hashes(words: np.ndarray, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial in the word hashes, and for each position the factor that shifts a sum back to it.

    The hash of the words from i up to j is (sums[j] - sums[i]) * factors[i].
    ``which`` selects one of two polynomials. Arithmetic is modulo 2**64, where
    an odd base can be divided out.
    """
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * np.cumprod(np.full(len(words), BASES[which])), out=sums[1:])
    return sums, np.cumprod(np.full(len(words) + 1, _INVERSES[which]))


def window_hashes(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    n = max(len(words) - length + 1, 0)
    sums, factors = prefix_hashes(words, which)
    return (sums[length:] - sums[:n]) * factors[:n]


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each hash; rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)


def in_slices(hashes: np.ndarray, slices: int) -> Iterator[tuple[int, int, int]]:
    """(slice, start, end) of each slice's share of sorted hashes."""
    if len(hashes):
        own = slice_of(hashes, slices)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [len(own)]])
        yield from ((int(own[a]), int(a), int(b)) for a, b in zip(starts, starts[1:]))


def answer(asked: pa.Table, marks: np.ndarray, sizes: Iterable[int]) -> pa.Table:
    """One row of bits for every row that a slice was asked; ``marks`` holds the answers of all rows in turn."""
    ends = np.cumsum([0, *sizes])
    bits = [np.packbits(marks[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
    return pa.table({"block": asked.column("block"), "slice": asked.column("slice"), "bits": pa.array(bits, pa.binary())})


def read_answers(answers: pa.Table, hashes: np.ndarray, slices: int) -> np.ndarray:
    """The answer to each of a block's sorted hashes, from the rows of bits that it got back."""
    bits = dict(zip(answers.column("slice").to_pylist(), answers.column("bits").to_pylist()))
    marks = np.zeros(len(hashes), dtype=bool)
    for s, a, b in in_slices(hashes, slices):
        marks[a:b] = np.unpackbits(np.frombuffer(bits[s], np.uint8), count=b - a)
    return marks
