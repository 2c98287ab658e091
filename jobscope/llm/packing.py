"""Token ids packed into rows of equal length for training.

Documents are tokenized, split where they are longer than a row, and packed by
best fit decreasing: the longest piece first, each into the row with the least
room that still holds it. A segment tree over the possible amounts of room
finds that row in logarithmic time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the tokenizer parts text before merging bytes: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that one task gathers before it packs them.
SHARD_TOKENS = 16_000_000

PACKED = pa.schema(
    {
        "input_ids": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
        "cu_seqlens": pa.list_(pa.int32()),
        "position_resets": pa.list_(pa.int32()),
    }
)
PACKED_DDL = "input_ids binary, doc_ids array<bigint>, doc_offsets array<bigint>, cu_seqlens array<int>, position_resets array<int>"


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class RoomTree:
    """Which amounts of room some open row has; finds the least one that is large enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]
        self.any = bytearray(2 * self.leaves)

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.leaves
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (room, row) with the least room of at least ``need``."""
        at = need + self.leaves
        while not self.any[at]:
            while at & 1:  # a right child: go on above
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        room = at - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[at] = 0
            while at > 1 and not self.any[at ^ 1]:
                at >>= 1
                self.any[at] = 0
        return room, row


def best_fit(lengths: np.ndarray, row_length: int) -> list[list[int]]:
    """Indexes of the pieces in each row; no piece is longer than a row."""
    rows: list[list[int]] = []
    tree = RoomTree(row_length)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        room, row = tree.take(need) or (row_length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > need:
            tree.add(room - need, row)
    return rows


def _pack(doc_ids: list[int | None], docs: list[np.ndarray], row_length: int, padding: int) -> pa.RecordBatch:
    pieces = [(d, at) for d, ids in enumerate(docs) for at in range(0, len(ids), row_length)]
    lengths = np.array([min(row_length, len(docs[d]) - at) for d, at in pieces], dtype=np.int64)
    columns: dict[str, list] = {name: [] for name in PACKED.names}
    for row in best_fit(lengths, row_length):
        ids = np.full(row_length, padding, dtype="<u4" if padding > 0xFFFF else "<u2")
        ends = [0]
        for d, at in (pieces[p] for p in row):
            piece = docs[d][at : at + row_length]
            ids[ends[-1] : ends[-1] + len(piece)] = piece
            ends.append(ends[-1] + len(piece))
        columns["input_ids"].append(ids.tobytes())
        columns["doc_ids"].append([doc_ids[pieces[p][0]] for p in row])
        columns["doc_offsets"].append([pieces[p][1] for p in row])
        columns["cu_seqlens"].append(ends)
        columns["position_resets"].append(ends[:-1])
    return pa.RecordBatch.from_pydict(columns, schema=PACKED)


def pack_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    row_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's token ids, packed into rows of ``row_length``.

    ``tokenizer_file``: a rank file that all executors can read; by default the
    multilingual one in the folder that TOKENIZER_DIR names. Each document ends
    with one end mark, the first id after the vocabulary, which also fills the
    end of rows. Returns one row per packed row:

    - input_ids: the ids as little-endian uint16 (uint32 for larger vocabularies)
    - doc_ids, doc_offsets: the document of each segment, and where in its ids the segment starts
    - cu_seqlens: ends of the segments, after a first 0
    - position_resets: where positions start again at 0

    A null or empty text is a single end mark, so every row is in the result;
    repeated rows are packed as often as they occur. An empty table gives no
    rows. Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        end = encoding.max_token_value + 1
        kind = np.uint32 if end > 0xFFFF else np.uint16
        ids: list[int | None] = []
        texts: list[np.ndarray] = []
        gathered = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                texts.append(np.append(tokens, end).astype(kind))
                ids.append(doc_id)
                gathered += len(texts[-1])
                if gathered >= SHARD_TOKENS:
                    yield _pack(ids, texts, row_length, end)
                    ids, texts, gathered = [], [], 0
        if texts:
            yield _pack(ids, texts, row_length, end)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, PACKED_DDL)
