"""Packing tokenized documents into training sequences by minimum bin slack.

A document's full windows are sequences of their own.  What is left of the
documents waits in a pool, and each further window takes the multiset of
waiting lengths that comes closest to filling it: a subset-sum table, kept as
one bit per reachable length, shows the best sum, and going back through the
table shows how many pieces of each length make it.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

END_ID = 1
# Remainders waiting at once in a task, at most.
POOL = 4096
# Longer texts are tokenized in parts, cut between a word and a space, where tokens never join.
PART_CHARS = 100_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict = {}


def byte_pair_encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids of a text under the 50k byte-level vocabulary whose rank file lies in ``folder``.

    One encoder per worker process is kept between tasks.
    """
    if folder not in _encoders:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[folder] = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                              special_tokens={"<|endoftext|>": len(ranks)})
    encoding = _encoders[folder]

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        while len(text) - start > PART_CHARS:
            cut = text.find(" ", start + PART_CHARS)
            while cut > 0 and not text[cut - 1].isalnum():
                cut = text.find(" ", cut + 1)
            if cut < 0:
                break
            ids += encoding.encode(text[start:cut], allowed_special="all")
            start = cut
        return ids + encoding.encode(text[start:], allowed_special="all")

    return encode


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as any choice can.

    ``counts`` has the number of waiting pieces by length.  Longer pieces are
    tried first, and the table ends as soon as the room can be filled.
    """
    mask = (1 << (room + 1)) - 1
    table, steps = [1], []
    for length in sorted(counts, reverse=True):
        left, chunk = min(counts[length], room // length), 1
        while left > 0:
            take = min(chunk, left)
            table.append((table[-1] | table[-1] << take * length) & mask)
            steps.append((length, take))
            left, chunk = left - take, chunk * 2
        if table[-1] >> room:
            break
    total, chosen = table[-1].bit_length() - 1, {}
    for (length, take), before in zip(reversed(steps), reversed(table[:-1])):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


class Packer:
    """Packs the documents of one task; ``rows`` gathers the finished pieces."""

    def __init__(self, capacity: int, first_sequence: int, with_ids: bool):
        self.capacity, self.sequence, self.with_ids = capacity, first_sequence, with_ids
        self.pool: dict[int, list] = {}
        self.waiting, self.most = 0, max(POOL, capacity)
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self.emit([(doc_id, start, ids[start:start + self.capacity], len(ids))])
        if full < len(ids):
            self.wait((doc_id, full, ids[full:].copy(), len(ids)))
        while self.waiting > self.most:
            self.fill()

    def wait(self, piece: tuple) -> None:
        self.pool.setdefault(len(piece[2]), []).append(piece)
        self.waiting += 1

    def take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def fill(self) -> None:
        """Finish one window, or several alike: the longest waiting piece and the best fill beside it."""
        longest = max(self.pool)
        counts = {length: len(pieces) for length, pieces in self.pool.items()}
        counts[longest] -= 1
        chosen = best_fill(counts, self.capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        slack = self.capacity - sum(length * n for length, n in chosen.items())
        alike = min(len(self.pool[length]) // n for length, n in chosen.items()) if not slack else 1
        for _ in range(alike):
            window = [self.take(length) for length, n in chosen.items() for _ in range(n)]
            if slack and self.pool:  # no choice fills it, so a piece is cut to fit
                doc_id, start, ids, total = self.take(max(self.pool))
                window.append((doc_id, start, ids[:slack], total))
                self.wait((doc_id, start + slack, ids[slack:], total))
            self.emit(window)

    def emit(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            row = (doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset)
            self.rows.append((*row, ids) if self.with_ids else row)
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Pack what still waits; the last rest becomes sequences whose lengths are powers of two and need no padding."""
        while sum(length * len(pieces) for length, pieces in self.pool.items()) >= self.capacity:
            self.fill()
        rest = [self.take(length) for length in sorted(self.pool, reverse=True) for _ in range(len(self.pool[length]))]
        left = sum(len(piece[2]) for piece in rest)
        while left:
            room = 1 << left.bit_length() - 1
            left, window = left - room, []
            while room:
                doc_id, start, ids, total = rest.pop(0)
                window.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(window[-1][2])
            self.emit(window)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack documents (``doc_id, text``) into sequences of at most ``capacity`` tokens; one row for each piece.

    A piece has ``doc_id, start`` (tokens of its document before it),
    ``length, ids_crc32, doc_tokens, sequence_id, offset`` (its place in the
    sequence) and, if asked for, its ``ids``.  Every document ends with the
    end id; a NULL text is empty, so that id is all it has.  Sequences are
    full but for the last few of each task, whose lengths are powers of two.
    ``capacity`` must be a power of two.  Repeated rows are packed as often as
    they occur.  Each task packs what it reads: no shuffle, bounded memory.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"capacity {capacity} is not a power of two")
    types = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
             "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
    if with_ids:
        types["ids"] = pa.list_(pa.int32())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33, with_ids)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[] for _ in types]
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.array([*encode(text.as_py() or ""), END_ID], "<u4"))
                if len(packer.rows) >= 4096:
                    yield flush()
        packer.finish()
        yield flush()

    schema = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name in types)
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(pack, schema)
