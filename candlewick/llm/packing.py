"""Packing documents into fixed-length training sequences with minimum bin slack."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import in_slices
from candlewick.llm.vocab import word_vocabulary

#: Token ids that a task holds before it packs them (4 bytes each).
BUFFER_TOKENS = 8_000_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def closest_fill(lengths: list[int], copies: dict[int, int], room: int) -> list[int]:
    """The multiset of lengths whose sum comes closest to `room` without passing it.

    Bit s of `reach` says that a sum of s can be made. Longest lengths come
    first, and the search ends as soon as `room` itself can be made. `lengths`
    are the distinct ones in ascending order.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        steps.append((length, reach))
        left, block = min(copies[length], room // length), 1
        while left:
            block = min(block, left)
            reach |= (reach << (length * block)) & mask
            left, block = left - block, block * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen.append(length)
    return chosen


class Remains:
    """Pieces still to be packed, by length: (document, start) each."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self.copies: dict[int, int] = {}
        self.pieces: dict[int, list[tuple[int, int]]] = {}
        self.total = 0

    def add(self, length: int, piece: tuple[int, int]) -> None:
        if length not in self.copies:
            insort(self.lengths, length)
            self.copies[length], self.pieces[length] = 0, []
        self.copies[length] += 1
        self.pieces[length].append(piece)
        self.total += length

    def take(self, length: int) -> tuple[int, int]:
        piece = self.pieces[length].pop()
        self.copies[length] -= 1
        self.total -= length
        if not self.copies[length]:
            del self.copies[length], self.pieces[length]
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return piece

    def fill(self, room: int) -> Iterator[tuple[int, int, int]]:
        """Pieces (document, start, length) of one sequence of exactly `room` tokens.

        The longest piece goes in first, then the closest fill of the rest. If
        that leaves a gap, the longest remaining piece is cut to close it.
        """
        if self.lengths[-1] <= room:
            length = self.lengths[-1]
            yield (*self.take(length), length)
            room -= length
            for length in closest_fill(self.lengths, self.copies, room):
                yield (*self.take(length), length)
                room -= length
        if room:
            length = self.lengths[-1]
            document, start = self.take(length)
            yield document, start, room
            self.add(length - room, (document, start + room))


def sequences(remains: Remains, capacity: int, last: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Full sequences; at the end also the rest, cut into powers of two, which need no padding."""
    while remains.total >= capacity:
        yield list(remains.fill(capacity))
    while last and remains.total:
        yield list(remains.fill(1 << (remains.total.bit_length() - 1)))


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 4096, buffer_tokens: int = BUFFER_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences of at most `capacity` tokens.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset), a row
    for each piece; `ids` are packed little-endian 32-bit integers. `vocabulary`
    is the text of a word-end tokenizer JSON. Each document is followed by
    `end_id`, so a null or empty text is one token long. Repeated rows are packed
    once each; other columns are ignored.

    A task packs what it reads, so nothing is shuffled. It packs whenever it
    holds `buffer_tokens` and keeps what is left for the next time; only its last
    few sequences are shorter than `capacity`, and their lengths are powers of two.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_vocabulary(vocabulary).encode
        held: dict[int, tuple[int | None, bytes]] = {}
        remains, number = Remains(), TaskContext.get().partitionId() << 33
        read = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows: list[tuple] = []
            for pieces in sequences(remains, capacity, last):
                offset = 0
                for document, start, length in pieces:
                    doc_id, ids = held[document]
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, number, offset))
                    offset += length
                number += 1
                if len(rows) >= 2000:
                    yield as_batch(rows)
                    rows = []
            if rows:
                yield as_batch(rows)
            kept = {document for pieces in remains.pieces.values() for document, _ in pieces}
            for document in held.keys() - kept:
                del held[document]

        for batch in in_slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encode(text) + end
                held[read] = (doc_id, ids)
                full, rest = divmod(len(ids) // 4, capacity)
                for k in range(full):
                    remains.add(capacity, (read, k * capacity))
                if rest:
                    remains.add(rest, (read, full * capacity))
                read += 1
                if remains.total >= buffer_tokens:
                    yield from packed(last=False)
        yield from packed(last=True)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
