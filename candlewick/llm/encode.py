"""Byte-pair encoding and decoding, with long texts encoded in parallel pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import in_slices
from candlewick.llm.vocab import SAFE_CUT, ByteVocabulary, byte_vocabulary

#: Texts of more characters are cut and their pieces encoded by different tasks.
PIECE_CHARS = 16_384


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Packed 32-bit ids as an Arrow column of integer lists."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def halves(token: str, size: int) -> list[str]:
    """Cut in the middle again and again until no part is longer than `size`."""
    if len(token) <= size:
        return [token]
    middle = len(token) // 2
    return halves(token[:middle], size) + halves(token[middle:], size)


def cut_unsplit(text: str, size: int, vocabulary: ByteVocabulary) -> Iterator[tuple[bool, bool, list[str]]]:
    """Pieces of a stretch without a safe cut: groups of pre-tokens, and halves of pre-tokens over `size`."""
    group: list[str] = []
    held = 0
    for token in vocabulary.pretokens(text):
        if group and held + len(token) > size:
            yield False, True, group
            group, held = [], 0
        if len(token) > size and token not in vocabulary.special:
            for k, part in enumerate(halves(token, size)):
                yield k > 0, True, [part]
        else:
            group.append(token)
            held += len(token)
    if group:
        yield False, True, group


def cut(text: str, size: int, vocabulary: ByteVocabulary) -> Iterator[tuple[bool, bool, list[str]]]:
    """Pieces of about `size` characters: (continues the pre-token before it, holds pre-tokens, strings)."""
    start = 0
    while len(text) - start > size:
        at = text.rfind(" ", start + 1, start + size)
        while at > start and text[at + 1].isspace():
            at = text.rfind(" ", start + 1, at)
        if at > start:
            yield False, False, [text[start:at]]
        else:
            safe = SAFE_CUT.search(text, start + size)
            at = safe.start() if safe else len(text)
            yield from cut_unsplit(text[start:at], size, vocabulary)
        start = at
    if start < len(text):
        yield False, False, [text[start:]]


def join_halves(left: list[int], right: list[int], merge: Callable[[bytes], list[int]], spelling: dict[int, bytes]) -> list[int]:
    """Ids of a pre-token from those of its halves.

    The bytes around the join are encoded again in growing windows until the
    window starts with the left side's own token there and ends with the right
    side's. Every neighbouring pair of ids then stands as merging leaves it,
    which makes the whole sequence the encoding of the whole string.
    """
    if not left or not right:
        return left + right
    size = 2
    while True:
        before, after = left[-size:], right[:size]
        window = merge(b"".join(map(spelling.__getitem__, before + after)))
        left_agrees = size >= len(left) or window[0] == before[0]
        right_agrees = size >= len(right) or window[-1] == after[-1]
        if left_agrees and right_agrees:
            return left[:-size] + window + right[size:]
        size *= 2


def join_tree(parts: list[list[int]], vocabulary: ByteVocabulary) -> list[int]:
    """Join neighbours pairwise, level by level, until one sequence is left."""
    while len(parts) > 1:
        pairs = zip(parts[::2], parts[1::2], strict=False)
        odd = parts[-1:] if len(parts) % 2 else []
        parts = [join_halves(a, b, vocabulary.merge_bytes, vocabulary.spelling) for a, b in pairs] + odd
    return parts[0]


def encode_documents(docs: DataFrame, vocabulary: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids).

    `vocabulary` is the text of a byte-level tokenizer JSON. Special tokens
    written in a text become their ids; none are added. A null or empty text has
    no ids. Repeated rows are encoded once each. Other columns are ignored.

    Texts of at most `piece_chars` characters are encoded where they are read.
    Longer ones are cut into pieces that other tasks encode. Where a cut had to
    fall inside an unsplit run, the halves are joined by `join_tree`.
    """

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_vocabulary(vocabulary).encode
        for batch in in_slices(batches):
            yield pa.record_batch([batch["doc_id"], id_lists([encode(t) for t in batch["text"].to_pylist()])], ["doc_id", "ids"])

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_vocabulary(vocabulary)
        for batch in batches:
            for row in batch.to_pylist():
                pieces = list(cut(row["text"], piece_chars, own))
                yield pa.RecordBatch.from_pylist(
                    [row | {"part": k, "joined": j, "split": s, "strings": x} for k, (j, s, x) in enumerate(pieces)],
                    schema=pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "part": pa.int32(), "joined": pa.bool_(), "split": pa.bool_(), "strings": pa.list_(pa.string())}),
                )

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_vocabulary(vocabulary)
        for batch in batches:
            encoded = [
                np.array([i for t in strings for i in own.encode_pretoken(t)], "<i4").tobytes() if split else own.encode(strings[0])
                for split, strings in zip(batch["split"].to_pylist(), batch["strings"].to_pylist(), strict=True)
            ]
            yield pa.record_batch([*(batch[c] for c in ("row", "doc_id", "part", "joined")), id_lists(encoded)], ["row", "doc_id", "part", "joined", "ids"])

    def join_pieces(pieces: pa.Table) -> pa.Table:
        own = byte_vocabulary(vocabulary)
        runs: list[list[list[int]]] = []
        for piece in pieces.sort_by("part").select(["joined", "ids"]).to_pylist():
            if piece["joined"]:
                runs[-1].append(piece["ids"])
            else:
                runs.append([piece["ids"]])
        ids = [i for run in runs for i in join_tree(run, own)]
        return pa.table({"doc_id": pieces["doc_id"][:1], "ids": pa.array([ids], pa.list_(pa.int32()))})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= piece_chars).mapInArrow(encode_texts, "doc_id long, ids array<int>")
    long = texts.where(F.length("text") > piece_chars).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = long.mapInArrow(cut_texts, "row long, doc_id long, part int, joined boolean, split boolean, strings array<string>")
    encoded = pieces.repartition("row", "part").mapInArrow(encode_pieces, "row long, doc_id long, part int, joined boolean, ids array<int>")
    return short.unionByName(encoded.groupBy("row").applyInArrow(join_pieces, "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add `decoded`, the text that `ids` spell, special tokens included.

    Bytes that are no valid UTF-8 become the replacement character. Null `ids`
    give an empty text.
    """
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = byte_vocabulary(vocabulary).spelling
        spell = [spelling.get(i, b"") for i in range(max(spelling) + 1)].__getitem__
        for batch in in_slices(batches):
            texts = [b"".join(map(spell, ids or ())).decode("utf-8", "replace") for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")
