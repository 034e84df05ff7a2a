"""Removal of long byte strings that occur more than once in a corpus.

A depth-limited radix sort of all suffixes: only their first `WINDOW` bytes are
compared, eight at a time, and a suffix drops out as soon as its group holds no
other. What is dealt out to tasks first is the smallest hash of the short strings
inside a window. Equal windows share it at the same offset, and neighbouring windows
mostly have it in common, so one row stands for a stretch of some 80 suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import in_slices, saved
from candlewick.llm.vocab import release_vocabularies

WINDOW = 200
#: Bytes of the strings that the first digit is made of.
SEED = 32
#: Window starts hashed at a time.
SEGMENT = 1 << 18
#: Bits that hold a position within a segment.
POSITION = np.uint64((1 << 21) - 1)
#: Distinct surroundings of one first digit that a task compares; above it, every window becomes a row.
GROUP_ROWS = 5_000

FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, 9, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_HASH = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype=np.uint64)


def mix(left: np.ndarray, right: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Hash of two strings in a row from their hashes."""
    both = left * factor
    both += right
    both ^= both >> np.uint64(29)
    return both


def rolling_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the SEED bytes and of the WINDOW bytes from each window start."""
    starts = len(text) - WINDOW + 1
    hashes, size = {1: BYTE_HASH[text]}, 1
    for factor in FACTORS[:7]:
        hashes[2 * size] = mix(hashes[size][:-size], hashes[size][size:], factor)
        size *= 2
    first = mix(hashes[128][:starts], hashes[64][128 : 128 + starts], FACTORS[7])
    return hashes[SEED], mix(first, hashes[8][192 : 192 + starts], FACTORS[8])


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one first digit: (digit, surroundings, document, first start, further starts).

    `text` holds whole documents in a row and `ends` where each of them ends.
    """
    for begin in range(0, len(text) - WINDOW + 1, SEGMENT):
        part = text[begin : begin + SEGMENT + WINDOW - 1]
        seeds, windows = rolling_hashes(part)
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        ranked = seeds & ~POSITION | np.arange(len(seeds), dtype=np.uint64)
        chosen = smallest_within(ranked, WINDOW - SEED + 1) & POSITION
        new = np.ones(len(chosen) + 1, bool)
        new[1:-1] = chosen[1:] != chosen[:-1]
        bounds = np.concatenate([ends, ends - WINDOW + 1]) - begin
        new[bounds[(bounds > 0) & (bounds < len(chosen))]] = True
        edges = np.flatnonzero(new)
        first, more = edges[:-1], np.diff(edges) - 1
        document = np.searchsorted(ends, first + begin, "right")
        inside = first + begin + WINDOW <= ends[document]
        first, more, document = first[inside], more[inside], document[inside]
        around = mix(windows[first], windows[first + more], FACTORS[0]) + more.astype(np.uint64)
        yield seeds[chosen[first]], around, document, first + begin, more


def joined_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column in a row, and where each value ends."""
    texts = column.cast(pa.binary()).to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digit, around, doc_id, version, place) of every stretch.

    Stretches that already repeat within the batch are reported without a digit,
    and only one of each goes on to be compared with the rest of the corpus.
    """
    release_vocabularies()
    for batch in in_slices(batches):
        text, ends = joined_texts(batch["text"])
        ids, versions = batch["doc_id"].to_numpy(zero_copy_only=False), batch["version"].to_numpy()
        starts = np.concatenate([[0], ends])
        for digit, around, document, first, more in stretches(text, ends):
            place = (first - starts[document]) << 8 | more
            _, one, which, copies = np.unique(mix(digit, around, FACTORS[1]), return_index=True, return_inverse=True, return_counts=True)
            known = np.flatnonzero(copies[which] > 1)
            rows = np.concatenate([one, known])
            compared = np.arange(len(rows)) < len(one)
            yield pa.record_batch(
                [
                    pa.array(digit[rows].view(np.int64), mask=~compared), pa.array(around[rows].view(np.int64), mask=~compared),
                    pa.array(ids[document[rows]], pa.int64(), from_pandas=True), pa.array(versions[document[rows]], pa.int64()), pa.array(place[rows], pa.int64()),
                ],
                ["digit", "around", "doc_id", "version", "place"],
            )


def cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the asked stretches of each text."""
    for batch in in_slices(batches):
        rows = [
            (ask["digit"], ask["large"], doc_id, version, ask["place"], text[ask["place"] >> 8 : (ask["place"] >> 8) + (ask["place"] & 255) + WINDOW])
            for doc_id, version, text, asked in zip(
                batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["asked"].to_pylist(), strict=True
            )
            for ask in asked
        ]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["digit", "large", "doc_id", "version", "place", "bytes"])


def windows_of(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(all bytes in a row, where each window starts in them, its row, its start in the document) of some stretches."""
    texts = batch["bytes"].to_pylist()
    place = batch["place"].to_numpy()
    text, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])[:-1]
    count = (place & 255) + 1
    row = np.repeat(np.arange(len(texts)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return text, ends[row] + step, row, (place[row] >> 8) + step


def equal_windows(text: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Positions in `starts` of the windows that equal another one of their group.

    A radix sort, most significant digit first: every pass orders the windows of
    each group by their next eight bytes and splits the group where these differ.
    Windows that are left alone drop out.
    """
    digits = np.zeros(max(0, len(text) - 7), np.uint64)
    for at in range(8):
        digits = digits << np.uint64(8) | text[at : at + len(digits)]
    left = np.arange(len(starts))
    for at in range(0, WINDOW, 8):
        digit = digits[starts[left] + at]
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])])[: len(left)]
        group = np.cumsum(new)
        again = np.bincount(group)[group] > 1
        left, group = left[again], group[again]
    return np.sort(left)


def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, version, place) of repeated windows; the input is sorted by digit."""

    def repeated(rows: pa.Table) -> pa.RecordBatch:
        text, begins, row, start = windows_of(rows)
        digit = rows["digit"].to_numpy()
        group = np.cumsum(np.concatenate([[0], digit[1:] != digit[:-1]]))
        again = equal_windows(text, begins, group[row])
        row, start = row[again], start[again]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(start) != 1)])) if len(row) else row
        more = np.diff(np.append(first, len(row))) - 1
        taken = pa.array(row[first])
        owner = [rows[name].combine_chunks().take(taken) for name in ("doc_id", "version")]
        return pa.record_batch([*owner, pa.array(start[first] << 8 | more, pa.int64())], ["doc_id", "version", "place"])

    def in_steps(rows: pa.Table, digits: np.ndarray) -> Iterator[pa.RecordBatch]:
        low = 0
        while low < len(digits):
            high = int(np.searchsorted(digits, digits[min(low + 4096, len(digits)) - 1], "right"))
            yield repeated(rows.slice(low, high - low))
            low = high

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        digits = held["digit"].to_numpy()
        complete = int(np.searchsorted(digits, digits[-1])) if len(digits) else 0
        yield from in_steps(held, digits[:complete])
        held = held.slice(complete)
    if held is not None:
        yield from in_steps(held, held["digit"].to_numpy())


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every window: (digit, window, doc_id, version, place), with a hash of its bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            rows = batch.slice(at, 2000)
            text, begins, row, start = windows_of(rows)
            _, windows = rolling_hashes(text)
            taken = pa.array(row)
            owner = [rows[name].take(taken) for name in ("digit", "doc_id", "version")]
            yield pa.record_batch([*owner, pa.array(windows[begins].view(np.int64)), pa.array(start << 8, pa.int64())], ["digit", "doc_id", "version", "window", "place"])


def remove_places(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its repeated windows cover."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    for batch in in_slices(batches):
        kept, spans, sizes = [], [], []
        for text, places in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist(), strict=True):
            sizes.append(len(text))
            if not places:
                kept.append(text)
                spans.append([])
                continue
            place = np.array(places, np.int64)
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, np.minimum(place >> 8, len(text)), 1)
            np.add.at(change, np.minimum((place >> 8) + (place & 255) + WINDOW, len(text)), -1)
            covered = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))).reshape(-1, 2)
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges])
            rest = np.frombuffer(text, np.uint8)[~covered].tobytes()
            kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters else rest)
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def repeated_places(texts: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(doc_id, version, place) of all repeated windows; a place is start * 256 + further starts in a row."""
    key = ["doc_id", "version"]
    found = saved(texts.where("doc_id is not null").mapInArrow(find_stretches, "digit long, around long, doc_id long, version long, place long"), "stretches")
    shared = found.where("digit is not null").groupBy("digit").agg(F.count("*").alias("rows"), (F.min("around") != F.max("around")).alias("mixed")).where("rows > 1")
    rows = saved(found.join(shared, "digit").withColumn("draw", F.xxhash64(*key, "place")), "shared-stretches")
    contexts = rows.groupBy("digit", "around").agg(
        F.count("*").alias("copies"), F.max("rows").alias("rows"), F.max("mixed").alias("mixed"),
        *[F.min_by(name, "draw").alias(name) for name in (*key, "place")],
    )
    # Equal surroundings: every window of the stretch repeats.
    equal = rows.join(contexts.where("copies > 1").select("digit", "around"), ["digit", "around"], "left_semi")
    # Different surroundings with one first digit may share some windows: one of each kind is looked at in full.
    asked = contexts.where("mixed").groupBy(*key).agg(
        F.collect_list(F.struct("digit", (F.col("rows") > group_rows).alias("large"), "place")).alias("asked")
    )
    around = saved(texts.join(asked, key).mapInArrow(cut_surroundings, "digit long, large boolean, doc_id long, version long, place long, bytes binary"), "surroundings")
    grouped = around.where("not large").repartition("digit").sortWithinPartitions("digit").mapInArrow(compare_groups, "doc_id long, version long, place long")
    windows = around.where("large").mapInArrow(list_windows, "digit long, doc_id long, version long, window long, place long")
    again = windows.groupBy("digit", "window").count().where("count > 1")
    listed = windows.join(again, ["digit", "window"], "left_semi")
    known = found.where("digit is null")
    parts = [part.select(*key, "place") for part in (known, equal, grouped, listed)]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def remove_repeats(docs: DataFrame, group_rows: int = GROUP_ROWS, whole_characters: bool = False) -> DataFrame:
    """Texts without the bytes of any 200-byte string that starts at two or more places.

    Returns (doc_id, n_bytes, spans, kept): the removed runs as (start, length)
    and the remaining bytes in a row. Matches stay within a document's own bytes,
    may overlap, and are judged on the input. Null and empty texts, and those
    under 200 bytes, stay as they are, as does a document with a null id. Rows
    that share an id are documents of their own, whatever their texts. Other
    columns are ignored. With `whole_characters`, `kept` also leaves out
    characters of which only a part would remain, so it can be read as text.

    `group_rows` only chooses between two exact ways to compare windows: sorted
    within a task for small groups, and as a row per window, grouped by a hash of
    its bytes, for larger ones.
    """
    key = ["doc_id", "version"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    places = repeated_places(texts, group_rows).groupBy(*key).agg(F.collect_list("place").alias("places"))
    return texts.join(places, key, "left").select("doc_id", "text", "places").mapInArrow(
        lambda batches: remove_places(batches, whole_characters), "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"
    )
