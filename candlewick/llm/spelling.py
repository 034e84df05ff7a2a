"""Grouping of spelling variants by an index of variable-length grams.

A word is cut into grams: from each of its letters, the shortest string that few
words hold, as a dictionary of frequent grams tells. One edit changes only the
grams that reach over it, so two words one edit apart share at least as many
grams as the worst edit leaves. All but that many of a word's rarest grams less
one then suffice to meet every partner in some gram's list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import in_slices, saved, whole_groups

#: Byte by byte in Latin-1: letters in lower case as far as A to Z go, and a space for all else.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
#: Shortest and longest gram that the dictionary can hold, words that may share a gram before a
#: longer one is used, and entries of the dictionary at most; all choose between right ways to cut a word.
SHORTEST, LONGEST, FREQUENT, DICTIONARY = 3, 7, 20, 1 << 18
#: Words of one gram's list that a task compares with each other.
BLOCK = 8_192
#: Words of lengths beyond twice this are rare and handled apart.
LONG_TIER = 32
START, END = 1, 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(word, n): the words of all texts with at least `shortest` letters, and how often each occurs.

    Words are maximal runs of the letters A to Z, a to z and U+00C0 to U+00FF; A
    to Z count as a to z. A null text has none. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found: Counter = Counter()
            for text in batch["text"].to_pylist():
                found.update(word for word in text.encode("latin-1", "replace").translate(LETTERS).split() if len(word) >= shortest)
            words = pa.array([word.decode("latin-1") for word in found], pa.string())
            yield pa.record_batch([words, pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.where("text is not null").select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def as_codes(words: list[bytes], margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters of marked words, a row each, with `margin` zeros behind the longest; and the words' lengths."""
    sizes = np.array([len(word) for word in words], np.int64)
    codes = np.zeros((len(words), int(sizes.max(initial=0)) + 2 + margin), np.uint8)
    codes[:, 0] = START
    inside = (np.arange(codes.shape[1]) > 0) & (np.arange(codes.shape[1]) <= sizes[:, None])
    codes[inside] = np.frombuffer(b"".join(words), np.uint8)
    codes[np.arange(len(words)), sizes + 1] = END
    return codes, sizes


def gram_hashes(codes: np.ndarray, starts: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, hashes of the grams of that length from each of the first `starts` positions), up to `longest`."""
    hashed = np.zeros((len(codes), starts), np.uint64)
    for length in range(1, longest + 1):
        hashed = (hashed ^ (hashed >> np.uint64(29))) * FACTOR + codes[:, length - 1 : length - 1 + starts] + np.uint64(1)
        yield length, hashed


def frequent_grams(words: DataFrame) -> np.ndarray:
    """The dictionary: sorted hashes of the grams that more than FREQUENT words hold, the most frequent DICTIONARY of them.

    A gram that occurs once among the words of a batch isn't counted there, and very long words aren't counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, sizes = as_codes([word.encode("latin-1") for word in batch["word"].to_pylist() if len(word) <= 2 * LONG_TIER], LONGEST)
            starts = codes.shape[1] - LONGEST - 1
            for length, hashed in gram_hashes(codes, starts, LONGEST):
                if length >= SHORTEST:
                    grams, held = np.unique(hashed[np.arange(starts) + length <= sizes[:, None] + 2], return_counts=True)
                    yield pa.record_batch([pa.array(grams[held > 1].view(np.int64)), pa.array(held[held > 1])], ["gram", "held"])

    counted = words.select("word").mapInArrow(count, "gram long, held long").groupBy("gram").agg(F.sum("held").alias("held"))
    kept = counted.where(F.col("held") > FREQUENT).orderBy(F.desc("held"), "gram").limit(DICTIONARY)
    return np.sort(kept.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def cut_words(codes: np.ndarray, sizes: np.ndarray, longest: int, dictionary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's grams, their lengths, and which positions have one; a gram starts at the mark and at each letter."""
    starts = int(sizes.max(initial=0)) + 1
    valid = np.arange(starts) <= sizes[:, None]
    grams, lengths, open_ = np.zeros(valid.shape, np.uint64), np.zeros(valid.shape, np.int64), valid.copy()
    for length, hashed in gram_hashes(codes, starts, longest):
        if not open_.any():
            break
        if length < min(SHORTEST, longest):
            closed = open_ & (np.arange(starts) + length >= sizes[:, None] + 2)
        elif length == longest:
            closed = open_
        else:
            at = np.searchsorted(dictionary, hashed).clip(max=max(0, len(dictionary) - 1))
            rare = dictionary[at] != hashed if len(dictionary) else np.ones(hashed.shape, bool)
            closed = open_ & (rare | (np.arange(starts) + length >= sizes[:, None] + 2))
        grams[closed], lengths[closed] = hashed[closed], length
        open_ &= ~closed
    return grams, lengths, valid


def most_affected(lengths: np.ndarray, valid: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The largest number of grams that one edit of each word can change."""
    row, start = np.nonzero(valid)
    change = np.zeros((len(sizes), int(sizes.max(initial=0)) + 3), np.int64)
    change[row, start] = 1
    np.subtract.at(change, (row, start + lengths[row, start]), 1)
    letter = np.arange(change.shape[1])
    return np.where((letter > 0) & (letter <= sizes[:, None]), np.cumsum(change, axis=1), 0).max(1, initial=0)


def listed_words(words: DataFrame, dictionary: np.ndarray) -> DataFrame:
    """(gram, tier, word, n): every word in the lists of the grams that it must be looked up by.

    Words 2h - 1, 2h and 2h + 1 letters long form tier h, and its grams have at
    most h + 1 letters, so that one edit of any of them leaves some gram, unless
    it has a single letter. Every
    two words whose lengths differ by at most one share a tier.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 20_000):
            words = np.array([word.encode("latin-1") for word in batch["word"].to_pylist()], object)
            size = np.array([len(word) for word in words], np.int64)
            for tier in np.unique(np.concatenate([size // 2, (size + 1) // 2])):
                row = np.flatnonzero(np.abs(size - 2 * tier) <= 1)
                codes, sizes = as_codes(words[row].tolist(), int(tier) + 1)
                grams, lengths, valid = cut_words(codes, sizes, int(tier) + 1, dictionary)
                # Rarest first: longer grams, then any order that all words agree on.
                order = np.lexsort((grams, -lengths, ~valid), axis=1)
                affected = most_affected(lengths, valid, sizes)
                posted = np.arange(valid.shape[1]) <= affected[:, None]
                which, place = np.nonzero(posted & np.take_along_axis(valid, order, 1))
                # An edit of a single letter leaves no gram; such words, the alphabet at most, share a list.
                bare = np.flatnonzero(affected == valid.sum(1))
                listed = np.concatenate([grams[which, order[which, place]], np.zeros(len(bare), np.uint64)])
                taken = pa.array(row[np.concatenate([which, bare])])
                yield pa.record_batch(
                    [pa.array(listed.view(np.int64)), pa.array(np.full(len(listed), tier, np.int64)), batch["word"].take(taken), batch["n"].take(taken)],
                    ["gram", "tier", "word", "n"],
                )

    return words.mapInArrow(look_up, "gram long, tier long, word string, n long")


def one_edit_apart(left: np.ndarray, right: np.ndarray, inserted: np.ndarray) -> np.ndarray:
    """Whether two words, one of each row, differ by exactly one letter: an `inserted` one of the right word, or a replaced one."""
    same = left == right
    differ = np.argmin(same, axis=1)
    tail = (left[:, :-1] == right[:, 1:]) | (np.arange(left.shape[1] - 1) < differ[:, None])
    return np.where(inserted, tail.all(1), same.sum(1) == left.shape[1] - 1)


def compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n), both ways round, for the words of each list that are one edit apart; sorted by task."""
    for rows in whole_groups(batches, "task", 200_000):
        tier = rows["tier"].to_numpy()
        # Lists of very long words are compared apart, since all words of a comparison take up equal room.
        for some in [tier <= LONG_TIER, *(tier == k for k in np.unique(tier[tier > LONG_TIER]))]:
            yield from compare_words(rows.filter(pa.array(some)) if not some.all() else rows)


def compare_words(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    if rows.num_rows < 2:
        return
    codes, size = as_codes([word.encode("latin-1") for word in rows["word"].to_pylist()], 1)
    codes = codes[:, 1:]
    codes[np.arange(len(codes)), size] = 0
    task, tier, part, across = (rows[c].to_numpy() for c in ("task", "tier", "part", "across"))
    words, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
    edges = np.append(np.flatnonzero(task[1:] != task[:-1]) + 1, len(task))
    end = edges[np.searchsorted(edges, np.arange(len(task)), "right")]
    # A bit for each letter that occurs an odd number of times: one edit changes at most two.
    letters = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        letters ^= np.where(column > 0, np.uint64(1) << (column & 63).astype(np.uint64), np.uint64(0))
    longest = size > 2 * tier
    first, step = np.arange(len(codes)), 0
    while len(first):
        step += 1
        first = first[first + step < end[first]]
        left = first[np.bitwise_count(letters[first] ^ letters[first + step]) <= 2]
        right = left + step
        wanted = (np.abs(size[left] - size[right]) <= 1) & ~(longest[left] & longest[right]) & (~across[left] | (part[left] != part[right]))
        left, right = left[wanted], right[wanted]
        left, right = np.where(size[left] > size[right], right, left), np.where(size[left] > size[right], left, right)
        near = one_edit_apart(codes[left], codes[right], size[left] < size[right])
        if near.any():
            both = pa.array(np.concatenate([left[near], right[near]])), pa.array(np.concatenate([right[near], left[near]]))
            yield pa.record_batch([words.take(both[0]), words.take(both[1]), n.take(both[1])], ["word", "near", "near_n"])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, near, near_n) for all pairs of words that are one edit apart, both ways round, some of them repeated.

    Lists of over `block` words are cut into parts, and every two parts are compared by a task of their own.
    """
    lists = saved(listed_words(words, frequent_grams(words)), "gram-lists")
    sizes = lists.groupBy("gram", "tier").agg(F.count("*").alias("rows")).where("rows > 1")
    dealt = lists.join(sizes, ["gram", "tier"]).withColumn("parts", F.ceil(F.col("rows") / block)).withColumn("part", F.expr("pmod(xxhash64(word), parts)"))
    tasks = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        F.xxhash64("gram", "tier", F.least("part", "other"), F.greatest("part", "other")).alias("task"),
        "tier", "part", (F.col("part") != F.col("other")).alias("across"), "word", "n",
    )
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare_lists, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = 10, block: int = BLOCK) -> DataFrame:
    """Each word with the common word that it is a variant of: (word, form, root, n, n_near, form_n).

    `words` has (word, n), each word once. Two words are near when they differ by
    exactly one inserted, deleted or replaced letter. A word's form is its near
    word of largest n, the first in letter order of equals, if that n is at
    least `ratio` times the word's own; else null. The root is where following
    forms ends: the word itself, if it has none. `n_near` counts near words.
    Null words and counts are left out, and so are words with letters beyond U+00FF.
    """
    known = saved(words.where("word is not null and n is not null").where(~F.col("word").rlike("[^\\x{00}-\\x{FF}]")).select("word", "n"), "words")
    near = near_words(known, block).groupBy("word", "near").agg(F.max("near_n").alias("near_n"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * ratio
    named = saved(
        known.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ), "forms",
    )
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Forms grow more frequent from step to step, so paths are short, and each round doubles the steps taken.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.drop("moved")
        if followed.where("moved").isEmpty():
            break
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
