"""Operators on texts against the tokenizer library and brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import encode, ngram_join, repeated_passages
from candlewick.llm.encode import decode_documents, encode_documents, join_tree
from candlewick.llm.exact_dedup import exact_duplicates
from candlewick.llm.ngram_join import near_duplicates
from candlewick.llm.packing import closest_fill, pack_documents
from candlewick.llm.repeated_passages import remove_repeats
from candlewick.llm.token_counts import count_tokens
from candlewick.llm.vocab import byte_vocabulary, read_vocabulary

SCHEMA = "doc_id long, text string, place string, ids string"
#: Made up: white space of all kinds, special tokens in a text, long runs without a space.
ODD = [
    None, "", " ", "a", "  two  spaces\n\n\n next\t\tline ", "<|endoftext|>x <|endoftext|> y", "it's 12345 déjà-vu İΣ ΑΣ 漢字かな🙂", "x\x1c \x1d y\u00a0 z",
    "ab" * 700, " " * 900 + "end", "\n" * 400 + "word" * 300, "漢字" * 500 + "。 " + "é" * 600, "word " * 800, "!?" * 300 + "\n" + "a" * 1000,
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    return spark.createDataFrame([(k, text, "clash", "clash") for k, text in enumerate(texts)], SCHEMA)


def prose(words: int, seed: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefgh", k=source.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize("piece_chars", [100, 16_384])
def test_encoding_equals_the_library_and_decodes(spark, piece_chars):
    library, source = Tokenizer.from_file(path("byte_bpe_50k.json")), read_vocabulary(path("byte_bpe_50k.json"))
    encoded = encode_documents(frame(spark, ODD + ODD[-2:]), source, piece_chars)
    rows = {r["doc_id"]: r for r in decode_documents(encoded, source).collect()}
    for k, text in enumerate(ODD + ODD[-2:]):
        assert list(rows[k]["ids"]) == library.encode(text or "", add_special_tokens=False).ids, k
        assert rows[k]["decoded"] == (text or "")


def test_joined_halves_equal_merging_the_whole():
    own, source = byte_vocabulary(read_vocabulary(path("byte_bpe_50k.json"))), random.Random(1)
    for _ in range(300):
        text = "".join(source.choices("theinga", k=source.randint(2, 400)))
        parts = [own.merge_bytes(part.encode()) for part in encode.halves(text, source.randint(1, 50))]
        assert join_tree(parts, own) == own.merge_bytes(text.encode())


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for r in count_tokens(frame(spark, ODD), read_vocabulary(path("byte_bpe_50k.json")), limit=300).collect():
        text = ODD[r["doc_id"]] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), expected, expected > 300)


def test_packing_places_every_token_once(spark):
    texts = ODD + [prose(n, n) for n in range(1, 400, 7)] + ["".join(map(chr, range(32, 592)))]
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    pieces = pack_documents(frame(spark, texts), read_vocabulary(path("word_bpe_49k.json")), capacity=256, buffer_tokens=3000)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(documents[k], key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in own) == ids.tobytes(), k
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        total = sum(r["length"] for r in rows)
        assert [r["offset"] for r in rows] == [0, *np.cumsum([r["length"] for r in rows])[:-1]]
        assert total <= 256 and total & (total - 1) == 0


def test_closest_fill_is_the_best_subset():
    source = random.Random(2)
    for _ in range(200):
        lengths = source.choices(range(1, 40), k=7)
        room, sums = source.randint(1, 90), {0}
        for length in lengths:
            sums |= {s + length for s in sums}
        chosen = closest_fill(sorted(set(lengths)), Counter(lengths), room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert not Counter(chosen) - Counter(lengths)


def test_exact_duplicates_by_brute_force(spark):
    texts = [None, "", " \n", "a b", "ab", "a\tb ", "c", "c", "\u00a0c"] * 5 + [prose(3, k % 20) for k in range(200)]
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups["".join(c for c in text or "" if c not in " \t\n\v\f\r")].append((-len(text or ""), k))
    rows = {r["doc_id"]: r for r in exact_duplicates(frame(spark, texts).repartition(20)).collect()}
    assert len(rows) == len(texts)
    for text, members in groups.items():
        for _, k in members:
            assert (rows[k]["keep_id"], rows[k]["group_size"], rows[k]["kept"]) == (min(members)[1], len(members), k == min(members)[1])
            assert bytes(rows[k]["digest"]) == hashlib.sha256(text.encode()).digest()


def changed(text: str, count: int, seed: int) -> str:
    words, source = text.split(), random.Random(seed)
    for at in source.sample(range(len(words)), count):
        words[at] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize("bucket", [3, 100])
def test_near_duplicates_by_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(ngram_join, "BUCKET", bucket)
    monkeypatch.setattr(ngram_join, "BLOCK", 10)
    base = [prose(120, k) for k in range(6)]
    texts = [None, "", " ", "one two", "one  two", "one two three"] + base + [changed(base[k % 3], k % 5, k) for k in range(60)] + base[:2]
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    linked = [[j for j in range(len(texts)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(texts))]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in linked[i])]) for i in range(len(texts))]
    rows = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(frame(spark, texts)).collect()}
    assert rows == {i: (label[i], len(linked[i])) for i in range(len(texts))}


def test_large_group_of_near_copies(spark, monkeypatch):
    # Made up: most pairs are less similar than a link asks for, and all have much in common.
    monkeypatch.setattr(ngram_join, "BUCKET", 40)
    monkeypatch.setattr(ngram_join, "BLOCK", 150)
    base = prose(150, 1)
    texts = [changed(base, k % 7, k) for k in range(700)]
    sets = [frozenset(zip(*(text.split()[k:] for k in range(5)))) for text in texts]
    links = [sum(len(one & other) >= 0.8 * len(one | other) for other in sets) - 1 for one in sets]
    found = {r["doc_id"]: r["n_links"] for r in near_duplicates(frame(spark, texts)).collect()}
    assert sum(found.values()) >= 0.99 * sum(links) and all(found[k] <= links[k] for k in found)


def test_rows_that_share_an_id_are_compared_by_their_own_texts(spark):
    one, other = prose(100, 1), prose(100, 2)
    docs = spark.createDataFrame([(1, one), (1, other), (1, other), (2, changed(one, 1, 1)), (3, changed(other, 1, 2))], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == [(1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 2)]


@pytest.mark.parametrize("group_rows", [1, 5000])
def test_repeated_passages_by_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_passages, "SEGMENT", 700)
    passage, twice = prose(60, 1), prose(300, 2)
    texts = [None, "", "short", "a" * 450, "ab" * 99, "xyz" * 200, passage, twice, twice, passage[:199], "é" * 150]
    texts += [prose(20, 10 + k) + passage[k : 230 + 5 * k] + prose(30, 50 + k) for k in range(12)] + [prose(90, 99) + " " + passage + passage]
    starts = Counter(t.encode()[k : k + 200] for t in texts if t for k in range(len(t.encode()) - 199))
    rows = {r["doc_id"]: r for r in remove_repeats(frame(spark, texts), group_rows).collect()}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        gone = {at for s in range(len(raw) - 199) if starts[raw[s : s + 200]] > 1 for at in range(s, s + 200)}
        assert bytes(rows[k]["kept"]) == bytes(b for at, b in enumerate(raw) if at not in gone), k
        assert {at for s in rows[k]["spans"] for at in range(s["start"], s["start"] + s["length"])} == gone
        assert len(rows[k]["spans"]) == sum(at - 1 not in gone for at in gone)


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    source = read_vocabulary(path("byte_bpe_50k.json"))
    for result in (
        encode_documents(none, source), count_tokens(none, source), exact_duplicates(none), near_duplicates(none), remove_repeats(none),
        pack_documents(none, read_vocabulary(path("word_bpe_49k.json"))),
    ):
        assert result.count() == 0


def test_packed_ids_are_little_endian(spark):
    row = pack_documents(frame(spark, [None]), read_vocabulary(path("word_bpe_49k.json"))).select(F.crc32("ids").alias("c")).first()
    assert row["c"] == zlib.crc32((2).to_bytes(4, "little"))


def test_passages_of_rows_that_share_an_id(spark):
    # Made up: one id stands for three texts, of which two share a passage.
    passage, short, long = prose(60, 1), "short", prose(300, 2)
    texts = [passage + long, short, prose(50, 3) + passage, long[:150]]
    docs = spark.createDataFrame([(1, text) for text in texts], "doc_id long, text string")
    kept = sorted(bytes(r["kept"]).decode() for r in remove_repeats(docs).collect())
    removed = sorted(sum(s["length"] for s in r["spans"]) for r in remove_repeats(docs).collect())
    assert len(passage) <= removed[-1] == removed[-2] <= len(passage) + 2 and removed[:2] == [0, 0]
    assert short in kept and long[:150] in kept
