"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random

import pytest

from candlewick.llm.spelling import count_words, spelling_variants


def near(a: str, b: str) -> bool:
    """One insertion, deletion or replacement apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    partners = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and v != w and near(v, w)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in partners.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(partners[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def variants(spark, counts, **options):
    words = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, near string")
    return {row[0]: tuple(row)[1:] for row in spelling_variants(words, **options).collect()}


@pytest.mark.parametrize("block", [8192, 3])
def test_equals_comparing_all_words(spark, block):
    source, counts = random.Random(4), {}
    for _ in range(60):
        word = "".join(source.choices("abcé÷ÿ", k=source.choice([1, 2, 3, 7, 8, 9, 12, 15])))
        counts[word] = source.randint(1, 2000)
        for _ in range(8):
            at, change = source.randrange(len(word)), source.choice("abé")
            word = source.choice([word[:at] + word[at + 1 :], word[:at] + change + word[at:], word[:at] + change + word[at + 1 :]]) or "a"
            counts.setdefault(word, source.randint(1, 200))
    long = "ab" * 3000
    counts |= {long: 900, long + "a": 8, long[:-1] + "c": 7, "aaaaaaaa": 5, "aaaaaaaaa": 60, "aaaaaaaaaa": 601}
    assert variants(spark, counts, block=block, ratio=3) == expected(counts, 3)


def test_unusual_tables(spark):
    assert variants(spark, {}) == {}
    words = spark.createDataFrame([(None, 1), ("known", None), ("漢字", 4), ("word", 2)], "word string, n long")
    assert [tuple(row) for row in spelling_variants(words).collect()] == [("word", None, "word", 2, 0, None)]


def test_counted_words(spark):
    texts = ["Straße, straße STRAßE x1y École", None, "", "école漢école ×÷× don't", "a" * 50_000]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id long, text string, word string")
    found = {row["word"]: row["n"] for row in count_words(docs, 2).collect()}
    # Only A to Z change their case.
    assert found == {"straße": 3, "École": 1, "école": 2, "×÷×": 1, "don": 1, "a" * 50_000: 1}
