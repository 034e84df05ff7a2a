"""Chat formatting, vector search and the classifiers, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import vector_search
from candlewick.llm.chat import ChatTemplate, digest_chats, format_chats, read_chats
from candlewick.llm.language import fit_languages, identify_languages, normalised, presence, train_languages
from candlewick.llm.quality import BUCKETS, STATISTICS, FactorisationMachine, score_quality, train_quality, word_shares
from candlewick.llm.training_sample import held_out, one_row_each, sample_rows
from candlewick.llm.vector_search import nearest_vectors

CHAT = "conv_id long, turn long, role string, text string, rows string"


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[TURN]", "[SAYS]", "[/TURN]")])
def test_chats_read_back_as_they_were(spark, template):
    # Made-up turns that hold control strings, escaped ones and unfinished ones.
    odd = [None, "", "<|start|>user<|says|>hi<|end|>", "<\\|end|>", "<\\\\|end|> <", "[/TURN][TURN]\\", "[\\/TURN]", "[", "$1 \\0\nline"]
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", text, "clash") for k, text in enumerate(odd)]
    rows += [(2, 0, "assistant", "first", ""), (3, None, None, None, ""), (3, 1, "system", "s", ""), (4, 0, "system", "s", ""), (4, 1, "user", "u", "")]
    found = {r["conv_id"]: r for r in read_chats(format_chats(spark.createDataFrame(rows, CHAT), template), template).collect()}
    for number in (1, 2, 3, 4):
        own = [(role or "", text or "") for conv, _, role, text, _ in rows if conv == number]
        assert [tuple(turn) for turn in found[number]["turns"]] == own
        assert found[number]["learned_text"] == "".join(text for role, text in own if role == "assistant")
    assert {k: r["valid"] for k, r in found.items()} == {1: True, 2: False, 3: False, 4: True}
    assert format_chats(spark.createDataFrame([], CHAT)).count() == 0


def test_chat_digests(spark):
    rows = [(1, 0, "user", "hé <|end|>", ""), (1, 1, "assistant", None, ""), (1, 2, "user", "b", ""), (1, 3, "assistant", "c\nd", "")]
    found = digest_chats(spark.createDataFrame(rows, CHAT)).first()
    turns = "".join(f"{role}\n{text or ''}\n" for _, _, role, text, _ in rows)
    assert (found["n_turns"], found["loss_chars"]) == (4, 3)
    assert found["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest() and found["loss_sha256"] == hashlib.sha256(b"c\nd").hexdigest()


@pytest.mark.parametrize("part", [8192, 50])
def test_nearest_vectors_by_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(vector_search, "PART", part)
    source = np.random.default_rng(1)
    vectors = source.normal(size=(600, 12)) * source.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[0]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    rows += [(1000, None, ""), (1020, [0.0] * 12, ""), (1040, [1.0, None] * 6, ""), (1060, [float("nan")] * 12, ""), (1080, [1.0], ""), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, ids string")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20, list_rows=part).collect()
    hits = total = 0
    for query in range(0, 600, 20):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        score = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(600), -score)) if k != query][:20]
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert np.allclose([r["score"] for r in own], score[[r["vec_id"] for r in own]], atol=1e-12)
        hits, total = hits + len({r["vec_id"] for r in own} & set(best)), total + 20
    assert hits / total >= 0.9 and len(found) == total
    assert nearest_vectors(table.where("vec_id < 3"), table.where("vec_id = 0"), k=20).count() == 2
    assert nearest_vectors(table.where("false"), table).count() == 0


def documents(spark):
    """Made-up texts of two kinds of words, good ones as prose and bad ones as shouting."""
    source, rows = random.Random(3), []
    for k in range(400):
        words = source.choices(["schön", "über", "nicht", "und", "zeit"] if k % 2 else ["the", "with", "thing", "and", "when"], k=source.randint(5, 60))
        rows.append((k, " ".join(words) if k % 3 else "!! ".join(words).upper(), "de" if k % 2 else "en", None if k % 7 == 0 else 5, "clash"))
    rows += [(900, None, "en", None, ""), (901, "", None, 0, ""), (902, "123 !", "de", 5, ""), (903, "und " * 40_000, None, None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, quality_score string")


def test_quality_on_held_out_texts(spark):
    docs = documents(spark)
    labels = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, 0, 1) as quality").where("doc_id < 400")
    scored = score_quality(docs, train_quality(docs, labels)).withColumn("held_out", held_out(F.col("doc_id"))).collect()
    tested = [r for r in scored if r["held_out"] and r["doc_id"] < 400]
    assert len(scored) == 404 and all(0 <= r["quality_score"] <= 1 for r in scored)
    assert np.mean([(r["quality_score"] >= 0.7) == (r["doc_id"] % 3 != 0) for r in tested]) >= 0.97
    assert {r["quality_score"] for r in score_quality(docs, train_quality(docs, labels.where("false"))).collect()} == {0.5}


def test_languages_on_held_out_texts(spark):
    docs = documents(spark)
    found = {r["doc_id"]: r for r in identify_languages(docs, train_languages(docs)).collect()}
    assert np.mean([found[k]["lang_pred"] == ("de" if k % 2 else "en") for k in range(400)]) >= 0.99
    assert [found[k]["lang_pred"] for k in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert {r["lang_pred"] for r in identify_languages(docs, train_languages(docs.where("false"))).collect()} == {"und"}


def test_machine_equals_the_sum_over_all_pairs():
    source = np.random.default_rng(8)
    size = BUCKETS + STATISTICS
    machine = FactorisationMachine(0.3, source.normal(size=size), source.normal(size=(size, 4)), np.zeros(STATISTICS), np.ones(STATISTICS))
    words, stats = word_shares("made up words and made up order"), source.uniform(-1, 1, (1, STATISTICS))
    index, value = np.concatenate([words[0], np.arange(BUCKETS, size)]), np.concatenate([words[1], stats[0]])
    pairs = sum(
        (machine.factors[index[a]] @ machine.factors[index[b]]) * value[a] * value[b] for a in range(len(index)) for b in range(a + 1, len(index))
    )
    margin = machine.bias + machine.weights[index] @ value + pairs
    assert machine.score([words], stats)[0] == pytest.approx(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def test_landmarks_for_all_texts_equal_the_plain_kernel():
    texts = ["one and two", "two and three", "eins und zwei", "zwei und drei", "three", "drei"]
    held = presence(texts)
    for text, row in zip(texts, held, strict=True):
        grams = {text[k : k + n] for n in (1, 2, 3) for k in range(len(text) - n + 1)}
        assert len(grams) - 2 <= row.sum() <= len(grams)
    model = fit_languages(held, ["en", "en", "de", "de", "en", "de"], ridge=1e-3)
    # Kernel ridge regression on every text: (K + ridge) a = y, with both languages equally heavy and an offset of zero.
    kernel = normalised(held) @ normalised(held).T
    target = np.array([-1, -1, 1, 1, -1, 1.0])
    plain = kernel @ np.linalg.solve(kernel + 1e-3 * 3 * np.eye(6), target)
    assert np.allclose(model.margins(texts)[:, 0], plain, atol=0.02)


def test_only_letters_have_a_language(spark):
    docs = documents(spark)
    odd = spark.createDataFrame([(k, text) for k, text in enumerate(["½ ² ①", "_ 7", "ª", "漢"])], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in identify_languages(odd, train_languages(docs)).orderBy("doc_id").collect()] == [True, True, False, False]


def test_samples_stay_bounded_when_ids_repeat(spark):
    docs = spark.createDataFrame([(k % 5, f"text {k}") for k in range(100)], "doc_id long, text string")
    found = one_row_each(docs, sample_rows(docs.select("doc_id"), 50)).collect()
    assert 0 < len(found) <= 5 and all(r["text"] == min(f"text {k}" for k in range(r["doc_id"], 100, 5)) for r in found)
