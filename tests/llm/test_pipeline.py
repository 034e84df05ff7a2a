"""The corpus pipeline: each stage takes out what it is for and leaves clean documents."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(words: int, seed: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghé", k=source.randint(2, 7))) for _ in range(words))


def test_stages_on_planted_documents(spark, sf001):
    # Made-up documents: a clean one, exact and near copies, a passage that two share, and one without text.
    text, passage = prose(200, 1), prose(60, 2)
    near = text.replace(text.split()[100], "changed")
    texts = [text, text + " ", near, prose(80, 3) + passage + prose(30, 4), prose(70, 5) + passage, prose(90, 6), None]
    rows = [(10_000 + k, t, None, "s", None if t is None else len(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact dedup", "n-gram Jaccard join", "suffix-array dedup"):
        columns = docs.columns
        docs = stages[name](spark, docs, sf001)
        assert docs.columns == columns
        found = {r["doc_id"] - 10_000: r["text"] for r in docs.collect()}
        if name == "exact dedup":
            assert set(found) == {1, 2, 3, 4, 5, 6}
    assert set(found) == {1, 3, 4, 5, 6}
    assert found[5] == texts[5] and found[1] == texts[1] and found[6] is None
    assert passage not in found[3] and passage not in found[4] and found[3].startswith(prose(80, 3)[:-1])


def test_whole_run(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert documents / 2 < pieces.select("doc_id").distinct().count() <= documents


def test_unusual_tables(spark, sf001):
    # Made-up rows: clashing column names, repeated and missing ids, and no rows at all.
    columns = "doc_id long, rest string, text string, quality_score string, n_chars long, version long"
    rows = [(1, "r", prose(90, 1), "q", 5, 1), (1, "s", prose(90, 2), "q", 5, 2), (None, "r", "x", "q", 1, 3), (2, "r", None, "q", None, 4)]
    for given, ids in ((rows, {1, 2}), ([], set())):
        docs = spark.createDataFrame(given, columns)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, sf001)
            assert left.columns == docs.columns, name
            if name != "quality classifier":
                docs = left
        found = docs.collect()
        assert {r["doc_id"] for r in found} == ids and len(found) == len(ids) and all(r["quality_score"] == "q" for r in found)
        assert {r["doc_id"] for r in corpus_pipeline.packed(spark, docs, sf001).collect()} == ids
