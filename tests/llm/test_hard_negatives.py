"""Hard negatives against scoring every row, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from candlewick.llm import hard_negatives
from candlewick.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, tree string, part string"


def mined(spark, rows, step=7, **options):
    vectors = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    return sorted(tuple(row) for row in mine_negatives(vectors, vectors.where(f"vec_id % {step} = 0"), **options).collect())


def expected(rows, step=7, positives=5, negatives=3):
    ids, vectors, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    found = []
    for anchor in np.flatnonzero(ids % step == 0):
        score = vectors @ vectors[anchor]
        order = [k for k in np.lexsort((ids, -score)) if k != anchor]
        for p in [k for k in order if labels[k] == labels[anchor]][:positives]:
            hard = [k for k in order if labels[k] != labels[anchor] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            found += [(ids[anchor], ids[p], rank + 1, ids[k], score[p], score[k]) for rank, k in enumerate(hard[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(128, 8192, 4096), (4, 40, 10)])
def test_equals_scoring_every_row(spark, monkeypatch, sizes):
    for name, value in zip(("BOX", "TREE", "ANCHORS"), sizes):
        monkeypatch.setattr(hard_negatives, name, value)
    source = np.random.default_rng(5)
    # Small whole numbers give many ties; a fifth of the rows is one vector.
    vectors = source.integers(-3, 8, (300, 6)).astype(float)
    vectors[::5] = vectors[0]
    rows = [(k, vectors[k].tolist(), int(source.integers(0, 4))) for k in range(300)]
    assert mined(spark, rows) == expected(rows)


def test_rows_that_take_no_part(spark):
    whole = [(0, [2.0, 1.0], 1), (1, [3.0, 1.0], 1), (2, [2.0, 2.0], 2), (7, [1.0, 1.0], 3), (8, [0.0, 0.0], 1)]
    odd = [(3, None, 1), (4, [None, 9.0], 2), (5, [float("nan"), 9.0], 2), (6, [float("inf"), 9.0], 2), (9, [9.0], 2), (10, [9.0, 9.0], None), (None, [9.0, 9.0], 2)]
    assert mined(spark, whole + odd + whole) == expected(whole) != []
    assert mined(spark, []) == [] and mined(spark, odd[:1]) == [] and mined(spark, whole[:2]) == []
