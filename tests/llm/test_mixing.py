"""Mixtures of sources: targets, fitted sums and odd rows, on made-up documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from candlewick.llm.mixing import closest_sum, fit_source, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, target string"


def mixture(spark, rows, **options):
    found = mix_sources(spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA), **options)
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    return [tuple(row) for row in found.collect()]


def test_closest_sum_equals_trying_all_choices():
    source = random.Random(1)
    for _ in range(200):
        lengths = np.array(sorted(source.sample(range(13), 4)))
        spare, budget = np.array([source.randint(0, 3) for _ in lengths]), source.randint(0, 60)
        sums = {sum(n * length for n, length in zip(counts, lengths)) for counts in itertools.product(*(range(s + 1) for s in spare))}
        taken = closest_sum(lengths, spare, budget)
        assert (taken <= spare).all() and taken @ lengths == max(total for total in sums if total <= budget)


@pytest.mark.parametrize("target", [0.0, 1.4, 700_000.0, 5_000_000.0, 12_345_678.0, 30_000_000.0])
def test_large_sources_come_within_a_word(target):
    source = np.random.default_rng(2)
    lengths, docs = np.arange(1, 2001), source.integers(1, 10, 2000)
    repeats, extra = fit_source(lengths, docs, target, 3)
    assert (extra >= 0).all() and (extra <= docs).all() and repeats + (extra > 0).any() <= 3
    reachable = min(target, 3 * int(lengths @ docs))
    assert abs(repeats * int(lengths @ docs) + int(extra @ lengths) - reachable) <= 1


def test_targets_follow_weights_up_to_the_limit(spark):
    source = random.Random(3)
    texts = {"a": 30, "b": 300, "c": 100, "": 50, None: 40}
    rows = [(k, " word\t" * source.randint(1, 40), name) for name, count in texts.items() for k in range(count)]
    found = mixture(spark, rows)
    names = sorted((name for name in texts if name is not None)) + [None]
    size = {name: sum(text.count("word") for _, text, s in rows if s == name) for name in names}
    # Raise a common level until the shares add up to the sum of all sizes.
    weight, low, high = dict(zip(names, itertools.cycle((5, 2, 1)))), 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * size[n], weight[n] * level) for n in names) < sum(size.values()) else (low, level)
    target = {size[n]: min(3 * size[n], weight[n] * level) for n in names}
    taken = dict.fromkeys(target, 0)
    for _, own, source_size, aim, words in found:
        assert aim == pytest.approx(target[source_size]) and words <= 3 * own and (own == 0 or words % own == 0)
        taken[source_size] += words
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert sorted(found) == sorted(mixture(spark, rows)) != sorted(mixture(spark, rows, seed=1))


def test_odd_rows(spark):
    assert mixture(spark, []) == []
    assert sorted(mixture(spark, [(1, None, None), (1, None, None), (2, " \n", "s")])) == [(1, 0, 0, 0.0, 0)] * 2 + [(2, 0, 0, 0.0, 0)]
    # A no-break space belongs to a word; other ASCII white space doesn't.
    found = mixture(spark, [(1, "a b c\x0bd\x1ce", "s"), (1, "a b c\x0bd\x1ce", "s"), (2, "x" * 100_000 + " y", "s"), (3, None, "s")])
    assert sorted(found) == [(1, 3, 8, 8.0, 3), (1, 3, 8, 8.0, 3), (2, 2, 8, 8.0, 2), (3, 0, 8, 8.0, 0)]
