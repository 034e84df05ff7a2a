"""Text quality by a factorisation machine over words and structure.

A text's features are its hashed words, weighted by their share of the text,
statistics of its structure, and its stored length. The machine adds a weight for
each feature and, for each pair, the product of two low-rank vectors. The sum over
all pairs takes linear time: half of (the square of the sum less the sum of squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from candlewick.llm.training_sample import held_out, one_row_each, sample_rows
from candlewick.llm.vocab import Memo, release_vocabularies

#: Buckets for words; labelled texts that the machine is fitted on, at most.
BUCKETS, SAMPLE = 1 << 15, 6_000
RANK = 4
WORD_BUCKETS = Memo(lambda word: xxhash.xxh32_intdigest(word) % BUCKETS, 1 << 16)
#: Kinds of bytes: other, lower case, upper case, digit, space, line end, punctuation, part of a longer character.
KIND = np.zeros(256, np.uint8)
for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13)), start=1):
    KIND[list(members)] = kind
KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 6
KIND[128:] = 7
STATISTICS = 8 + 6


def word_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words in order, and each one's weight; the weights' squares add up to 1."""
    words = text.split()
    buckets, counts = np.unique(np.fromiter(map(WORD_BUCKETS.__getitem__, words), np.uint16, len(words)), return_counts=True)
    return buckets.astype(np.int32), (counts / max(1.0, float(np.sqrt((counts.astype(float) ** 2).sum())))).astype(np.float32)


def statistics(text: str, counts: np.ndarray, stored_length: int | None) -> list[float]:
    """Shares of the kinds of bytes, and how long, how varied and how repetitive a text is."""
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(KIND[raw], minlength=8) / max(1, len(raw))
    words = text.count(" ") + text.count("\n") + 1
    return [
        *kinds, np.log1p(len(text)), np.log1p(stored_length or 0), len(text) / words / 10, len(counts) / min(words, BUCKETS),
        float(counts.max(initial=0)), float(len(raw) == 0),
    ]


@dataclass
class FactorisationMachine:
    """Weights of BUCKETS words, then of the STATISTICS after scaling."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def score(self, words: list[tuple[np.ndarray, np.ndarray]], stats: np.ndarray) -> np.ndarray:
        """Chance of good quality of each text of a batch."""
        sizes = np.array([len(b) for b, _ in words])
        index = np.concatenate([b for b, _ in words])
        value = np.concatenate([v for _, v in words])
        scaled = self.scaled(stats)
        margin, _ = self.margins(np.repeat(np.arange(len(words)), sizes), index, value, scaled)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def scaled(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.centre) / self.scale, -5, 5)

    def margins(self, row: np.ndarray, index: np.ndarray, value: np.ndarray, scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Margins, and the sums of the factors that their gradient needs too."""
        n = len(scaled)
        linear = np.bincount(row, self.weights[index] * value, n) + scaled @ self.weights[BUCKETS:]
        total, squares = np.empty((n, RANK)), np.zeros(n)
        for f in range(RANK):
            part = self.factors[index, f] * value
            own = scaled * self.factors[BUCKETS:, f]
            total[:, f] = np.bincount(row, part, n) + own.sum(1)
            squares += np.bincount(row, part**2, n) + (own**2).sum(1)
        return self.bias + linear + 0.5 * ((total**2).sum(1) - squares), total


def fit_machine(words: list[tuple[np.ndarray, np.ndarray]], stats: np.ndarray, good: np.ndarray, epochs: int = 30) -> FactorisationMachine:
    """Fit by stochastic gradient steps of adaptive size on the logistic loss."""
    random = np.random.default_rng(1)
    size = BUCKETS + STATISTICS
    machine = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.02, (size, RANK)), stats.mean(0), stats.std(0) + 1e-3)
    seen_weights, seen_factors = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    scaled, rate, decay = machine.scaled(stats), 0.1, 1e-4
    for _ in range(epochs):
        order = random.permutation(len(words))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            sizes = np.array([len(words[i][0]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), sizes)
            index = np.concatenate([words[i][0] for i in chosen])
            value = np.concatenate([words[i][1] for i in chosen])
            own = scaled[chosen]
            margin, total = machine.margins(row, index, value, own)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good[chosen]) / len(chosen)
            machine.bias -= rate * error.sum()
            touched, where = np.unique(index, return_inverse=True)
            touched = np.concatenate([touched, np.arange(BUCKETS, size)])

            def gathered(word_part: np.ndarray, own_part: np.ndarray, where=where, count=len(touched) - STATISTICS) -> np.ndarray:
                return np.concatenate([np.bincount(where, word_part, count), own_part])

            step = gathered(error[row] * value, error @ own) + decay * machine.weights[touched]
            seen_weights[touched] += step**2
            machine.weights[touched] -= rate * step / np.sqrt(seen_weights[touched])
            for f in range(RANK):
                vector, fixed = machine.factors[index, f], machine.factors[BUCKETS:, f]
                step = gathered(
                    error[row] * value * (total[row, f] - vector * value), (error[:, None] * own * (total[:, f, None] - fixed * own)).sum(0)
                ) + decay * machine.factors[touched, f]
                seen_factors[touched, f] += step**2
                machine.factors[touched, f] -= rate * step / np.sqrt(seen_factors[touched, f])
    return machine


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most `sample` labelled documents outside the held-out quarter.

    Null labels and documents without one are left out. Of several labels for an
    id, the lowest counts, and of several texts the first. Without any labelled
    document the machine scores every text 0.5.
    """
    marked = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = sample_rows(marked, sample)
    texts = one_row_each(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "n_chars"), chosen)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, length, quality in zip(*(batch[c].to_pylist() for c in ("text", "n_chars", "quality")), strict=True):
                buckets, shares = word_shares(text)
                rows.append({"words": buckets.tobytes(), "shares": shares.tobytes(), "stats": statistics(text, shares, length), "quality": quality})
            kinds = pa.schema({"words": pa.binary(), "shares": pa.binary(), "stats": pa.list_(pa.float64()), "quality": pa.int64()})
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    found = texts.withColumn("quality", F.col("quality").cast("long")).mapInArrow(features, "words binary, shares binary, stats array<double>, quality long").collect()
    if not found:
        return FactorisationMachine(0.0, np.zeros(BUCKETS + STATISTICS), np.zeros((BUCKETS + STATISTICS, RANK)), np.zeros(STATISTICS), np.ones(STATISTICS))
    words = [(np.frombuffer(r["words"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in found]
    return fit_machine(words, np.array([r["stats"] for r in found]), np.array([r["quality"] for r in found], float))


def score_quality(docs: DataFrame, machine: FactorisationMachine, name: str = "quality_score") -> DataFrame:
    """Add a column `name`, 0 to 1, to the documents; higher means better.

    Only text and n_chars are looked at. A null text is scored as an empty one,
    and a null n_chars as 0. A column of that name is replaced.
    """
    kept = docs.drop(name)
    names = kept.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_vocabularies()
        for batch in batches:
            scores = []
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [text or "" for text in part["text"].to_pylist()]
                words = [word_shares(text) for text in texts]
                stats = [statistics(t, w[1], n) for t, w, n in zip(texts, words, part["n_chars"].to_pylist(), strict=True)]
                scores.append(machine.score(words, np.array(stats)))
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], [*names, name])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField(name, DoubleType())]))
