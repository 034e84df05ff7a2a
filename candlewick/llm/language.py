"""Language of a text by string kernels and ridge regression.

Two texts are compared by the character 1- to 3-grams that both hold, over the
root of the product of how many each holds. A few landmark texts stand for the
whole kernel matrix (the Nystrom method), and for each language a ridge regression
on the similarities to them tells it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.training_sample import held_out, one_row_each, sample_rows

#: Bits for n-grams; labelled texts learned from, and those of them that are landmarks, at most.
GRAMS, SAMPLE, LANDMARKS = 1 << 13, 3_000, 160
LETTER = regex.compile(r"\p{L}")
FACTOR = np.uint32(2654435761)
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """Which hashed 1- to 3-grams each lower-cased text holds: a row of zeros and ones for each."""
    held = np.zeros((len(texts), GRAMS), np.float32)
    shift = np.uint32(32 - GRAMS.bit_length() + 1)
    for row, text in zip(held, texts, strict=True):
        codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
        for begin in range(0, len(codes), 1 << 16):
            part = codes[begin : begin + (1 << 16) + 2]
            gram = part * FACTOR
            row[gram >> shift] = 1
            for n in range(1, min(3, len(part))):
                gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * FACTOR + part[n:] * np.uint32(40503)
                row[(gram * FACTOR) >> shift] = 1
    return held


def normalised(held: np.ndarray) -> np.ndarray:
    return held / np.sqrt(np.maximum(held.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark texts (n-grams by landmark) and the regression's coefficients (landmark by language)."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray
    offsets: np.ndarray

    def margins(self, texts: list[str]) -> np.ndarray:
        return normalised(presence(texts)) @ self.landmarks @ self.coefficients + self.offsets


def fit_languages(held: np.ndarray, languages: list[str], ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on landmarks spread evenly over the languages; `held` as from `presence`."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    held = normalised(held)
    chosen = np.concatenate([np.flatnonzero(label == k)[: max(1, LANDMARKS // len(names))] for k in range(len(names))])
    landmarks = held[chosen].T.copy()
    kernel = (held @ landmarks).astype(float)
    targets = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = (1 / np.bincount(label))[label][:, None]
    centre = (kernel * weight).sum(0) / weight.sum()
    level = (targets * weight).sum(0) / weight.sum()
    centred = kernel - centre
    penalty = ridge * (landmarks.T @ landmarks) + 1e-6 * np.eye(len(chosen))
    coefficients = np.linalg.solve(centred.T @ (centred * weight) + penalty, centred.T @ ((targets - level) * weight))
    return LanguageModel(names, landmarks, coefficients.astype(np.float32), (level - centre @ coefficients).astype(np.float32))


def train_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from at most `sample` documents with a language, outside the held-out quarter; None if there are none.

    Of rows that repeat an id, the one with the first text in byte order counts.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = one_row_each(known.select("doc_id", "text", "lang"), sample_rows(known.select("doc_id"), sample))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([LETTER.search(text) is not None for text in batch["text"].to_pylist()])
            lettered = batch.filter(texts)
            packed = [np.packbits(presence([text])[0] > 0).tobytes() for text in lettered["text"].to_pylist()]
            yield pa.record_batch([pa.array(packed, pa.binary()), lettered["lang"]], ["held", "lang"])

    found = chosen.select("text", "lang").mapInArrow(bits, "held binary, lang string").collect()
    if not found:
        return None
    held = np.unpackbits(np.frombuffer(b"".join(r["held"] for r in found), np.uint8)).reshape(len(found), GRAMS).astype(np.float32)
    return fit_languages(held, [r["lang"] for r in found])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score).

    Null texts, those without a letter, and all texts if there is no model, are
    `und` with score 0. The score, 0 to 1, is how far the best language's
    regression is on its side. Other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            texts = batch["text"].to_pylist()
            for at in range(0, len(texts), 256):
                part = [text or "" for text in texts[at : at + 256]]
                if model is None:
                    names += [UNKNOWN] * len(part)
                    scores += [0.0] * len(part)
                    continue
                margins = model.margins(part)
                for text, best, margin in zip(part, margins.argmax(1), margins.max(1), strict=True):
                    lettered = LETTER.search(text) is not None
                    names.append(model.languages[best] if lettered else UNKNOWN)
                    scores.append(float(np.clip((margin + 1) / 2, 0, 1)) if lettered else 0.0)
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
