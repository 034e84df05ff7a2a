"""Token counts without encoding: most pre-tokens are known to be one token."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import in_slices
from candlewick.llm.vocab import SAFE_CUT, ByteVocabulary, Memo, byte_vocabulary


def whole_tokens(vocabulary: ByteVocabulary) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token.

    Each string is encoded to prove it: a vocabulary can hold strings that its
    own merges never reach.
    """
    proven = set(vocabulary.special)
    for spelled, number in vocabulary.ranks.items():
        try:
            text = spelled.decode()
        except UnicodeDecodeError:
            continue
        if vocabulary.pretokens(text) == [text] and vocabulary.merge_bytes(spelled) == [number]:
            proven.add(text)
    return frozenset(proven)


def tokens_in(text: str, vocabulary: ByteVocabulary, whole: frozenset[str]) -> int:
    """Tokens of a text; only pre-tokens that are not `whole` are merged."""
    return sum(1 if t in whole else len(vocabulary.encode_pretoken(t)) for t in vocabulary.pretokens(text))


@functools.lru_cache(maxsize=2)
def counts_after_space(source: str, whole: frozenset[str]) -> Memo:
    """Token counts of strings that follow a space, kept between the tasks of a Python worker."""
    own = byte_vocabulary(source)
    return Memo(lambda chunk: tokens_in(" " + chunk, own, whole))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text: (doc_id, n_bytes, n_tokens, over_limit).

    `vocabulary` is the text of a byte-level tokenizer JSON. A null or empty text
    has 0 bytes and 0 tokens. Repeated rows are counted once each. Other columns
    are ignored. `whole_tokens` is computed once, on the driver; only pre-tokens
    outside it are merged.
    """
    whole = whole_tokens(byte_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, after_space = byte_vocabulary(vocabulary), counts_after_space(vocabulary, whole)
        for batch in in_slices(batches):
            counts = []
            for text in batch["text"].to_pylist():
                first, *rest = SAFE_CUT.split(text)
                counts.append(tokens_in(first, own, whole) + sum(map(after_space.__getitem__, rest)))
            yield pa.record_batch(
                [batch["doc_id"], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
