"""The operators applied to the tables of a data folder.

Each job takes (spark, folder) and returns a DataFrame. `tokenizers` is the folder
of vocabulary files; it defaults to the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.encode import decode_documents, encode_documents
from candlewick.llm.exact_dedup import exact_duplicates
from candlewick.llm.language import identify_languages, train_languages
from candlewick.llm.mixing import mix_sources
from candlewick.llm.ngram_join import near_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import score_quality, train_quality
from candlewick.llm.repeated_passages import remove_repeats
from candlewick.llm.token_counts import count_tokens
from candlewick.llm.training_sample import held_out
from candlewick.llm.vector_search import nearest_vectors
from candlewick.llm.vocab import read_vocabulary

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
#: Quality scores from which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None) -> str:
    return read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict for every document, learned from `labels`."""
    docs = table(spark, folder, "documents")
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), train_quality(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the stored ones."""
    docs = table(spark, folder, "documents")
    return identify_languages(docs, train_languages(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    words = vocabulary(BYTE_VOCABULARY, tokenizers)
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), words), words)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth vector id."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays."""
    return exact_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of at most 4,096 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY, tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY, tokenizers))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of the sources takes."""
    return mix_sources(table(spark, folder, "documents"))
