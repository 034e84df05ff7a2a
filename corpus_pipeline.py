"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return documents with the same columns, further ones included, whatever their names.

A null text counts as empty. Rows without a doc_id cannot be referred to and are
left out. Of rows that repeat a doc_id, the least in the order of the columns
stays. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import jobs
from candlewick.llm.exact_dedup import exact_duplicates
from candlewick.llm.ngram_join import near_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import score_quality, train_quality
from candlewick.llm.repeated_passages import remove_repeats
from candlewick.llm.tables import saved


def keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is among `ids`, one row for each."""
    others = F.struct(*[docs[name] for name in docs.columns if name != "doc_id"])
    kept = docs.join(ids.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min(others).alias("kept"))
    return kept.select("doc_id", "kept.*").select(*docs.columns)


def free_name(docs: DataFrame, name: str) -> str:
    """A name that no column has yet."""
    while name in docs.columns:
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    machine = train_quality(docs, jobs.table(spark, sf_dir, "labels"))
    score = free_name(docs, "quality_score")
    return score_quality(docs, machine, score).where(F.col(score) >= jobs.GOOD).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep(docs, exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each class of near duplicates."""
    return keep(docs, near_duplicates(docs).where("doc_id = class_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; a character cut in half goes with them."""
    rest = free_name(docs, "rest")
    left = remove_repeats(docs, whole_characters=True).where(F.size("spans") > 0).select("doc_id", F.col("kept").cast("string").alias(rest))
    changed = docs.join(left, "doc_id", "left").withColumn("text", F.coalesce(rest, "text"))
    return changed.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, jobs.vocabulary(jobs.WORD_VOCABULARY, None))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("suffix-array dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next one starts."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
