"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no classifier learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def sample_rows(rows: DataFrame, size: int) -> DataFrame:
    """At most `size` rows, chosen by a hash of doc_id: the same ones on every run; equal rows count once."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).distinct()


def one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The document of each chosen doc_id, with the columns of both; the least of rows that share an id."""
    others = [name for name in [*docs.columns, *chosen.columns] if name != "doc_id"]
    return docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row")).select("doc_id", "row.*")
