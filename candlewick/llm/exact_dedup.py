"""Exact duplicates by merging sorted runs of digests in a tree of exchanges."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import in_slices, saved
from candlewick.llm.vocab import release_vocabularies

WHITE_SPACE = b" \t\n\v\f\r"
#: Runs that one merge takes in.
WAYS = 8
RUN = "place long, run long, digest binary, n_chars long, doc_id long, copies long"


def merged(runs: pa.Table) -> pa.Table:
    """One sorted run with a row for each digest: the kept document and the number of copies.

    Kept is the row with the most characters, then the smallest id. Digests are
    compared whole, not only by the prefix that deals them out.
    """
    runs = runs.sort_by([("digest", "ascending"), ("n_chars", "descending"), ("doc_id", "ascending")])
    if runs.num_rows < 2:
        return runs
    digests = runs["digest"].combine_chunks()
    first = np.flatnonzero(np.concatenate([[True], pc.not_equal(digests[1:], digests[:-1]).to_numpy(zero_copy_only=False)]))
    copies = np.add.reduceat(runs["copies"].to_numpy(), first)
    return runs.take(first).set_column(runs.schema.get_field_index("copies"), "copies", pa.array(copies))


def digest_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, digest): SHA-256 of each text without ASCII white space; null counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_vocabularies()
        for batch in in_slices(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            found = [hashlib.sha256(text.translate(None, WHITE_SPACE)).digest() for text in texts]
            yield pa.record_batch([batch["doc_id"], pc.utf8_length(batch["text"]).cast(pa.int64()), pa.array(found)], ["doc_id", "n_chars", "digest"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(digest, "doc_id long, n_chars long, digest binary")


def merge_runs(digests: DataFrame, ways: int = WAYS) -> DataFrame:
    """One row for each digest: (digest, keep_id, group_size).

    Every partition first sorts its own digests into a run, which leaves one row
    of any group of copies. Then runs are exchanged in rounds: in each, `ways`
    neighbouring runs are cut into `ways` ranges of digests, and each range is
    merged by one task. The number of merges stays the same from round to round
    while the ranges narrow, until each range has been merged over all runs.
    """

    def sort_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[pa.Table] = []
        for batch in batches:
            heads = [int.from_bytes(digest[:4], "big") for digest in batch["digest"].to_pylist()]
            rows = pa.table({
                "place": pa.array(heads, pa.int64()), "run": batch["run"], "digest": batch["digest"],
                "n_chars": batch["n_chars"], "doc_id": batch["doc_id"], "copies": pa.array(np.ones(len(heads), np.int64)),
            })
            runs.append(merged(rows))
            # Runs of like size are merged, so each row takes part in few merges.
            while len(runs) > 1 and runs[-2].num_rows <= 2 * runs[-1].num_rows:
                runs[-2:] = [merged(pa.concat_tables(runs[-2:]))]
        if runs:
            yield from merged(pa.concat_tables(runs)).to_batches(max_chunksize=10_000)

    count = max(1, digests.rdd.getNumPartitions())
    runs = digests.withColumn("run", F.spark_partition_id().cast("long")).mapInArrow(sort_run, RUN)
    span = 1
    while span < count:
        span *= ways
        runs = runs.groupBy(F.expr(f"(place * {span}) >> 32"), F.expr(f"run div {span}")).applyInArrow(merged, RUN)
    return runs.select("digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each document with the copy that stays: (doc_id, digest, keep_id, group_size, kept).

    Texts are equal when they agree after removing ASCII white space; null and
    empty texts are equal to each other. Of equal texts the one with the most
    characters stays, then the smallest id. Rows that repeat an id and text each
    count, and all of them are marked kept if theirs is the id that stays. Other
    columns are ignored.
    """
    digests = saved(digest_texts(docs), "digests")
    groups = merge_runs(digests)
    return digests.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
