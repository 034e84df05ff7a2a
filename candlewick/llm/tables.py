"""Intermediate results kept in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.session import work_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet to a new folder and read back.

    Later steps start from the files, so a lost executor costs only its own tasks
    and nothing before this point runs twice.
    """
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for at in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about `rows` rows, or one larger group, from rows that arrive in order of `key`; no group is cut."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        complete = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if complete:
            yield table.slice(0, complete)
        held = table.slice(complete).to_batches()
        # A group that is larger than a table grows by its own size before it is looked at again.
        count = 0 if complete else -table.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
