"""Versioned Parquet and JSON tables that are replaced without deleting anything.

A write never removes files.  Each write lands in a new numbered folder,
``version=N`` for a whole table or ``commit=N`` for partition-wise writes, and
Spark's ``_SUCCESS`` marker, written only when the job succeeds, commits it.
Readers take the newest committed version of the table, or of every
partition, so a failed or repeated write leaves readers on a complete state.
A partition-wise commit also holds a list of all live partitions and the
commit that each one comes from, so a reader opens one list, however many
commits there are:

* ``write_table`` / ``read_table``: a whole table; a new write replaces it.
* ``write_partitions`` / ``read_partitions``: a table laid out by partition
  columns where a write replaces only the partitions it contains.

A partitioned table has one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^version=(\d+)$")
_COMMIT = re.compile(r"^commit=(\d+)$")
LIVE = "_live.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _numbered(spark: SparkSession, path: str, pattern: re.Pattern) -> list[int]:
    return sorted(int(m.group(1)) for n in _children(spark, path) if (m := pattern.match(n)))


def _committed(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, f"{folder}/_SUCCESS")


def table_exists(spark: SparkSession, path: str) -> bool:
    return any(_committed(spark, f"{path}/version={v}") for v in _numbered(spark, path, _VERSION))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns the version folder."""
    spark = df.sparkSession
    versions = _numbered(spark, path, _VERSION)
    folder = f"{path.rstrip('/')}/version={(versions[-1] + 1) if versions else 0}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(folder)
    return folder


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """The newest committed version of the table; a missing table is an error."""
    for v in reversed(_numbered(spark, path, _VERSION)):
        folder = f"{path.rstrip('/')}/version={v}"
        if _committed(spark, folder):
            return spark.read.schema(schema).format(fmt).options(**options).load(folder)
    raise FileNotFoundError(f"no committed table at {path}")


def _partition_dirs(spark: SparkSession, folder: str, depth: int) -> list[str]:
    dirs = [""]
    for _ in range(depth):
        dirs = [f"{d}/{c}" if d else c for d in dirs for c in _children(spark, f"{folder}/{d}" if d else folder)
                if "=" in c]
    return dirs


def _live_partitions(spark: SparkSession, path: str) -> dict[str, int]:
    """The commit that holds each live partition, from the list in the newest complete commit."""
    for commit in reversed(_numbered(spark, path, _COMMIT)):
        listing = f"{path.rstrip('/')}/commit={commit}/{LIVE}"
        if _exists(spark, listing):
            fs, p, jvm = _fs(spark, listing)
            stream = fs.open(p)
            try:
                return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
    return {}


def _write_listing(spark: SparkSession, folder: str, live: dict[str, int]) -> None:
    """Complete a commit: its list appears under its final name only when it is whole."""
    fs, part, jvm = _fs(spark, f"{folder}/{LIVE}.part")
    stream = fs.create(part)
    stream.write(bytearray(json.dumps(live).encode()))
    stream.close()
    if not fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{folder}/{LIVE}")):
        raise OSError(f"cannot complete the commit at {folder}")


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                     replace_depth: int | None = None) -> str:
    """Write ``df`` laid out by ``partition_by`` as a new commit; it replaces only its partitions.

    A commit replaces everything under the first ``replace_depth`` partition
    columns it writes (default: all of them), so with ``replace_depth=1`` a new
    commit for a date hides every older row of that date.
    """
    spark = df.sparkSession
    commits = _numbered(spark, path, _COMMIT)
    number = commits[-1] + 1 if commits else 0
    folder = f"{path.rstrip('/')}/commit={number}"
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(folder)
    depth = len(partition_by) if replace_depth is None else replace_depth
    written = _partition_dirs(spark, folder, depth)
    _write_listing(spark, folder, _live_partitions(spark, path) | dict.fromkeys(written, number))
    return folder


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str],
                    fmt: str = "parquet", only: Collection[str] | None = None) -> DataFrame:
    """The newest committed copy of every partition, as one scan.

    ``schema`` lists the data columns followed by the partition columns.  ``only``
    names the partition folders to open, such as ``day=2026-01-31``; the others are not even listed.
    """
    root = path.rstrip("/")
    live = {part: commit for part, commit in _live_partitions(spark, path).items() if only is None or part in only}
    if not live:
        return spark.createDataFrame([], schema)
    fields = [f for f in schema.fields if f.name not in partition_by] + [schema[p] for p in partition_by]
    reader = spark.read.format(fmt).option("basePath", root).schema(StructType(fields))
    return reader.load([f"{root}/commit={commit}/{part}" for part, commit in sorted(live.items())]).select(*schema.names)
