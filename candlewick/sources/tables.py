"""Reading the input tables of a data folder with their fixed schemas.

Reads always pass an explicit schema, so nothing is inferred and Parquet
column pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` read with the table's declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def candles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candles")


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table as a stream; without `files_per_batch`, all files present form one micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, since a stream takes a plain path for a folder, and the table may be one file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def candle_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "candles", files_per_batch)


def assets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "assets")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def cv_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cv_predictions")


def fold_importances(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fold_importances")


def score_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_log")


def candle_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candle_volumes")
