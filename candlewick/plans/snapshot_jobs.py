"""Daily batch from raw snapshot downloads, and universe jobs: each takes ``(spark, folder)``.

The daily batch picks the newest fetch date over all file names (names only),
screens that date's files, parses the accepted ones into candles, resamples
them into daily bars and builds the feature table.  Rejected files, ingest
counts and the table itself are written out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators import bars as B
from candlewick.operators import candles as C
from candlewick.operators import universe as U
from candlewick.plans import features
from candlewick.schema import FEATURE_TABLE_SCHEMA
from candlewick.session import work_path
from candlewick.sources import snapshots as S
from candlewick.sources import store, tables

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

LANDED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("coin", T.StringType()),
])


class NoAcceptedFiles(RuntimeError):
    """Raised when the newest snapshot date has no file that passes screening."""


# ----------------------------------------------------------------------------- snapshot files


def latest_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_snapshot_files(tables.snapshot_files(spark, folder))


def screen_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return S.screen_files(tables.snapshot_files(spark, folder))


def read_snapshot_candles(spark: SparkSession, folder: str) -> DataFrame:
    return S.parse_candles(S.accepted_files(tables.snapshot_files(spark, folder)))


def land_raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Land the files laid out by fetch date and coin, and read the landed table back."""
    path = work_path(spark, "raw-snapshots")
    S.land_snapshots(tables.snapshot_files(spark, folder), path)
    return read_landed(spark, path)


def read_landed(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """Landed files with their fetch date and coin; with ``day``, the folders of other dates are not even listed."""
    only = None if day is None else {f"snapshot_date={day}"}
    landed = store.read_partitions(spark, path, LANDED_SCHEMA, ["snapshot_date", "coin"], only=only)
    return landed.select("snapshot_date", "coin", "file_name", "body", "size_bytes", "landed_at")


ARCHIVE_SCHEMA = "coin string, timestamp_ms bigint, open double, high double, low double, close double, snapshot_date date, seq bigint, period bigint"
#: Candle times of one archive partition: 30 days.
PERIOD_MS = 30 * 86_400_000


def add_to_archive(files: DataFrame, path: str) -> None:
    """Merge downloads into the candle history at ``path`` and store the rejected files with their reasons.

    Per coin and candle time the newest download wins, whatever the order in
    which downloads are added.  Only the periods that they touch are rewritten.
    Screening results are kept by fetch date, so adding a date replaces only its own.
    """
    spark = files.sparkSession
    store.write_partitions(S.screen_files(files).hint("rebalance", "snapshot_date"), f"{path}/screened", ["snapshot_date"])
    found = S.parse_candles(S.accepted_files(files)).where("timestamp_ms IS NOT NULL")
    found = found.withColumn("period", F.floor(F.col("timestamp_ms") / PERIOD_MS))
    stored = read_archive(spark, path).join(found.select("period").distinct(), "period", "left_semi")
    # Date and position as one number keep the aggregation free of sorts.
    delivery = F.unix_date("snapshot_date").cast("bigint") * (1 << 40) + F.col("seq")
    prices = ["open", "high", "low", "close"]
    merged = stored.unionByName(found).groupBy("period", "coin", "timestamp_ms").agg(
        *[F.max_by(c, delivery).alias(c) for c in [*prices, "snapshot_date", "seq"]])
    store.write_partitions(merged, f"{path}/candles", ["period"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType.fromDDL(ARCHIVE_SCHEMA)
    return store.read_partitions(spark, f"{path}/candles", schema, ["period"])


def rejected_files(spark: SparkSession, path: str) -> DataFrame:
    """Every download that the archive at ``path`` could not take in, with the reason."""
    schema = T.StructType.fromDDL("file_name string, coin string, accepted boolean, reason string, candle_rows bigint, snapshot_date date")
    return store.read_partitions(spark, f"{path}/screened", schema, ["snapshot_date"]).filter(~F.col("accepted")).drop("accepted")


def snapshot_archive(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The lasting candle history: all earlier downloads, then those of the newest fetch date added to it."""
    files, path = tables.snapshot_files(spark, folder), path or work_path(spark, "snapshot-archive")
    newest = latest_snapshot_files(spark, folder).select("file_name")
    add_to_archive(files.join(newest, "file_name", "left_anti"), path)
    add_to_archive(files.join(newest, "file_name", "left_semi"), path)
    return read_archive(spark, path).drop("seq", "period")


@dataclass
class SnapshotBatch:
    """Everything the daily snapshot batch derives from one set of files."""

    newest: dt.date | None
    screened: DataFrame
    candles: DataFrame
    bars: DataFrame


def snapshot_batch(files: DataFrame) -> SnapshotBatch:
    """Newest date, its screened files, their parsed candles and daily bars (lazy)."""
    newest = S.newest_date(files)
    todays = files.filter(F.col("file_name").contains(f"_{newest.isoformat()}.json")) if newest else files.limit(0)
    parsed = S.parsed_files(todays).filter(F.col("snapshot_date") == F.lit(newest))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    screened = S.screen_files(todays, parsed)
    candles = S.parse_candles(S.accepted_files(todays, parsed))
    usable = candles.filter(F.col("timestamp_ms").isNotNull())
    return SnapshotBatch(newest, screened, candles, B.resample_daily(usable, tie_breaker="seq"))


def build_snapshot_feature_table(spark: SparkSession, files: DataFrame, path: str,
                                 batch: SnapshotBatch | None = None) -> DataFrame:
    """Run the daily snapshot batch into ``path`` and return the feature table read back.

    Writes the rejected files with reasons next to the table.  Fails when no
    file of the newest date is accepted.
    """
    batch = snapshot_batch(files) if batch is None else batch
    store.write_table(batch.screened.filter(~F.col("accepted")), f"{path}/rejected")
    if batch.screened.filter(F.col("accepted")).limit(1).count() == 0:
        raise NoAcceptedFiles(f"no accepted snapshot file for {batch.newest}")
    features.store_feature_table(batch.bars, lambda table: store.write_table(table, f"{path}/features"))
    result = store.read_table(spark, f"{path}/features", FEATURE_TABLE_SCHEMA)
    return result


def snapshot_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table from the newest snapshot, with rejects and ingest counts written beside it."""
    files = tables.snapshot_files(spark, folder)
    path = work_path(spark, "snapshot-features")
    batch = snapshot_batch(files)
    table = build_snapshot_feature_table(spark, files, path, batch)
    store.write_table(audit_ingest(files, tables.assets(spark, folder), table, batch), f"{path}/ingest-audit")
    return table


def audit_ingest(files: DataFrame, assets: DataFrame, table: DataFrame | None = None,
                 batch: SnapshotBatch | None = None) -> DataFrame:
    """Ingest counts per universe coin or coin with a parsable file name."""
    batch = snapshot_batch(files) if batch is None else batch
    if table is None:
        has_accepted = batch.screened.filter(F.col("accepted")).limit(1).count() > 0
        table = features.feature_table(batch.bars) if has_accepted else None
    named = S.named_files(files.select("file_name"))
    per_coin = named.groupBy("coin").agg(F.count(F.lit(1)).alias("files"))
    coins = U.universe(assets).select("coin").union(named.select("coin")).distinct()
    newest = batch.screened.select("coin", F.lit(True).alias("has_newest_file"), "accepted")
    rows = batch.candles.groupBy("coin").agg(F.count(F.lit(1)).alias("candle_rows"))
    bar_rows = batch.bars.groupBy("coin").agg(F.count(F.lit(1)).alias("bar_rows"))
    out = (coins.join(per_coin, "coin", "left").join(newest, "coin", "left")
           .join(rows, "coin", "left").join(bar_rows, "coin", "left"))
    if table is not None:
        out = out.join(table.groupBy("coin").agg(F.count(F.lit(1)).alias("feature_rows")), "coin", "left")
    else:
        out = out.withColumn("feature_rows", F.lit(0).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "coin",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("has_newest_file", F.lit(False)).alias("has_newest_file"),
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        F.coalesce("candle_rows", zero).alias("candle_rows"),
        F.coalesce("bar_rows", zero).alias("bar_rows"),
        F.coalesce("feature_rows", zero).alias("feature_rows"),
    )
    return out.withColumn("dropped_rows", F.col("bar_rows") - F.col("feature_rows"))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ingest(tables.snapshot_files(spark, folder), tables.assets(spark, folder))


# ----------------------------------------------------------------------------- universe


def list_universe(spark: SparkSession, folder: str) -> DataFrame:
    return U.universe(tables.assets(spark, folder))


def restrict_to_universe(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return U.restrict_to_universe(tables.candles(spark, folder), tables.assets(spark, folder), as_of)


def price_history(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                  horizons: dict[str, int] | None = None) -> DataFrame:
    U.check_horizons(dict(U.HORIZONS if horizons is None else horizons))
    clean = C.usable_candles(tables.candles(spark, folder))
    return U.price_history(clean, tables.assets(spark, folder), as_of, horizons)
