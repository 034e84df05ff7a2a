"""Ranks and positions: latest rows per key, global positions and per-group ranks.

A window without a partition moves every row into one task, so a global
position is computed the way a distributed sort does it: range-partition on
the order, sort within partitions, count rows per partition, and add each
partition's offset.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import checkpoint_root


def latest_per_key(df: DataFrame, key: str = "coin", order: str = "date") -> DataFrame:
    """Each key's row with the greatest ``order`` (unique within the key)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_cw_rn", F.row_number().over(w)).filter(F.col("_cw_rn") == 1).drop("_cw_rn")


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Positions 1..N of the rows in a total order, without a single-task window.

    ``order`` must be a total order (break ties explicitly).  The sorted rows
    are checkpointed to the shared checkpoint folder so the partition of every
    row is fixed before the per-partition counts are taken.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_cw_pid", F.spark_partition_id())
        .withColumn("_cw_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["_cw_pid"]: r["count"] for r in tagged.groupBy("_cw_pid").count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("int")).drop("_cw_pid", "_cw_mid")
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_cw_pid") + 1)
    within = F.col("_cw_mid") - F.shiftleft(F.col("_cw_pid").cast("long"), 33)
    return tagged.withColumn(name, (offset + within + 1).cast("int")).drop("_cw_pid", "_cw_mid")


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Gapless 1, 2, 3, ... within each group in the given total order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
