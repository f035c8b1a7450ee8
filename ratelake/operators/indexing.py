"""Dense, gap-free positions in a global sort order without a one-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted, each row gets its offset
inside its partition, and a tiny table of per-partition counts (one row per
partition) turns those into global positions.  The sorted table is written as
a reliable checkpoint first, so the partition ids and offsets are fixed even
if an executor is lost and a partition recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.session import checkpoint_root


def dense_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 0-based position column following ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_pid", "_first", F.coalesce("_off", F.lit(0)).alias("_off"))
    return ranked.join(F.broadcast(offsets), "_pid").select(
        *[c for c in df.columns],
        (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long").alias(name),
    )


def dense_index(keys: DataFrame, key: str, name: str) -> DataFrame:
    """(key, 0-based index of the key among the sorted distinct keys)."""
    return dense_positions(keys.select(key), [F.col(key).asc()], name)
