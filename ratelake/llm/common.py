"""Helpers shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.session import fresh_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The plan behind it is cut there, so a lost executor costs a reread of
    files rather than a recomputation.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the fold that no model learns from; documents without an id are in it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0


def in_blocks(df: DataFrame, column: str, max_rows: int) -> list[DataFrame]:
    """Split ``df`` by ``column`` into parts of about ``max_rows`` rows, each marked for broadcast.

    A job that joins every part with the same large table sends no more than
    that many rows to each executor at a time, however large ``df`` is.
    """
    parts = -(-df.count() // max_rows) or 1
    return [F.broadcast(df.where(F.pmod(F.xxhash64(column), F.lit(parts)) == i)) for i in range(parts)]


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def join_copies(rows: DataFrame, unique: DataFrame, key: str, copies: str, most_hot: int = 10_000) -> DataFrame:
    """Give each of ``rows`` the columns of ``unique`` with its ``key``; rows without one are dropped.

    ``copies`` is how many of ``rows`` share a key.  Keys with more than a
    ``1 / most_hot`` share of all rows can be no more than ``most_hot``, so
    these are broadcast and their rows never meet in one task.  All others
    are joined by shuffle.
    """
    total = unique.agg(F.coalesce(F.sum(copies), F.lit(0))).first()[0]
    hot = F.col(copies) * most_hot > total
    frequent = F.broadcast(unique.where(hot))
    return rows.join(frequent, key).unionByName(
        rows.join(frequent.select(key), key, "left_anti").join(unique.where(~hot), key))
