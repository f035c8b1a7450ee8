"""Readers for the Parquet tables a data folder holds.

Every job reads its inputs through ``read_table`` so that column pruning and
filter pushdown reach the Parquet scan: callers select and filter right after
the read and Catalyst folds both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
ITEM_META = "item_meta"
SUBMITTED_RATINGS = "submitted_ratings"
COPY_PICKS = "copy_picks"
TRAIN_REQUESTS = "train_requests"
UPLOAD_FILES = "upload_files"
UPLOAD_LINES = "upload_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
