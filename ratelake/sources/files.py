"""Reading rating and catalog files straight from storage with Spark's readers.

``uploads`` parses files that arrive line by line in a table; this module is
for files that sit in a folder: CSV with a header and any separator (Latin-1
by default) and JSON Lines.  Both readers keep every column as text so that
role mapping and typing happen in one place (``canonical``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.expressions import parse_integral, parse_number, text_id

SPARE = "_extra_field"
ACCEPTED = ("csv", "jsonl")


class MissingColumns(ValueError):
    """A file lacks columns named for its roles."""


def read_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "ISO-8859-1",
             multiline: bool = False) -> DataFrame:
    """CSV with a header; over-long records are skipped, short ones padded with nulls.

    The header gives the column names; one spare text column catches any
    extra field, and records that fill it are dropped.  Double quotes enclose
    fields and ``""`` is a quote.  ``multiline`` lets quoted fields span
    lines (the file is then read by one task).
    """
    base = (
        spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
        .option("quote", '"').option("escape", '"').option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    names = base.csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField(SPARE, T.StringType())])
    rows = base.option("mode", "PERMISSIVE").schema(schema).csv(path)
    return rows.where(F.col(SPARE).isNull()).drop(SPARE)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines; lines that do not parse are dropped, every value kept as text."""
    raw = spark.read.option("mode", "PERMISSIVE").option("primitivesAsString", True).json(path)
    if "_corrupt_record" in raw.columns:
        raw = raw.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    return raw


def load_validated(spark: SparkSession, path: str, file_format: str, required: list[str],
                   sep: str | None = None, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a CSV or JSON Lines file and check that the role columns exist."""
    if file_format not in ACCEPTED:
        raise ValueError(f"format {file_format!r} is not accepted; use csv or jsonl")
    df = read_csv(spark, path, sep or ",", encoding) if file_format == "csv" else read_jsonl(spark, path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns("missing: " + ", ".join(missing))
    return df


def canonical(df: DataFrame, user_col: str, item_col: str, rating_col: str,
              text_ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """Map role columns to (user_id, item_id, rating); also return the rows that fail typing.

    Ids are whole numbers, or any text with ``text_ids``.
    """
    read_id = text_id if text_ids else parse_integral
    typed = df.select(
        "*",
        read_id(F.col(user_col).cast("string")).alias("user_id"),
        read_id(F.col(item_col).cast("string")).alias("item_id"),
        parse_number(F.col(rating_col).cast("string")).alias("rating"),
    )
    ok = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    good = typed.where(ok).select("user_id", "item_id", "rating")
    bad = typed.where(~ok).drop("user_id", "item_id", "rating")
    return good, bad
