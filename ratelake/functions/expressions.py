"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Degree buckets used by the activity and popularity profiles:
# (bucket, lowest degree, highest degree); the last bucket has no upper bound.
DEGREE_BUCKETS = [
    (0, 1, 2),
    (1, 3, 3),
    (2, 4, 6),
    (3, 7, 10),
    (4, 11, 15),
    (5, 16, 30),
    (6, 31, 50),
    (7, 51, 60),
    (8, 61, 100),
    (9, 101, 200),
    (10, 201, 500),
    (11, 501, None),
]

NO_GENRE = "No genre"


def portable_hash(seed, *cols) -> Column:
    """First 8 hex digits of md5('seed:a:b:...') read as an integer.

    Unlike ``rand`` it does not depend on partitioning, so a split or a sample
    is the same on any cluster and in any SQL engine that has md5.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def degree_bucket(degree: Column) -> Column:
    """Bucket number of a degree (ratings per user or item)."""
    expr = None
    for bucket, _lo, hi in DEGREE_BUCKETS:
        if hi is None:
            expr = expr.otherwise(F.lit(bucket)) if expr is not None else F.lit(bucket)
        else:
            cond = degree <= hi
            expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.cast("int")


def bucket_table(spark: SparkSession) -> DataFrame:
    """The 12 buckets with their true bounds, as a tiny DataFrame."""
    return spark.createDataFrame(DEGREE_BUCKETS, "bucket int, lo bigint, hi bigint")


def clip_score(raw: Column, min_rating: float | Column, max_rating: float | Column, digits: int = 6) -> Column:
    """Clip an estimate to the rating scale and round it for stable ranking."""
    return F.round(F.least(F.greatest(raw, F.lit(min_rating).cast("double")), F.lit(max_rating).cast("double")), digits)


def parse_number(text: Column) -> Column:
    """Trimmed text read as a finite double, else null."""
    value = F.expr("try_cast(NULL AS double)")
    parsed = F.trim(text).try_cast("double")
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf")))
    return F.when(finite, parsed).otherwise(value)


def parse_integral(text: Column) -> Column:
    """Trimmed text read as an integral number ("12", " 12", "12.0"), else null.

    Plain digits are read exactly; only other spellings go through a double.
    """
    value = parse_number(text)
    ok = value.isNotNull() & (value == F.floor(value)) & (F.abs(value) < F.lit(9.0e18))
    return F.coalesce(F.trim(text).try_cast("long"), F.when(ok, value.cast("long")))


def text_id(text: Column) -> Column:
    """Trimmed text as an id of its own, compared exactly; null if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def split_literal(text: Column, sep: str) -> Column:
    """Split on a literal separator (Spark's split takes a regex)."""
    import re

    return F.split(text, re.escape(sep), -1)
