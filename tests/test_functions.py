"""Column expressions against plain Python, and the command-line runner."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratelake.__main__ import main
from ratelake.functions.expressions import DEGREE_BUCKETS, degree_bucket, parse_integral, parse_number, portable_hash
from ratelake.operators.recommend import column_names

NUMBER_TEXT = st.lists(
    st.text(alphabet="0123456789.-+e ", min_size=0, max_size=8) | st.sampled_from(
        ["12", " 12 ", "12.0", "12.5", "1e3", "-0", "four", "4,5", "", "  ", "nan", "inf", "1e400"]),
    min_size=30, max_size=60,
)


def _py_number(text):
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def _py_integral(text):
    v = _py_number(text)
    return int(v) if v is not None and v == math.floor(v) and abs(v) < 9.0e18 else None


@settings(max_examples=5, deadline=None)
@given(NUMBER_TEXT)
def test_number_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_number(F.col("t")).alias("n"), parse_integral(F.col("t")).alias("i")).collect()
    for row in got:
        t = row["t"]
        if t.strip().lower() in ("nan", "inf", "+inf", "-inf") or "e" in t.strip()[-1:]:
            continue
        assert row["n"] == _py_number(t), t
        assert row["i"] == _py_integral(t), t


def test_portable_hash_matches_md5(spark):
    rows = [(5, u, i) for u in (0, 1, 17, 123456789) for i in (1, 2, 99)]
    df = spark.createDataFrame(rows, "seed long, user_id long, item_id long")
    got = df.select("user_id", "item_id", portable_hash(5, "user_id", "item_id").alias("h")).collect()
    for r in got:
        text = f"5:{r['user_id']}:{r['item_id']}"
        assert r["h"] == int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_degree_bucket_bounds(spark):
    degrees = spark.range(1, 1200).select(F.col("id").alias("d"))
    got = {r["d"]: r["b"] for r in degrees.select("d", degree_bucket(F.col("d")).alias("b")).collect()}
    for bucket, lo, hi in DEGREE_BUCKETS:
        assert got[lo] == bucket
        if hi is not None:
            assert got[hi] == bucket and got[hi + 1] == bucket + 1


def test_command_line_runner(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(), "scale")
    main(["profiling.rating_scale", sf0001, "--out", out])
    row = spark.read.parquet(out).first()
    assert row["min_rating"] <= row["max_rating"]


def test_large_ids_are_read_exactly(spark):
    texts = ["9007199254740993", " 12", "12.0", "12.5", "x", "-7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_integral(F.col("t")))
    assert [r[0] for r in df.collect()] == [9007199254740993, 12, 12, None, None, -7]


def test_column_names_keep_tokens_apart():
    names = column_names(["comedy", "Comedy", "", "user_id", " Drama", "Drama"], ("user_id", "bin_lo"))
    assert list(names) == ["", " Drama", "Comedy", "Drama", "comedy", "user_id"]
    assert len({n.lower() for n in names.values()} | {"user_id", "bin_lo"}) == 8
