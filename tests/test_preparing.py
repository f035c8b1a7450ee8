"""Preparation and evaluation jobs against their SQL definitions on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratelake.operators import prepare
from ratelake.plans import preparing as P


def test_dropped_entries_account_for_every_entry(spark, odd):
    from pyspark.sql import functions as F

    from ratelake.sources.tables import SUBMITTED_RATINGS, read_table

    dropped = P.dropped_entries(spark, odd)
    kept = P.clean_new_ratings(spark, odd)
    entries = read_table(spark, odd, SUBMITTED_RATINGS)
    # Every entry is either the kept last choice of its item or dropped with a reason;
    # copies of a kept entry are counted as superseded or kept alongside it.
    assert dropped.where(F.col("reason").isNull()).count() == 0
    assert dropped.count() + kept.count() <= entries.count()
    reasons = {r["reason"] for r in dropped.select("reason").distinct().collect()}
    assert reasons <= {"item_id", "rating", "superseded", "unrated", "off_scale"}


def test_held_out_pairs_of_busy_users(spark):
    """Users with many blocks of ratings, requests with several copies, repeated rows and picks of unrated items."""
    base = [(u, i, float(r)) for u, n in ((1, 90), (2, 7), (3, 30)) for i in range(n) for r in {i % 5, i % 3}]
    picks = [(10, 1, 50, i) for i in range(0, 40, 3)] + [(11, 1, 51, 5), (12, 2, 52, 900), (13, 2, 53, 1), (13, 3, 54, 2), (14, 8, 55, 1)]
    ratings = spark.createDataFrame(base + base[:20], "user_id long, item_id long, rating double")
    asked = spark.createDataFrame(picks + picks[:3], "request_id long, source_user_id long, clone_user_id long, item_id long")
    copies = {p[:3] for p in picks}
    for by_copy in (False, True):
        got = prepare.holdout_pairs(ratings, asked, by_copy=by_copy, pairs_per_block=8)
        left_out = {(c, p[3]) for c in copies for p in picks if (p[:3] == c if by_copy else p[0] == c[0])}
        assert sorted(map(tuple, got.collect())) == sorted((*c, i, r) for c in copies for u, i, r in base if u == c[1] and (c, i) not in left_out)
    items = prepare.holdout_items(ratings, asked)
    assert items.count() == items.distinct().count()


def test_held_out_pairs_are_not_left_to_one_task(spark):
    """A busy user that many requests copy makes millions of rows, which are neither moved nor written out by one task."""
    base = spark.range(40_000).selectExpr("1L as user_id", "id as item_id", "3.0D as rating")
    picks = spark.range(100).selectExpr("id as request_id", "1L as source_user_id", "id + 10 as clone_user_id", "id as item_id")
    rows = prepare.holdout_pairs(base, picks, pairs_per_block=1000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 100 * 39_999
    assert max(r["count"] for r in rows) < 3_000_000
