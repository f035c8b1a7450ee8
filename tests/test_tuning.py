"""Trials, the search and model comparison."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ratelake.plans import evaluating, recommending
from ratelake.operators import recommend as R
from tests.helpers import assert_same, sql_frame


def _without_seconds(df):
    return df.drop("fit_seconds")


def test_evaluate_trial_matches_sql(spark, sf0001):
    got = evaluating.evaluate_trial(spark, sf0001, "als", 10.7, 0.005)
    row = got.first()
    assert row["n_epochs"] == 10 and row["fit_seconds"] > 0
    assert_same(_without_seconds(got), sql_frame(sf0001, evaluating.EVALUATE_TRIAL_SQL), tol=1e-9)


def test_best_trial_matches_sql(spark, sf0001):
    got = _without_seconds(evaluating.best_trial(spark, sf0001))
    assert_same(got, sql_frame(sf0001, evaluating.BEST_TRIAL_SQL), tol=1e-9)


def test_genre_pivot_sums_to_histogram(spark, sf001):
    pivot = recommending.genre_pivot(spark, sf001)
    hist = recommending.genre_histogram(spark, sf001)
    genres = [c for c in pivot.columns if c not in ("user_id", "bin_lo")]
    tokens = [r["genre"] for r in hist.select("genre").distinct().collect()]
    assert genres == list(R.column_names(tokens, ("user_id", "bin_lo")).values())
    pivot.write.parquet(f"{tempfile.mkdtemp()}/pivot")
    total_pivot = pivot.select(sum(F.col(f"`{g}`") for g in genres).alias("t")).agg(F.sum("t")).first()[0]
    assert total_pivot == hist.agg(F.sum("n")).first()[0]


def test_rank_top_breaks_ties_by_item(spark):
    scored = spark.createDataFrame([(1, 5, 3.0), (1, 2, 3.0), (1, 9, 4.0)], "user_id long, item_id long, prediction double")
    got = [(r["rank"], r["item_id"]) for r in R.rank_top(scored, 2).orderBy("rank").collect()]
    assert got == [(1, 9), (2, 2)]
