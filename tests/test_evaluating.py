"""Registered evaluation jobs: stored tables, copied users and catalog conflicts."""

from __future__ import annotations

import pytest

from ratelake.operators import prepare
from ratelake.operators import recommend as R
from ratelake.plans import evaluating, recommending
from ratelake.sources import uploads
from tests.helpers import assert_same, sql_frame


def test_trial_series_stores_the_trials_with_their_seconds(spark, sf0001, tmp_path):
    series = evaluating.trial_series(spark, sf0001, str(tmp_path))
    assert_same(series, sql_frame(sf0001, evaluating.TRIAL_SERIES_SQL))
    stored = spark.read.parquet(f"{tmp_path}/results/trials").orderBy("trial").collect()
    assert [r["n_epochs"] for r in stored] == evaluating.ALS_TRIAL_EPOCHS
    seconds = [r["fit_seconds"] for r in stored]
    assert seconds[0] > 0 and seconds == sorted(seconds)


def test_clone_evaluations_match_sql(spark, sf0001):
    assert_same(evaluating.clone_evaluations(spark, sf0001), sql_frame(sf0001, evaluating.CLONE_EVALUATIONS_SQL))


def test_recommend_by_genre_stores_scores_with_their_bins(spark, sf0001, tmp_path):
    top = recommending.recommend_by_genre(spark, sf0001, root=str(tmp_path))
    assert_same(top, sql_frame(sf0001, recommending.RECOMMEND_BY_GENRE_SQL))
    scored = spark.read.parquet(f"{tmp_path}/results/scored_candidates")
    counts = {(r["user_id"], r["bin_lo"]): r["count"] for r in scored.groupBy("user_id", "bin_lo").count().collect()}
    bins = spark.read.parquet(f"{tmp_path}/results/score_histogram").where("n > 0").collect()
    assert counts == {(r["user_id"], r["bin_lo"]): r["n"] for r in bins}


def test_bins_of_a_user(spark):
    scored = spark.createDataFrame([(1, 1, 3.2), (1, 2, 4.0), (1, 3, 3.5), (2, 1, 4.0)], "user_id bigint, item_id bigint, prediction double")
    got = {(r["user_id"], r["item_id"]): r["bin_lo"] for r in R.with_bins(scored).collect()}
    assert got == {(1, 1): 3.0, (1, 2): 3.5, (1, 3): 3.5, (2, 1): 4.0}


def test_conflicting_items_have_two_distinct_rows(spark):
    rows = [(1, "A", "x", 1990), (1, "A", "x", 1990), (2, "B", "x", 1990), (2, "B", None, 1990), (3, "C", "x", 1990)]
    meta = spark.createDataFrame(rows, "item_id bigint, title string, genres string, release_year int")
    assert [r["item_id"] for r in prepare.conflicting_item_ids(meta).collect()] == [2]


@pytest.mark.parametrize(("line", "value"), [('{"name": null}', None), ('{"name": "null"}', "null"), ('{"name": ""}', "")])
def test_json_null_is_a_missing_value(line, value):
    assert uploads.object_pairs(line) == [{"key": "name", "value": value}]
