"""Candidate items of users, put together from blocks of items."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratelake.models.model import RatingModel, maybe_broadcast
from ratelake.operators import recommend as R
from ratelake.operators.recommend import cap_candidates, score_candidates, score_unrated, unrated_items


@pytest.mark.parametrize("items_per_block,broadcast_rows", [(1, 0), (7, 0), (7, 1000), (10_000, 1000)])
def test_every_unrated_item_once(spark, items_per_block, broadcast_rows):
    random = Random(1)
    rated = {(u, i) for u in range(12) for i in range(40) if u == 3 or random.random() < u / 12} | {(90, i) for i in range(40)}
    working = spark.createDataFrame([(u, i, 3.0) for u, i in [*rated, *list(rated)[:30]]], "user_id long, item_id long, rating double")
    targets = spark.createDataFrame([(u,) for u in [*range(12), 5, 77]], "user_id long")
    got = unrated_items(working, targets, broadcast_rows, items_per_block)
    assert sorted(map(tuple, got.collect())) == sorted({(u, i) for u in [*range(12), 77] for i in range(40)} - rated)
    assert unrated_items(working.limit(0), targets, broadcast_rows, items_per_block).count() == 0


def test_pairs_are_not_moved(spark):
    """The pairs are written out after the last exchange, with no anti-join behind it."""
    working = spark.range(5000).selectExpr("id % 50 as user_id", "id as item_id", "3.0D as rating")
    plan = unrated_items(working, working, 0)._jdf.queryExecution().executedPlan().toString()
    assert "Anti" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "Exchange" not in plan[:plan.index("Generate")]


@pytest.mark.parametrize("items_per_block,n", [(1, 5), (7, 1), (7, 13), (7, 14), (10_000, 3), (7, 100)])
def test_first_candidates_by_id(spark, items_per_block, n):
    random = Random(2)
    rated = {(u, i) for u in range(9) for i in range(0, 80, 2) if random.random() < u / 9} | {(90, i) for i in range(0, 80, 2)}
    working = spark.createDataFrame([(u, i, 3.0) for u, i in rated], "user_id long, item_id long, rating double")
    got = cap_candidates(working, working, n, items_per_block=items_per_block)
    users = {u for u, _ in rated}
    assert sorted(map(tuple, got.collect())) == sorted((u, i) for u in users for i in [i for i in range(0, 80, 2) if (u, i) not in rated][:n])


def test_pairs_are_listed_by_many_tasks(spark):
    """Few users meet few blocks, yet the millions of pairs they stand for are not left to one task."""
    working = spark.range(40_000).selectExpr("id % 100 as user_id", "id as item_id", "3.0D as rating")
    pairs = unrated_items(working, working).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in pairs) == 100 * 40_000 - 40_000
    assert max(r["count"] for r in pairs) < 3_000_000


def test_scores_with_the_candidates(spark):
    working = spark.range(300).selectExpr("id % 7 as user_id", "id % 60 as item_id", "3.0D as rating")
    users = spark.range(6).selectExpr("id as user_id", "id / 3 - 1 as bias")
    items = spark.range(55).selectExpr("id as item_id", "id / 20 - 1 as bias")
    model = RatingModel("als", 3.2, 1.0, 5.0, users, items, 1)
    got = score_unrated(model, working, working, items_per_block=9)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, score_candidates(model, unrated_items(working, working)).collect()))


def test_blocks_are_ranked_a_few_users_at_a_time():
    draw = np.random.default_rng(2)
    n_users, n_items = 3000, 5000
    users = pd.DataFrame({"kind": 0, "user_id": np.arange(n_users), "item_id": 0, "u_bias": draw.normal(0, 1, n_users), "u_factors": list(draw.normal(0, 0.5, (n_users, 3)))})
    rated = pd.DataFrame({"kind": 1, "user_id": np.repeat(np.arange(n_users), 4), "item_id": draw.integers(0, n_items, 4 * n_users), "u_bias": 0.0, "u_factors": None})
    items = pd.DataFrame({"i_item": draw.permutation(n_items), "i_bias": draw.normal(0, 1, n_items), "i_factors": list(draw.normal(0, 0.5, (n_items, 3)))})
    tracemalloc.start()
    found = R._block_ranker(3.5, 0.5, 5.0, 10)(pd.concat([users, rated]), items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * n_users * n_items  # less than one table of all scores
    items = items.sort_values("i_item")
    for user in range(0, n_users, 300):
        raw = 3.5 + users["u_bias"][user] + items["i_bias"].to_numpy() + np.stack(items["i_factors"]) @ users["u_factors"][user]
        score = np.round(np.clip(raw, 0.5, 5.0), 6)
        score[rated["item_id"][rated["user_id"] == user]] = -np.inf
        best = np.lexsort((np.arange(n_items), -score))[:10]
        mine = found[found["user_id"] == user]
        assert mine["item_id"].tolist() == best.tolist() and np.allclose(mine["prediction"], score[best])


def test_only_the_first_items_are_broadcast(spark):
    random = Random(5)
    items = spark.createDataFrame([(i, random.randrange(-8, 8) / 4) for i in range(60)], "item_id long, bias double")
    users = spark.createDataFrame([(u, random.randrange(-16, 16) / 4) for u in range(9)], "user_id long, bias double")
    working = spark.createDataFrame([(u, i, 3.0) for u in range(9) for i in range(60) if random.random() < u / 9], "user_id long, item_id long, rating double")
    model = RatingModel("als", 2.75, 0.5, 5.0, users, items, 1)
    every = R.rank_top(score_candidates(model, users.select("user_id").crossJoin(items.select("item_id")).join(working, ["user_id", "item_id"], "left_anti")), 4)
    want = sorted(map(tuple, every.select("user_id", "rank", "item_id", "prediction").collect()))
    for broadcast_rows in (0, 5, 59, 60):
        assert sorted(map(tuple, R.top_n_bias(model, users, working, 4, broadcast_rows).collect())) == want


def test_a_large_table_is_not_broadcast_for_its_small_files(spark):
    """Spark by itself broadcasts what takes up little room on disk."""
    small = spark.range(100).withColumnRenamed("id", "item_id")
    for n_rows, joined in ((1000, "BroadcastHashJoin"), (1001, "SortMergeJoin")):
        plan = small.join(maybe_broadcast(small, n_rows, 1000), "item_id")._jdf.queryExecution().executedPlan().toString()
        assert joined in plan
