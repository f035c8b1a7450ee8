"""A tiny hand-checked rating set: profiles, bias ALS, ranking, bins and genre summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratelake.models.als import fit_als
from ratelake.models.model import predict
from ratelake.operators import prepare, profile
from ratelake.operators import recommend as R

RATINGS = [
    (1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 5.0),
    (3, 30, 3.5), (3, 40, 1.0), (4, 20, 2.5), (4, 20, 3.0), (4, 50, 4.5),
]
ITEMS = [(10, "Alpha", "Action|Comedy", None), (20, "Beta", "Comedy", None), (30, "Gamma", "Drama|Action", None),
         (40, "Delta", None, None), (60, "Zeta", "Drama", None)]


@pytest.fixture(scope="module")
def tables(spark):
    base = spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating double")
    items = spark.createDataFrame(ITEMS, "item_id bigint, title string, genres string, release_year int")
    return base, items


def test_profiles(spark, tables):
    base, _ = tables
    d = profile.density(base).first()
    assert (d["n_ratings"], d["n_users"], d["n_items"], d["density_pct"]) == (11, 4, 5, 55.0)
    assert prepare.next_user_id(base).first()[0] == 5
    assert {r["user_id"]: r["degree"] for r in profile.degrees(base, "user_id").collect()} == {1: 3, 2: 2, 3: 3, 4: 3}
    shares = {(r["side"], r["bucket"]): (r["n"], r["share_pct"]) for r in profile.degree_bucket_shares(spark, base).collect()}
    assert shares[("user", 0)] == (1, 25.0) and shares[("user", 1)] == (3, 75.0)
    assert shares[("item", 0)] == (3, 60.0) and shares[("item", 1)] == (1, 20.0) and shares[("item", 2)] == (1, 20.0)
    assert len(shares) == 24
    reps = profile.representative_users(base).collect()
    assert {(r["threshold"], r["user_id"], r["degree"]) for r in reps} == {(t, 1, 3) for t in range(10, 100, 10)}


@pytest.fixture(scope="module")
def fitted(spark, tables):
    base, _ = tables
    added = spark.createDataFrame([(5, 10, 5.0), (5, 20, 2.0)], "user_id bigint, item_id bigint, rating double")
    working = prepare.add_ratings(base, added)
    return working, fit_als(working, 10, min_rating=1.0, max_rating=5.0)


def test_als_biases(fitted):
    _, model = fitted
    assert abs(model.mu - 3.423077) < 1e-6
    users = {r["user_id"]: r["bias"] for r in model.users.collect()}
    items = {r["item_id"]: r["bias"] for r in model.items.collect()}
    expect_u = {1: 0.089522, 2: -0.053761, 3: -0.054758, 4: 0.014380, 5: 0.005062}
    expect_i = {10: 0.380116, 20: -0.312331, 30: 0.051590, 40: -0.215302, 50: 0.096595}
    for k, v in expect_u.items():
        assert abs(users[k] - v) < 1e-6
    for k, v in expect_i.items():
        assert abs(items[k] - v) < 1e-6


def test_ranking_bins_and_genres(spark, tables, fitted):
    _, items = tables
    working, model = fitted
    target = spark.createDataFrame([(5,)], "user_id bigint")
    top = R.top_n_bias(model, target, working, 10).orderBy("rank").collect()
    assert [(r["item_id"], r["prediction"]) for r in top] == [(50, 3.524734), (30, 3.479729), (40, 3.212838)]
    cands = R.unrated_items(working, target)
    assert sorted(r["item_id"] for r in cands.collect()) == [30, 40, 50]
    scored = R.score_candidates(model, cands)
    hist = {r["bin_lo"]: r["n"] for r in R.prediction_histogram(scored).collect()}
    assert hist == {3.0: 2, 3.5: 1}
    gh = {(r["bin_lo"], r["genre"]): r["n"] for r in R.genre_histogram(scored, prepare.item_genres(items)).collect()}
    assert gh == {(3.0, "Action"): 1, (3.0, "Drama"): 1, (3.0, "No genre"): 1,
                  (3.5, "Action"): 0, (3.5, "Drama"): 0, (3.5, "No genre"): 1}
    shares = {(r["genre"], r["bin_lo"]): r["share_pct"] for r in
              R.genre_shares(R.genre_histogram(scored, prepare.item_genres(items))).collect()}
    assert shares[("Action", 3.0)] == 100.0 and shares[("No genre", 3.0)] == 50.0 and shares[("No genre", 3.5)] == 50.0


def test_clone_evaluation_rmse(spark, tables):
    base, items = tables
    picks = spark.createDataFrame([(1, 3, 6, 10)], "request_id bigint, source_user_id bigint, clone_user_id bigint, item_id bigint")
    added = spark.createDataFrame([(5, 10, 5.0), (5, 20, 2.0)], "user_id bigint, item_id bigint, rating double")
    working = prepare.add_ratings(base, added)
    copies = prepare.clone_user(working, picks)
    model = fit_als(prepare.add_ratings(working, copies.select("user_id", "item_id", "rating")), 10,
                    min_rating=1.0, max_rating=5.0)
    hold = prepare.holdout_items(working, picks)
    pairs = hold.join(picks.select("request_id", "clone_user_id").distinct(), "request_id").select(
        F.col("clone_user_id").alias("user_id"), "item_id", "rating")
    scored = predict(model, pairs)
    assert sorted(r["item_id"] for r in scored.collect()) == [30, 40]
    err = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    rows = RATINGS + [(5, 10, 5.0), (5, 20, 2.0), (6, 10, 5.0)]
    mu, bu, bi = _plain_als(rows)
    preds = [min(5.0, max(1.0, mu + bu[6] + bi[i])) for i in (30, 40)]
    expected = ((3.5 - preds[0]) ** 2 / 2 + (1.0 - preds[1]) ** 2 / 2) ** 0.5
    assert abs(err - expected) < 1e-6


def _plain_als(rows, epochs=10, reg_i=10.0, reg_u=15.0):
    """The bias ALS loop written out sequentially, to check the distributed fit against."""
    mu = sum(r for _, _, r in rows) / len(rows)
    bu: dict = {}
    bi: dict = {}
    for _ in range(epochs):
        s: dict = {}
        n: dict = {}
        for u, i, r in rows:
            s[i] = s.get(i, 0.0) + r - mu - bu.get(u, 0.0)
            n[i] = n.get(i, 0) + 1
        bi = {i: s[i] / (reg_i + n[i]) for i in s}
        s, n = {}, {}
        for u, i, r in rows:
            s[u] = s.get(u, 0.0) + r - mu - bi[i]
            n[u] = n.get(u, 0) + 1
        bu = {u: s[u] / (reg_u + n[u]) for u in s}
    return mu, bu, bi


def test_top_n_with_clipping_ties_equals_brute_force(spark):
    # Made-up ratings for the test: user 1 rates everything at the top, so most
    # of its scores clip to the maximum and tie; ranks then follow item ids.
    rows = [(1, i, 5.0) for i in range(1, 8)] + [(2, i, 1.0 + (i % 4)) for i in range(1, 40)] + \
        [(3, i, 0.5 + (i % 9) * 0.5) for i in range(5, 40, 3)]
    working = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    model = fit_als(working, 10, min_rating=0.5, max_rating=5.0)
    users = working.select("user_id").distinct()
    fast = {(r["user_id"], r["rank"]): (r["item_id"], r["prediction"]) for r in
            R.top_n_bias(model, users, working, 10).collect()}
    brute = {(r["user_id"], r["rank"]): (r["item_id"], r["prediction"]) for r in
             R.rank_top(R.score_candidates(model, R.unrated_items(working, users)), 10).collect()}
    assert fast == brute
    assert len([k for k in fast if k[0] == 1]) == 10


def test_prefix_ranking_for_sgd_model_equals_brute_force(spark, odd):
    from ratelake.models.sgd import fit_sgd
    from ratelake.plans.common import load_base

    base = load_base(spark, odd)
    model = fit_sgd(base, 3, 0.01)
    users = base.select("user_id").distinct().orderBy("user_id").limit(40)
    fast = {(r["user_id"], r["rank"]): r["item_id"] for r in R.top_n_bias(model, users, base, 10).collect()}
    brute = {(r["user_id"], r["rank"]): r["item_id"] for r in
             R.rank_top(R.score_candidates(model, R.unrated_items(base, users)), 10).collect()}
    assert fast == brute


def test_bucket_edges(spark):
    edges = [1, 2, 3, 4, 6, 7, 10, 11, 15, 16, 30, 31, 50, 51, 60, 61, 100, 101, 200, 201, 500, 501, 1000, 1001]
    # Made-up ratings for the test: user d has exactly d ratings.
    rows = [(d, i, 3.0) for d in edges for i in range(d)]
    base = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    got = {r["bucket"]: r["n_users"] for r in profile.degree_buckets(spark, base, "user_id", "n_users").collect()}
    assert got == {0: 2, 1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 2, 9: 2, 10: 2, 11: 3}


def test_blocked_ranking_for_factor_model_equals_brute_force(spark, odd):
    from ratelake.models.sgd import fit_sgd
    from ratelake.plans.common import load_base

    base = load_base(spark, odd)
    model = fit_sgd(base, 2, 0.01, n_factors=8)
    users = base.select("user_id").distinct().orderBy("user_id").limit(60)
    blocked = {(r["user_id"], r["rank"]): (r["item_id"], r["prediction"]) for r in
               R.top_n_blocked(model, users, base, 10, users_per_batch=17, items_per_block=300).collect()}
    brute = {(r["user_id"], r["rank"]): (r["item_id"], r["prediction"]) for r in
             R.rank_top(R.score_candidates(model, R.unrated_items(base, users)), 10).collect()}
    assert blocked.keys() == brute.keys()
    for k in brute:
        assert blocked[k][0] == brute[k][0], k
        assert abs(blocked[k][1] - brute[k][1]) <= 1e-6
