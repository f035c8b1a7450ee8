"""Profiling jobs against their SQL definitions, plus the approximate ones' bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratelake.plans import profiling as P
from tests.helpers import assert_same, sql_frame

CASES = [
    (P.canonical_ratings, P.CANONICAL_RATINGS_SQL),
    (P.rejected_ratings, P.REJECTED_RATINGS_SQL),
    (P.rating_scale, P.RATING_SCALE_SQL),
    (P.density, P.DENSITY_SQL),
    (P.rating_counts, P.RATING_COUNTS_SQL),
    (P.user_degrees, P.USER_DEGREES_SQL),
    (P.item_degrees, P.ITEM_DEGREES_SQL),
    (P.user_degree_distribution, P.USER_DEGREE_DISTRIBUTION_SQL),
    (P.item_degree_distribution, P.ITEM_DEGREE_DISTRIBUTION_SQL),
    (P.user_degree_buckets, P.USER_DEGREE_BUCKETS_SQL),
    (P.item_degree_buckets, P.ITEM_DEGREE_BUCKETS_SQL),
    (P.degree_bucket_shares, P.DEGREE_BUCKET_SHARES_SQL),
    (P.representative_users, P.REPRESENTATIVE_USERS_SQL),
    (P.next_user_id, P.NEXT_USER_ID_SQL),
    (P.repeated_pairs, P.REPEATED_PAIRS_SQL),
    (P.catalog_coverage, P.CATALOG_COVERAGE_SQL),
    (P.dedupe_catalog, P.DEDUPE_CATALOG_SQL),
    (P.genre_tokens, P.GENRE_TOKENS_SQL),
    (P.popular_items, P.POPULAR_ITEMS_SQL),
    (P.sample_items, P.SAMPLE_ITEMS_SQL),
    (P.interaction_matrix, P.INTERACTION_MATRIX_SQL),
    (P.occupancy_grid, P.OCCUPANCY_GRID_SQL),
    (P.profile_dataset, P.PROFILE_DATASET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql_frame(odd, sql))


def test_approx_density_within_bounds(spark, sf001):
    est = P.approx_density(spark, sf001).first()
    exact = P.density(spark, sf001).first()
    assert est["n_ratings"] == exact["n_ratings"]
    assert abs(est["n_users_est"] - exact["n_users"]) <= 0.02 * exact["n_users"]
    assert abs(est["n_items_est"] - exact["n_items"]) <= 0.02 * exact["n_items"]


def test_approx_quantiles_exact_ends(spark, sf001):
    got = {r["side"]: r for r in P.approx_degree_quantiles(spark, sf001).collect()}
    for side, key in (("user", "user_id"), ("item", "item_id")):
        degs = sorted(r["degree"] for r in P.canonical_ratings(spark, sf001).groupBy(key).count()
                      .withColumnRenamed("count", "degree").collect())
        assert got[side]["min_degree"] == degs[0]
        assert got[side]["max_degree"] == degs[-1]
        med = got[side]["median_degree"]
        ranks = [i for i, d in enumerate(degs) if d == med]
        mid = (len(degs) - 1) / 2
        assert min(abs(r - mid) for r in ranks) <= 0.01 * len(degs) + 1


def test_top_items_are_heaviest(spark, sf001):
    top = P.approx_top_items(spark, sf001, k=20).collect()
    exact = {r["item_id"]: r["degree"] for r in P.item_degrees(spark, sf001).collect()}
    total = sum(exact.values())
    assert len(top) == 20
    for r in top:
        assert r["n_est"] <= exact[r["item_id"]]
        assert exact[r["item_id"]] - r["n_est"] <= 0.001 * total
    heavy = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert {k for k, _ in heavy} == {r["item_id"] for r in top}


def test_occupancy_counts_add_up(spark, sf0001):
    grid = P.occupancy_grid(spark, sf0001, grid=7)
    assert grid.count() == 49
    assert grid.agg(F.sum("n")).first()[0] == P.canonical_ratings(spark, sf0001).count()
