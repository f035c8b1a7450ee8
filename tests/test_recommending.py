"""Bias-model jobs against their SQL definitions (ALS unrolled in SQL)."""

from __future__ import annotations

import pytest

from ratelake.plans import recommending as J
from tests.helpers import assert_same, sql_frame

CASES = [
    (J.fit_baseline_als, J.FIT_BASELINE_ALS_SQL),
    (J.predict_pairs, J.PREDICT_SQL),
    (J.recommend, J.RECOMMEND_SQL),
    (J.recommend_all_users, J.RECOMMEND_ALL_USERS_SQL),
    (J.top_n, J.TOP_N_SQL),
    (J.new_user_recommendations, J.NEW_USER_RECOMMENDATIONS_SQL),
    (J.unrated_items, J.UNRATED_ITEMS_SQL),
    (J.cap_candidates, J.CAP_CANDIDATES_SQL),
    (J.prediction_histogram, J.PREDICTION_HISTOGRAM_SQL),
    (J.genre_histogram, J.GENRE_HISTOGRAM_SQL),
    (J.genre_shares, J.GENRE_SHARES_SQL),
    (J.recommend_by_genre, J.RECOMMEND_BY_GENRE_SQL),
    (J.training_set, J.TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql_frame(odd, sql), tol=2e-6)
