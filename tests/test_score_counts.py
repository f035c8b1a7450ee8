"""Score counts by binary search against scoring every candidate."""

from __future__ import annotations

import random

import pytest

from ratelake.models.model import RatingModel
from ratelake.operators import recommend as R
from ratelake.operators.score_counts import half_point_counts


@pytest.mark.parametrize("n_items", [1, 2, 37])
def test_histograms_equal_scoring_every_pair(spark, n_items):
    draw = random.Random(n_items)
    # Biases on quarter points give many scores on the edges of the bins, and some beyond the scale.
    users = spark.createDataFrame([(u, draw.randrange(-16, 16) / 4) for u in range(12)], "user_id long, bias double")
    items = spark.createDataFrame([(i, draw.randrange(-8, 8) / 4 + draw.choice([0, 0.1, 4e-7])) for i in range(n_items)], "item_id long, bias double")
    model = RatingModel("als", 2.75, 0.5, 5.0, users, items, 1)
    pairs = [(u, i) for u in range(12) for i in range(n_items) if draw.random() < 0.4 or u == 3] + [(50, i) for i in range(n_items)]
    working = spark.createDataFrame([(u, i, 3.0) for u, i in pairs + pairs[:5]], "user_id long, item_id long, rating double")
    genres = spark.createDataFrame([(i, draw.choice([["a", "b"], ["b", "b"], [""], None])) for i in range(0, n_items, 2)], "item_id long, genres array<string>")
    scored = R.score_candidates(model, R.unrated_items(working, users)).checkpoint()

    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(R.histogram_of(half_point_counts(model, working, users))) == rows(R.prediction_histogram(scored))
    counts = half_point_counts(model, working, users, genres)
    assert rows(R.genre_histogram_of(counts)) == rows(R.genre_histogram(scored, genres))
    for per_block in (1, 4):  # searches end in many blocks, on their edges and behind the last one
        assert rows(half_point_counts(model, working, users, genres, per_block)) == rows(counts)
        assert rows(half_point_counts(model, working, users, None, per_block)) == rows(half_point_counts(model, working, users))
