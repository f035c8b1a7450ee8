"""The dense core against leaving out one user or item at a time."""

from __future__ import annotations

from collections import Counter
from random import Random

from ratelake.operators import core
from ratelake.operators.core import core_ratings

SCHEMA = "user_id long, item_id long, rating double"


def _core(rows, k):
    while True:
        for place in (0, 1):
            counts = Counter(r[place] for r in rows)
            few = next((key for key, n in counts.items() if n <= k), None)
            if few is not None:
                rows = [r for r in rows if r[place] != few]
                break
        else:
            return rows


def test_core_matches_single_removals(spark):
    random = Random(3)
    rows = [(int(random.paretovariate(0.7)) % 60, int(random.paretovariate(0.6)) % 50, random.randrange(1, 11) / 2) for _ in range(500)]
    rows += rows[:40]
    # A chain in which each loss brings the next user or item down.
    rows += [(1000 + i + d, 2000 + i, 3.0) for i in range(8) for d in (0, 1)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    for k in (1, 3, 5):
        got = core_ratings(ratings, k)
        want = sorted(_core(rows, k))
        assert sorted(map(tuple, got.collect())) == want
        assert 0 < len(want) < len(rows)
    assert sorted(map(tuple, core_ratings(got, 5).collect())) == want
    assert core_ratings(ratings, 1000).count() == 0
    assert core_ratings(ratings.limit(0)).count() == 0


def test_few_users_and_items_fall_out_without_moving_the_pairs(spark, monkeypatch):
    ratings = spark.createDataFrame([(u, i, 3.0) for u in range(9) for i in range(9)] + [(99, 1, 3.0), (99, 77, 3.0)], SCHEMA)
    plans = []
    keep = core.written
    monkeypatch.setattr(core, "written", lambda df, purpose: plans.append((purpose, df._jdf.queryExecution().executedPlan().toString())) or keep(df, purpose))
    for broadcast_rows in (1, 0):
        plans.clear()
        assert core_ratings(ratings, 5, broadcast_rows).count() == 81
        moved = [("SortMergeJoin" in plan) for purpose, plan in plans[1:] if purpose == "core-pairs"]
        assert moved and any(moved) == (broadcast_rows == 0)
