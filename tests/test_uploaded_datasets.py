"""Recommendations for uploaded datasets against plain loops.  All uploads are made up for the test."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

from ratelake.models.als import fit_als
from ratelake.operators import profile
from ratelake.operators.recommend import top_n_bias
from ratelake.plans import ingesting

FILES = ("file_id long, dataset string, kind string, file_format string, field_sep string, user_col string, item_col string,"
         " rating_col string, item_id_col string, name_col string, genre_col string, genre_sep string")


def _plain_top(rows, n=10, epochs=10):
    """Sequential fit and full ranking of one dataset's (user, item, rating) rows."""
    mu = sum(r for *_, r in rows) / len(rows)
    lo, hi = min(r for *_, r in rows), max(r for *_, r in rows)
    users, items = defaultdict(float), defaultdict(float)
    for _ in range(epochs):
        for own, other, side, reg in ((items, users, 1, 10), (users, items, 0, 15)):
            total, count = defaultdict(float), defaultdict(int)
            for row in rows:
                total[row[side]] += row[2] - mu - other[row[1 - side]]
                count[row[side]] += 1
            own.update({k: total[k] / (reg + count[k]) for k in total})
    rated, result = {(u, i) for u, i, _ in rows}, {}
    for u in users:
        scored = [(-round(min(max(mu + users[u] + items[i], lo), hi), 6), i) for i in items if (u, i) not in rated]
        result |= {(u, k + 1): (i, -s) for k, (s, i) in enumerate(sorted(scored)[:n])}
    return result


def _ratings(seed, users, items, values):
    rng = random.Random(seed)
    return [(rng.choice(users), rng.choice(items), rng.choice(values)) for _ in range(120)]


def test_each_dataset_equals_a_fit_of_its_own(spark):
    people, films = ["ann", "Ann", "7", "07", "é"], [f"film {i}" for i in range(25)]
    named = {"named": _ratings(1, people, films, [1.0, 2.5, 5.0]), "bare": _ratings(2, people + ["zed"], films[:12], [10.0, 40.0])}
    files = [(1, "named", "ratings", "csv", ";", "u", "i", "r", None, None, None, None), (2, "bare", "ratings", "csv", ",", "u", "i", "r", None, None, None, None),
             (3, "named", "catalog", "csv", ",", None, None, None, "id", "title", None, None), (4, "bare", "catalog", "xml", ",", None, None, None, "id", "title", None, None)]
    lines = [(1, 1, "u;i;r"), (2, 1, "u,i,r"), (3, 1, "id,title"), (3, 2, "film 1,B"), (3, 3, " film 1,A"), (1, 500, ";film 1;3"), (1, 501, "ann;film 1;good")]
    lines += [(f, k + 2, sep.join((f" {u} ", i, str(r)))) for f, sep, d in ((1, ";", "named"), (2, ",", "bare")) for k, (u, i, r) in enumerate(named[d])]
    root = tempfile.mkdtemp() + "/uploads"
    upload = spark.createDataFrame(files, FILES), spark.createDataFrame(lines, "file_id long, line_no long, line string")
    got = ingesting.recommend_datasets(*upload, root).collect()
    for dataset, rows in named.items():
        mine = {(r["user_id"], r["rank"]): r for r in got if r["dataset"] == dataset}
        want = _plain_top(rows)
        assert mine.keys() == want.keys()
        for key, (item, score) in want.items():
            assert mine[key]["item_id"] == item and abs(mine[key]["prediction"] - score) < 2e-6
            assert mine[key]["name"] == (item if dataset == "bare" else "A" if item == "film 1" else None)
    assert {(r["line_no"], r["reason"]) for r in spark.read.parquet(f"{root}/quarantine/ratings").collect()} == {(500, "user"), (501, "rating")}
    assert [r["file_id"] for r in spark.read.parquet(f"{root}/rejected_files").collect()] == [4]
    assert {r["dataset"] for r in spark.read.parquet(f"{root}/models/users").select("dataset").distinct().collect()} == set(named)
    assert ingesting.recommend_datasets(upload[0].limit(0), upload[1], root + "-none").count() == 0


def test_text_ids_work_in_a_single_dataset(spark):
    rows = _ratings(3, ["ann", "bob", "07"], [f"film {i}" for i in range(20)], [1.0, 3.0, 4.5])
    ratings = spark.createDataFrame(rows, "user_id string, item_id string, rating double")
    model = fit_als(ratings)
    got = {(r["user_id"], r["rank"]): r["item_id"] for r in top_n_bias(model, model.users, ratings).collect()}
    assert got == {k: item for k, (item, _) in _plain_top(rows).items()}
    assert profile.density(ratings).count() == 1
