"""SGD and SVD trainers: exact replay of the sequential loop, users with very many ratings, several settings, learning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratelake.functions.expressions import portable_hash
from ratelake.models import sgd
from ratelake.models.model import predict, rmse


def _ratings(spark, n_users=30, n_items=20, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(n_users):
        for i in rng.choice(n_items, size=rng.integers(2, 12), replace=False):
            r = float(np.clip(round((3 + (u % 3 - 1) + (i % 5 - 2) * 0.5 + rng.normal(0, 0.5)) * 2) / 2, 0.5, 5))
            rows.append((u, int(i), r))
    rows.append((0, 1, 4.0))  # a repeated pair
    rows.append((0, 1, 4.0))
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def _replay(rows, blocks, epochs, lr, reg, n_factors, init_u, init_i, mu):
    """Plain sequential SGD over strata in order, rows by (ord, user, item, rating)."""
    bu = {u: 0.0 for u in init_u}
    bi = {i: 0.0 for i in init_i}
    pu = {u: np.array(v, dtype=float) for u, v in init_u.items()}
    qi = {i: np.array(v, dtype=float) for i, v in init_i.items()}
    for _ in range(epochs):
        for s in range(blocks):
            cell = sorted((r for r in rows if r["stratum"] == s),
                          key=lambda r: (r["ub"], r["ord"], r["user_id"], r["item_id"], r["rating"]))
            for r in cell:
                u, i = r["user_id"], r["item_id"]
                est = mu + bu[u] + bi[i] + (float(pu[u] @ qi[i]) if n_factors else 0.0)
                e = r["rating"] - est
                bu[u] += lr * (e - reg * bu[u])
                bi[i] += lr * (e - reg * bi[i])
                if n_factors:
                    p_old = pu[u].copy()
                    pu[u] = p_old + lr * (e * qi[i] - reg * p_old)
                    qi[i] = qi[i] + lr * (e * p_old - reg * qi[i])
    return bu, bi, pu, qi


def _assert_replays(df, blocks, n_factors, max_user_rows=1_000_000, settings=((3, 0.01),)):
    reg, seed = 0.02, 5
    models = sgd.fit_settings(df, list(settings), reg, n_factors=n_factors, n_blocks=blocks, seed=seed, init_std=0.1, max_user_rows=max_user_rows)
    mu = df.agg(F.avg("rating")).first()[0]
    hot = [r["user_id"] for r in df.groupBy("user_id").count().where(F.col("count") > max_user_rows).collect()]
    keyed = df.select(
        "user_id", "item_id", "rating", portable_hash(seed, "user_id", "item_id").alias("ord"), F.col("user_id").isin(hot).alias("hot"),
        F.pmod(F.xxhash64(F.lit("u"), "user_id", F.lit(0)), F.lit(blocks)).cast("int").alias("ub"),
        F.pmod(F.xxhash64(F.lit("i"), "item_id", F.lit(0).cast("int")), F.lit(blocks)).cast("int").alias("ib"),
    ).withColumn("stratum", F.when(F.col("hot"), blocks - 1 - F.col("ib")).otherwise(F.pmod(F.col("ib") - F.col("ub"), F.lit(blocks)))
                 ).withColumn("ub", F.pmod(F.col("ib") - F.col("stratum"), F.lit(blocks)))
    rows = [r.asDict() for r in keyed.collect()]
    init_u = {r["user_id"]: r["f"] for r in df.select("user_id").distinct().select(
        "user_id", sgd.initial_factors(seed, "u", F.col("user_id"), n_factors).alias("f")).collect()}
    init_i = {r["item_id"]: r["f"] for r in df.select("item_id").distinct().select(
        "item_id", sgd.initial_factors(seed, "i", F.col("item_id"), n_factors).alias("f")).collect()}
    for (epochs, lr), model in zip(settings, models):
        assert (model.n_epochs, model.lr) == (epochs, lr)
        bu, bi, pu, qi = _replay(rows, blocks, epochs, lr, reg, n_factors, init_u, init_i, mu)
        for table, key, biases, factors in ((model.users, "user_id", bu, pu), (model.items, "item_id", bi, qi)):
            found = table.collect()
            assert sorted(r[key] for r in found) == sorted(biases)
            for r in found:
                assert abs(r["bias"] - biases[r[key]]) < 1e-9
                assert np.allclose(r["factors"], factors[r[key]], atol=1e-9)


@pytest.mark.parametrize("blocks,n_factors", [(1, 0), (3, 0), (2, 4)])
def test_replays_sequential_loop(spark, blocks, n_factors):
    _assert_replays(_ratings(spark), blocks, n_factors)


@pytest.mark.parametrize("blocks,n_factors", [(1, 3), (2, 0), (3, 3), (4, 0)])
def test_users_with_very_many_ratings_replay_the_loop_too(spark, blocks, n_factors):
    hot = [(u, i, 4.5 if i % 2 else 3.5) for u in (98, 99) for i in range(40)] + [(u, 77, 1.0) for u in range(30)]
    data = _ratings(spark, n_items=40).unionByName(spark.createDataFrame(hot, "user_id long, item_id long, rating double"))
    _assert_replays(data, blocks, n_factors, max_user_rows=20)


@pytest.mark.parametrize("blocks,n_factors", [(1, 0), (3, 2)])
def test_settings_trained_together_equal_single_fits(spark, blocks, n_factors):
    _assert_replays(_ratings(spark), blocks, n_factors, settings=((2, 0.01), (5, 0.002), (1, 0.02), (5, 0.015)))


def test_initial_factors_are_standard_normalish(spark):
    ids = spark.range(2000).select(sgd.initial_factors(5, "u", F.col("id"), 10, std=0.1).alias("f"))
    vals = np.array([v for r in ids.collect() for v in r["f"]])
    assert abs(vals.mean()) < 0.01 and abs(vals.std() - 0.1) < 0.01


def test_models_beat_the_mean(spark):
    df = _ratings(spark, n_users=60, n_items=30)
    mu = df.agg(F.avg("rating")).first()[0]
    base = df.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2)))).first()[0]
    for n_factors in (0, 5):
        model = sgd.fit_sgd(df, 20, 0.02, n_factors=n_factors)
        scored = predict(model, df)
        assert scored.agg(rmse(scored)).first()[0] < base


def test_runs_of_one_user_or_item_equal_the_plain_loop():
    rng = np.random.default_rng(4)
    user, item = rng.integers(0, 150, 3000), rng.integers(0, 120, 3000)
    user[:900], item[900:1700] = 3, 7  # a user with repeated pairs, and an item, that have very many ratings
    item[:300] = 5
    mix = rng.permutation(3000)
    user, item, rating = user[mix], item[mix], rng.integers(1, 11, 3000) / 2
    cell = sgd.layout(user, item, rating, True)
    assert sorted(zip(cell.user, cell.item, cell.rating)) == sorted(zip(user, item, rating))
    assert len(cell.kinds) < 600 and set(cell.kinds) == {sgd.LEVEL, sgd.USER_RUN, sgd.ITEM_RUN, sgd.PAIR_RUN}
    rates, reg = np.array([0.02, 0.005]), 0.02
    p, q = rng.normal(0, 0.1, (150, 2, 7)), rng.normal(0, 0.1, (120, 2, 7))
    p[:, :, 1] = q[:, :, 0] = 1
    p1, q1 = p.copy(), q.copy()
    sgd.update_factors(cell, 3.5, rates, reg, p1, q1)
    for u, i, r in zip(cell.user, cell.item, cell.rating):
        for t, lr in enumerate(rates):
            x, y = p[u, t].copy(), q[i, t].copy()
            e = r - 3.5 - x @ y
            p[u, t], q[i, t] = x + lr * (e * y - reg * x), y + lr * (e * x - reg * y)
            p[u, t, 1] = q[i, t, 0] = 1
    assert np.allclose(p, p1, atol=1e-10) and np.allclose(q, q1, atol=1e-10)


def test_a_task_holds_the_ratings_of_one_step(tmp_path):
    start = sgd.Exchange(f"file://{tmp_path}")
    for block in (2, 3):
        start.save(f"start-{block}", ids=np.arange(50), parts=np.array(0))
    user = np.arange(400) % 20
    rows = pa.table({"step": np.repeat(np.array([0, 1], np.int32), 200), "hot": np.zeros(400, bool), "user_id": user, "item_id": np.arange(400) % 50, "rating": np.arange(400) / 2})
    sgd._save_cells(iter(rows.to_batches(max_chunksize=150)), start, start, 0, 2, np.arange(20), np.zeros(0, np.int64), False)
    for step in (0, 1):
        cell = sgd.Cell(**start.load(f"cell-0-{step}"))
        part = slice(200 * step, 200 * step + 200)
        assert cell.user.tolist() == user[part].tolist() and cell.rating.tolist() == (np.arange(400) / 2)[part].tolist()


def test_fitted_vectors_leave_a_task_in_parts():
    parts = list(sgd._rows("u", np.arange(12_000), np.ones((12_000, 2, 5)), 0))
    assert max(p.num_rows for p in parts) <= 5_000 and sum(p.num_rows for p in parts) == 24_000
