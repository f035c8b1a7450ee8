"""Bias ALS: the broadcast and the keyed-copy paths agree, and the copy is never reshuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratelake.models import als
from ratelake.models.als_blocks import fit_epochs
from ratelake.plans.common import load_base


def _biases(model):
    return ({r["user_id"]: r["bias"] for r in model.users.collect()},
            {r["item_id"]: r["bias"] for r in model.items.collect()})


def test_keyed_copy_path_matches_broadcast_path(spark, odd):
    base = load_base(spark, odd)
    u1, i1 = _biases(als.fit_als(base, 6))
    u2, i2 = _biases(als.fit_als(base, 6, broadcast_rows=0, rows_per_partition=3000))
    assert u1.keys() == u2.keys() and i1.keys() == i2.keys()
    assert max(abs(u1[k] - u2[k]) for k in u1) < 1e-12
    assert max(abs(i1[k] - i2[k]) for k in i1) < 1e-12


def test_hot_keys_are_salted_and_copy_is_not_reshuffled(spark, odd):
    base = load_base(spark, odd).persist()
    n = base.count()
    copy = als.KeyedCopy(base, "user_id", "item_id", n, 16)
    hot = {r["user_id"]: r["_n_salt"] for r in copy.salts.collect()}
    assert 0 in hot and hot[0] > 1
    largest = copy.rows.groupBy("user_id", "salt").count().agg(F.max("count")).first()[0]
    guest = base.where(F.col("user_id") == 0).count()
    assert largest < guest and largest <= 2 * (n // 16)
    users = base.select("user_id").distinct().withColumn("bias", F.lit(0.1))
    plan = als._item_step(base, 3.0, users, 10**9, 10.0, 0, copy)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "ShuffledHashJoin" in line)
    scan = next(i for i in range(join, len(lines)) if "InMemoryTableScan" in lines[i])
    assert not any("Exchange" in line for line in lines[join:scan])
    copy.release()
    base.unpersist()


def test_all_epochs_in_one_stage_match_joins(spark, odd):
    base = load_base(spark, odd)
    fitted = fit_epochs(base, [1, 6], n_blocks=4)
    for epochs, model in fitted.models.items():
        expected = als.fit_als(base, epochs, broadcast_rows=1000)
        for got, want in zip(_biases(model), _biases(expected)):
            assert got.keys() == want.keys() and max(abs(got[k] - want[k]) for k in want) < 1e-12
    assert 0 < fitted.seconds[1] < fitted.seconds[6]


def test_fit_has_as_many_jobs_for_many_epochs_as_for_one(spark, sf0001):
    base, jobs = load_base(spark, sf0001), []
    for epochs in (1, 40):
        spark.sparkContext.setJobGroup(f"als-{epochs}", "")
        als.fit_als(base, epochs)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"als-{epochs}")))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[0] == jobs[1]
