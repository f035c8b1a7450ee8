"""Alternating least squares over ratings that are laid out once.

A bias needs the ratings of its user or item only as a sum and a count, which are
grouped once.  What an epoch adds are sums of the other side's biases:

    b_i = (sum(r - mu) - sum of b_u over the item's ratings) / (reg_i + n_i)
    b_u = (sum(r - mu) - sum of b_i over the user's ratings) / (reg_u + n_u)

Users and items are hashed into ``B`` blocks each.  Task ``t`` keeps the ratings of
user block ``t`` as places in the blocks, and the biases of both blocks ``t``.  The tasks
run as one barrier stage through all epochs.  In each they hand each other one
sum per item and one bias per item through the shared checkpoint folder, so ratings
never move again and nothing is broadcast.  The ratings of a user with too many for
one task are spread over all tasks, which then add up their sums.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.models.model import RatingModel
from ratelake.models.sgd import Exchange
from ratelake.session import checkpoint_root, written


@dataclass(frozen=True)
class FittedEpochs:
    """The models after some epochs of one fit, and the seconds until each was reached."""

    models: dict[int, RatingModel]
    seconds: dict[int, float]
    #: ``user_id`` or ``item_id`` with one column of biases per epoch, named ``e<epoch>``.
    users: DataFrame
    items: DataFrame


def _save_sums(folder: str):
    """Write the ids of each block, in order, with their sums and counts of ratings."""

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [[b.column(c).to_numpy() for c in ("id", "total", "n")] for b in batches if b.num_rows]
        ids, total, n = map(np.concatenate, zip(*table)) if table else (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        order = np.argsort(ids)
        Exchange(folder).save(f"start-{TaskContext.get().partitionId()}", ids=ids[order], total=total[order], n=n[order])
        yield pa.RecordBatch.from_arrays([pa.array([len(ids)])], ["n"])

    return save


def _places(batches: Iterator[pa.RecordBatch], start: Exchange, blocks: int, own: np.ndarray, spread: np.ndarray):
    """Per item block, the ratings as places of users and items.  The rows come in order of their item block."""
    found: list[tuple[list, list]] = [([], []) for _ in range(blocks)]
    ids, held = np.zeros(0, np.int64), -1
    for batch in batches:
        block_of, user_id, item_id = (batch.column(c).to_numpy() for c in ("ib", "user_id", "item_id"))
        for block in np.unique(block_of).tolist():
            here = slice(*np.searchsorted(block_of, [block, block + 1]))
            if block != held:
                ids, held = start.load(f"start-{blocks + block}", "ids")["ids"], block
            user = np.searchsorted(own, user_id[here])
            if len(spread):
                place = np.minimum(np.searchsorted(spread, user_id[here]), len(spread) - 1)
                user = np.where(spread[place] == user_id[here], len(own) + place, user)
            found[block][0].append(user.astype(np.int32))
            found[block][1].append(np.searchsorted(ids, item_id[here]).astype(np.int32))
    return [tuple(np.concatenate(side) if side else np.zeros(0, np.int32) for side in cell) for cell in found]


def _sweeper(folder: str, blocks: int, mu: float, wanted: list[int], reg_i: float, reg_u: float):
    """The work of one task: its users' ratings through all epochs."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        me, start = TaskContext.get().partitionId(), Exchange(folder)
        own, spread = start.load(f"start-{me}"), start.load(f"start-{2 * blocks}")
        items, n_own = start.load(f"start-{blocks + me}"), len(own["ids"])
        sizes = [len(start.load(f"start-{blocks + b}", "ids")["ids"]) for b in range(blocks)]
        cells = _places(batches, start, blocks, own["ids"], spread["ids"])
        # A restarted stage must not meet the files of its first attempt.
        run = BarrierTaskContext.get().allGather(uuid.uuid4().hex)[0] if blocks > 1 else uuid.uuid4().hex
        shared = Exchange(f"{folder}/{run}")
        user_n = np.concatenate([own["n"], spread["n"]])
        user_sum = np.concatenate([own["total"], spread["total"]]) - mu * user_n
        item_sum = items["total"] - mu * items["n"]
        b_u, kept, reached = np.zeros(len(user_n)), [], []
        turns = [(me + turn) % blocks for turn in range(blocks)]
        for epoch in range(1, wanted[-1] + 1):
            for block in turns:
                user, item = cells[block]
                shared.save(f"sums-{block}-{me}-{epoch}", sums=np.bincount(item, b_u[user], sizes[block]))
            sums = sum(shared.take(f"sums-{me}-{t}-{epoch}")["sums"] for t in range(blocks))
            b_i = (item_sum - sums) / (reg_i + items["n"])
            if epoch > 1:  # all tasks have sent their sums, so they are through with the last epoch
                shared.remove(f"items-{me}-{epoch - 1}")
                shared.remove(f"spread-{me}-{epoch - 1}")
            shared.save(f"items-{me}-{epoch}", bias=b_i)
            sums = np.zeros(len(user_n))
            for block in turns:
                user, item = cells[block]
                sums += np.bincount(user, shared.wait(f"items-{block}-{epoch}")["bias"][item], len(user_n))
            shared.save(f"spread-{me}-{epoch}", sums=sums[n_own:])
            if len(spread["ids"]):
                sums[n_own:] = sum(shared.wait(f"spread-{t}-{epoch}")["sums"] for t in range(blocks))
            b_u = (user_sum - sums) / (reg_u + user_n)
            if epoch in wanted:
                kept.append((b_u, b_i))
                reached.append(time.perf_counter())
        n_users = len(user_n) if me == 0 else n_own
        sides = [("u", np.concatenate([own["ids"], spread["ids"]])[:n_users], [u[:n_users] for u, _ in kept]), ("i", items["ids"], [i for _, i in kept])]
        if me == 0:
            sides.append(("left", np.zeros(1, np.int64), [np.array([reached[-1] - at]) for at in reached]))
        for side, ids, biases in sides:
            for at in range(0, len(ids), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array([side] * len(ids[part])), pa.array(ids[part]), *(pa.array(b[part]) for b in biases)],
                                                 ["side", "id", *(f"e{e}" for e in wanted)])

    return sweep


def fit_epochs(train: DataFrame, epochs: list[int], reg_i: float = 10.0, reg_u: float = 15.0, min_rating: float | None = None,
               max_rating: float | None = None, lr: float | None = None, n_blocks: int | None = None, block_rows: int = 250_000) -> FittedEpochs:
    """Fit (user_id, item_id, rating) rows with whole-number ids once, and keep the model after each of ``epochs``.

    Without ``n_blocks`` there is a block for every ``block_rows`` ratings, up to
    the tasks that can run at once.  More than one block needs a fixed number
    of executors, as barrier stages do.
    """
    began = time.perf_counter()
    spark, wanted = train.sparkSession, sorted({int(e) for e in epochs})
    folder = f"{checkpoint_root(spark).rstrip('/')}/als-{uuid.uuid4().hex[:12]}"
    ratings = train.select(F.col("user_id").cast("long"), F.col("item_id").cast("long"), F.col("rating").cast("double"))
    by_user = written(ratings.groupBy("user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.min("rating").alias("lo"), F.max("rating").alias("hi")), "by-user")
    stats = by_user.agg((F.sum("total") / F.sum("n")).alias("mu"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("users")).first()
    if stats["n"] == 0:
        raise ValueError("no training rows")
    mu = float(stats["mu"])
    lo = float(stats["lo"] if min_rating is None else min_rating)
    hi = float(stats["hi"] if max_rating is None else max_rating)
    blocks = int(n_blocks or min(math.ceil(stats["n"] / block_rows), spark.sparkContext.defaultParallelism))

    def block_of(side: str, key: str):
        return F.pmod(F.xxhash64(F.lit(side), key), F.lit(blocks)).cast("int")

    # At most 4 * blocks users can be above a quarter of a task's share.
    many = F.col("n") > stats["n"] / (4 * blocks)
    spread = F.col("user_id").isin([r["user_id"] for r in by_user.where(many).select("user_id").collect()])
    users = by_user.select(F.when(many, 2 * blocks).otherwise(block_of("u", "user_id")).alias("place"), F.col("user_id").alias("id"), "total", "n")
    items = ratings.groupBy("item_id").agg(F.sum("rating").alias("total"), F.count("*").alias("n")).select(
        (F.lit(blocks) + block_of("i", "item_id")).alias("place"), F.col("item_id").alias("id"), "total", "n")
    counted = users.unionByName(items).repartitionById(2 * blocks + 1, "place").select("id", "total", "n").mapInArrow(
        _save_sums(folder), "n long").agg(F.sum("n")).first()[0]

    dealt = ratings.select("user_id", "item_id", block_of("i", "item_id").alias("ib"), F.when(spread, block_of("s", "item_id")).otherwise(
        block_of("u", "user_id")).alias("task")).repartitionById(blocks, "task").sortWithinPartitions("ib")
    schema = "side string, id long, " + ", ".join(f"e{e} double" for e in wanted)
    dealt.select("ib", "user_id", "item_id").mapInArrow(
        _sweeper(folder, blocks, mu, wanted, float(reg_i), float(reg_u)), schema, barrier=blocks > 1).write.partitionBy("side").parquet(f"{folder}/fitted")
    elapsed = time.perf_counter() - began
    fitted = spark.read.schema(schema).parquet(f"{folder}/fitted")
    left = fitted.where("side = 'left'").first()

    def side_table(side: str, key: str) -> DataFrame:
        return fitted.where(F.col("side") == side).select(F.col("id").alias(key), *(f"e{e}" for e in wanted))

    u, i = side_table("u", "user_id"), side_table("i", "item_id")
    models = {e: RatingModel("als", mu, lo, hi, u.select("user_id", F.col(f"e{e}").alias("bias")), i.select("item_id", F.col(f"e{e}").alias("bias")),
                             e, lr, 0, stats["users"], counted - stats["users"]) for e in wanted}
    return FittedEpochs(models, {e: elapsed - left[f"e{e}"] for e in wanted}, u, i)
