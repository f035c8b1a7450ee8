"""User and item rating biases by alternating least squares.

Fits with whole-number ids run in one stage over ratings laid out once (see
``als_blocks``).  This module joins instead, for ids of any other type and for fits
that keep their state after each epoch.

The model is ``r ~ mu + b_u + b_i``.  One epoch sets, over the training rows,

    b_i = sum(r - mu - b_u) / (reg_i + n_i)        for every item, then
    b_u = sum(r - mu - b_i) / (reg_u + n_u)        for every user, with the new b_i.

Each half-epoch is one join of the ratings with a bias table followed by one
grouped sum.  The ratings are never shuffled by key: the bias table is
broadcast when its (sketched) row count is under a limit, so the join is
map-side and the sum is a partial aggregate per task followed by a shuffle of
one row per (task, key).  A hot user or item therefore never sits whole in
one task.  Above the limit the ratings are cached once as a ``KeyedCopy``
partitioned by (key, salt), and each epoch shuffles only the bias table, in
the same partitioning, plus the partial sums: the ratings themselves never
move again, and salting keeps a hot key's ratings spread over several tasks.

The user table is written to the shared checkpoint folder every epoch and
the item table every ``checkpoint_interval`` epochs (and at the end), which
keeps plans short and bounds the recomputation an executor loss can cause.
A fit can also keep its state in a folder, written after every epoch, so a
stopped run resumes from its last finished epoch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratelake.models.als_blocks import fit_epochs
from ratelake.models.model import DEFAULT_BROADCAST_ROWS, RatingModel, maybe_broadcast
from ratelake.session import checkpoint_root

EpochHook = Callable[[int, RatingModel], None]


def training_stats(train: DataFrame) -> dict:
    """Mean, scale and sketched id counts of the training rows, in one pass."""
    row = train.agg(
        F.avg("rating").alias("mu"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("user_id", 0.05).alias("nu"),
        F.approx_count_distinct("item_id", 0.05).alias("ni"),
    ).first()
    return row.asDict()


class KeyedCopy:
    """The ratings hash-partitioned by ``(key, salt)`` and cached, for bias tables too big to broadcast.

    A key with more ratings than one partition's share is spread over
    ``ceil(degree / share)`` salts by a hash of the other id, so no task holds
    more than about one share.  At most ``partitions`` keys can be that hot,
    which bounds the broadcast salt table.  A parameter table is replicated
    once per salt of its key and partitioned the same way, so joining it to
    the copy needs no shuffle of the ratings.
    """

    def __init__(self, ratings: DataFrame, key: str, other: str, n_rows: int, partitions: int):
        self.key, self.partitions = key, partitions
        share = max(1, n_rows // partitions)
        deg = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
        self.salts = (
            deg.where(F.col("_deg") > share)
            .select(key, F.ceil(F.col("_deg") / F.lit(share)).cast("int").alias("_n_salt"))
            .checkpoint(eager=True)
        )
        salt = F.when(F.col("_n_salt").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(F.col(other)), F.col("_n_salt"))
        ).cast("int")
        self.rows = (
            ratings.join(F.broadcast(self.salts), key, "left")
            .select(key, other, "rating", salt.alias("salt"))
            .repartition(partitions, key, "salt")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.rows.count()

    def keyed(self, params: DataFrame, value: str) -> DataFrame:
        """(key, salt, value) with every salt of a hot key, partitioned like the copy."""
        n_salt = F.coalesce(F.col("_n_salt"), F.lit(1))
        return (
            params.join(F.broadcast(self.salts), self.key, "left")
            .select(self.key, F.explode(F.sequence(F.lit(0), n_salt - 1)).alias("salt"), F.col("bias").alias(value))
            .repartition(self.partitions, self.key, "salt")
        )

    def release(self) -> None:
        self.rows.unpersist()


def _item_step(ratings: DataFrame, mu: float, users: DataFrame | None, n_users: int, reg_i: float,
               limit: int, by_user: KeyedCopy | None = None) -> DataFrame:
    if users is None:
        dev = ratings.select("item_id", (F.col("rating") - F.lit(mu)).alias("d"))
    elif by_user is not None:
        b = by_user.keyed(users, "bu").hint("shuffle_hash")
        dev = by_user.rows.join(b, ["user_id", "salt"]).select(
            "item_id", (F.col("rating") - F.lit(mu) - F.col("bu")).alias("d"))
    else:
        b = maybe_broadcast(users.select("user_id", F.col("bias").alias("bu")), n_users, limit)
        dev = ratings.join(b, "user_id").select("item_id", (F.col("rating") - F.lit(mu) - F.col("bu")).alias("d"))
    return dev.groupBy("item_id").agg(
        (F.sum("d") / (F.lit(float(reg_i)) + F.count(F.lit(1)))).alias("bias")
    )


def _user_step(ratings: DataFrame, mu: float, items: DataFrame, n_items: int, reg_u: float,
               limit: int, by_item: KeyedCopy | None = None) -> DataFrame:
    if by_item is not None:
        b = by_item.keyed(items, "bi").hint("shuffle_hash")
        dev = by_item.rows.join(b, ["item_id", "salt"]).select(
            "user_id", (F.col("rating") - F.lit(mu) - F.col("bi")).alias("d"))
    else:
        b = maybe_broadcast(items.select("item_id", F.col("bias").alias("bi")), n_items, limit)
        dev = ratings.join(b, "item_id").select("user_id", (F.col("rating") - F.lit(mu) - F.col("bi")).alias("d"))
    return dev.groupBy("user_id").agg(
        (F.sum("d") / (F.lit(float(reg_u)) + F.count(F.lit(1)))).alias("bias")
    )


def copy_partitions(spark, n_rows: int, rows_per_partition: int) -> int:
    """Partitions for a keyed copy: the session's shuffle width, more when rows demand it."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(base, -(-n_rows // rows_per_partition))


def _read_progress(spark, state_dir: str):
    try:
        rows = spark.read.parquet(f"{state_dir}/progress").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    return max(rows, key=lambda r: r["epoch"])


def iterate_als(
    train: DataFrame,
    epochs: int = 10,
    reg_i: float = 10.0,
    reg_u: float = 15.0,
    min_rating: float | None = None,
    max_rating: float | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    checkpoint_interval: int = 10,
    state_dir: str | None = None,
    stop_after: int | None = None,
    lr: float | None = None,
    rows_per_partition: int = 2_000_000,
):
    """Yield the model after each finished epoch (see ``fit_als``)."""
    spark = train.sparkSession
    checkpoint_root(spark)
    epochs = int(epochs)
    ratings = train.select("user_id", "item_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    stats = training_stats(ratings)
    if stats["n"] == 0:
        raise ValueError("no training rows")
    mu = float(stats["mu"])
    lo = float(stats["lo"] if min_rating is None else min_rating)
    hi = float(stats["hi"] if max_rating is None else max_rating)
    n_users, n_items = int(stats["nu"] * 1.2) + 1, int(stats["ni"] * 1.2) + 1
    parts = copy_partitions(spark, int(stats["n"]), rows_per_partition)
    by_user = KeyedCopy(ratings, "user_id", "item_id", int(stats["n"]), parts) if n_users > broadcast_rows else None
    by_item = KeyedCopy(ratings, "item_id", "user_id", int(stats["n"]), parts) if n_items > broadcast_rows else None

    users = items = None
    start = 0
    if state_dir is not None:
        done = _read_progress(spark, state_dir)
        if done is not None:
            start, mu = int(done["epoch"]), float(done["mu"])
            items = spark.read.parquet(f"{state_dir}/epoch={start}/items")
            users = spark.read.parquet(f"{state_dir}/epoch={start}/users")

    def model_of(u: DataFrame, i: DataFrame, k: int) -> RatingModel:
        return RatingModel("als", mu, lo, hi, u, i, k, lr, 0, n_users, n_items)

    if users is not None and start >= epochs:
        yield start, model_of(users, items, start)
    # Each epoch's user table is written to a folder under the shared
    # checkpoint root and read back: one job both materialises it and cuts
    # its lineage (a plan nesting every earlier epoch would grow without
    # bound).  The item table is cached and written every
    # ``checkpoint_interval`` epochs and at the end.
    scratch = state_dir or f"{checkpoint_root(spark).rstrip('/')}/als-{uuid.uuid4().hex[:12]}"
    held: list[DataFrame] = []
    for epoch in range(start + 1, epochs + 1):
        if stop_after is not None and epoch > stop_after:
            break
        new_items = _item_step(ratings, mu, users, n_users, reg_i, broadcast_rows, by_user).persist()
        new_users = _user_step(ratings, mu, new_items, n_items, reg_u, broadcast_rows, by_item)
        last = epoch == epochs or (stop_after is not None and epoch == stop_after)
        new_users.write.mode("overwrite").parquet(f"{scratch}/epoch={epoch}/users")
        users = spark.read.parquet(f"{scratch}/epoch={epoch}/users")
        if state_dir is not None or last or epoch % checkpoint_interval == 0:
            new_items.write.mode("overwrite").parquet(f"{scratch}/epoch={epoch}/items")
            items = spark.read.parquet(f"{scratch}/epoch={epoch}/items")
            keep: list[DataFrame] = []
        else:
            items = new_items
            keep = [new_items]
        if state_dir is not None:
            spark.createDataFrame([(epoch, mu)], "epoch int, mu double").write.mode("overwrite").parquet(
                f"{state_dir}/progress/at={epoch}"
            )
        for old in held:
            old.unpersist()
        if not keep:
            new_items.unpersist()
        held = keep
        yield epoch, model_of(users, items, epoch)

    for copy in (by_user, by_item):
        if copy is not None:
            copy.release()
    if users is None:
        items = ratings.select("item_id").distinct().withColumn("bias", F.lit(0.0))
        users = ratings.select("user_id").distinct().withColumn("bias", F.lit(0.0))
        yield 0, model_of(users, items, 0)
    else:
        ratings.unpersist()


def fit_als(
    train: DataFrame,
    epochs: int = 10,
    reg_i: float = 10.0,
    reg_u: float = 15.0,
    min_rating: float | None = None,
    max_rating: float | None = None,
    broadcast_rows: int | None = None,
    checkpoint_interval: int = 10,
    on_epoch: EpochHook | None = None,
    state_dir: str | None = None,
    stop_after: int | None = None,
    lr: float | None = None,
    rows_per_partition: int = 2_000_000,
) -> RatingModel:
    """Fit the bias model on (user_id, item_id, rating) rows.

    ``min_rating``/``max_rating`` give the scale predictions are clipped to
    (default: the training rows' own range).  With ``state_dir`` every epoch
    is committed there and a later call with the same folder continues from
    the last committed epoch; ``stop_after`` ends a run early after that
    epoch, as an interruption would.  ``lr`` is recorded but unused: least
    squares has no learning rate.  ``broadcast_rows`` asks for joins with the
    bias tables, broadcast up to that size.
    """
    whole = all(isinstance(train.schema[c].dataType, IntegralType) for c in ("user_id", "item_id"))
    if whole and epochs >= 1 and on_epoch is None and state_dir is None and stop_after is None and broadcast_rows is None:
        return fit_epochs(train, [epochs], reg_i, reg_u, min_rating, max_rating, lr).models[int(epochs)]
    if broadcast_rows is None:
        broadcast_rows = DEFAULT_BROADCAST_ROWS
    model = None
    for epoch, model in iterate_als(
        train, epochs, reg_i, reg_u, min_rating, max_rating, broadcast_rows, checkpoint_interval,
        state_dir, stop_after, lr, rows_per_partition,
    ):
        if on_epoch is not None and epoch > 0:
            on_epoch(epoch, model)
    return model
