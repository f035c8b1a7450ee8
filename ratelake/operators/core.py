"""The dense core of a rating set, where every user and item has enough ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.models.model import maybe_broadcast
from ratelake.session import written


def core_ratings(ratings: DataFrame, k: int = 5, broadcast_rows: int = 200_000) -> DataFrame:
    """The largest part of ``ratings`` in which every user and every item has more than ``k`` rows.

    Users and items with too few rows are left out in turn until none is left to
    leave out, since each may bring others down.  Only counts per user and item
    pair are kept between the steps; a step first adds them up where they lie,
    so a user with a large share of all ratings is no heavier than others.
    After the first step few users and items fall out.  Up to ``broadcast_rows`` of
    them are broadcast, so that the pairs need not move.
    Repeated rows count separately and stay or go together.  An empty result
    means that there is no such part.
    """
    pairs = written(ratings.groupBy("user_id", "item_id").agg(F.count("*").alias("n")), "core-pairs")
    fallen = True
    while fallen:
        fallen, kept = False, pairs
        for key in ("user_id", "item_id"):
            few = written(kept.groupBy(key).agg(F.sum("n").alias("rows")).where(F.col("rows") <= k).select(key), "core-few")
            n_few = few.count()
            if n_few:
                fallen, kept = True, kept.join(maybe_broadcast(few, n_few, broadcast_rows), key, "left_anti")
            if n_few > broadcast_rows:
                kept = written(kept, "core-pairs")  # moved once, though read more often
        if fallen:
            pairs = written(kept, "core-pairs")
    # A pair is in the core exactly if its user and its item are.
    return ratings.join(pairs.select("user_id").distinct(), "user_id", "left_semi").join(
        pairs.select("item_id").distinct(), "item_id", "left_semi").select(ratings.columns)
