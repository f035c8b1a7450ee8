"""How many candidates a user has in each score range, without scoring them.

For one user the score ``round(clip(mu + b_u + b_i))`` of a bias model never falls
as ``b_i`` rises.  With the items sorted by bias, those at or above a score are
the first so many, and a binary search finds how many.  The sorted items are held in
blocks: a search first finds its block by the blocks' lowest biases, then meets that
block only.  How many of these first items carry a genre follows from their places.  The user's
rated items, which are no candidates, are then subtracted.  The work is a few rows per user,
edge and genre, and one per rating, whatever the number of items.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.expressions import NO_GENRE, clip_score
from ratelake.models.model import RatingModel, predict
from ratelake.operators.indexing import dense_positions
from ratelake.operators.recommend import distinct_pairs, target_users
from ratelake.session import tasks_for, written


def _half(score: Column) -> Column:
    return F.floor(score * 2) / 2


def _with_genre(items: DataFrame, genres: DataFrame | None) -> DataFrame:
    """A row per item and genre token; a single empty genre where ``genres`` is not given."""
    if genres is None:
        return items.withColumn("genre", F.lit(""))
    tokens = F.explode(F.array_distinct(F.coalesce("genres", F.array(F.lit(NO_GENRE)))))
    return items.join(genres.hint("merge"), "item_id", "left").withColumn("genre", tokens).drop("genres")


def _how_many(values: Column, holds: Callable[[Column], Column], longest: int) -> Column:
    """How many of the first values hold, by binary search; none holds after one that does not."""
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(max(1, longest).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (found + step <= F.size(values)) & holds(F.get(values, found + step - 1)), found + step).otherwise(found))


def _by_genre(found: DataFrame, ranked: DataFrame, genres: DataFrame, per_block: int) -> DataFrame:
    """Split ``found``, a number of first items, by genre: how many of them carry each token."""
    block, place = F.floor(F.col("pos") / per_block), (F.col("pos") % per_block).cast("int")
    held = written(_with_genre(ranked.select("item_id", "pos"), genres).groupBy(block.alias("block"), "genre").agg(
        F.sort_array(F.collect_list(place)).alias("places")), "genre-places")
    earlier = F.sum("size").over(Window.partitionBy("genre").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    ends = found.select(F.floor(F.col("found") / per_block).alias("block")).distinct()
    sizes = held.select("block", "genre", F.size("places").alias("size")).unionByName(
        ends.crossJoin(held.select("genre").distinct()).withColumn("size", F.lit(0))).groupBy("block", "genre").agg(F.sum("size").alias("size"))
    lists = sizes.select("block", "genre", F.coalesce(earlier, F.lit(0)).alias("before")).join(held, ["block", "genre"], "left")
    # Few rows meet, but each gives one per genre, so they are dealt out by what they become.
    tasks = tasks_for(found.sparkSession, found.count() * held.select("genre").distinct().count())
    placed = found.withColumn("block", F.floor(F.col("found") / per_block)).withColumn("rest", (F.col("found") % per_block).cast("int"))
    return placed.repartition(tasks, "block").join(lists.repartition(tasks, "block"), "block").select(
        "user_id", "edge", "above", "genre", (F.col("before") + _how_many(F.col("places"), lambda at: at < F.col("rest"), per_block)).alias("found"))


def half_point_counts(model: RatingModel, working: DataFrame, targets: DataFrame, genres: DataFrame | None = None,
                      per_block: int = 1_000) -> DataFrame:
    """Unrated items of each target user per half point of their score: ``user_id, half, genre, n, least, most``.

    ``least`` and ``most`` lie in the same half point as the lowest and highest
    score there, and on its edge only if these do.  ``genres`` (item_id and an
    array) splits the counts by genre; an item counts once per token.
    """
    if model.n_factors:
        raise ValueError("scores follow the items' biases only in a bias-only model")
    ranked = dense_positions(model.items.select("item_id", "bias"), [F.desc("bias"), F.asc("item_id")], "pos")
    blocks = written(ranked.groupBy(F.floor(F.col("pos") / per_block).alias("block")).agg(
        F.sort_array(F.collect_list("bias"), asc=False).alias("biases")), "bias-blocks")
    n_items, n_blocks = blocks.agg(F.coalesce(F.sum(F.size("biases")), F.lit(0)), F.count("*")).first()
    lowest = blocks.agg(F.sort_array(F.collect_list(F.array_min("biases")), asc=False).alias("lowest"))

    def reached(search: Column) -> Callable[[Column], Column]:
        def holds(bias: Column) -> Column:
            score = clip_score(F.lit(model.mu) + F.col("bu") + bias, model.min_rating, model.max_rating)
            return (score > search["edge"]) | (~search["above"] & (score == search["edge"]))

        return holds

    t = target_users(targets)
    edges = range(math.floor(model.min_rating * 2), math.floor(model.max_rating * 2) + 1)
    searches = F.array(*(F.struct(F.lit(edge / 2).alias("edge"), F.lit(above).alias("above")) for edge in edges for above in (False, True)))
    # Whole blocks first, then the items of the block where the scores fall below the edge.
    passed = F.transform(searches, lambda search: F.struct(
        search["edge"].alias("edge"), search["above"].alias("above"), _how_many(F.col("lowest"), reached(search), n_blocks).cast("long").alias("block")))
    met = model.users.join(t, "user_id", "left_semi").select("user_id", F.col("bias").alias("bu")).crossJoin(F.broadcast(lowest)).select(
        "user_id", "bu", F.explode(passed).alias("search")).select("user_id", "bu", "search.*")
    within = _how_many(F.col("biases"), reached(F.struct("edge", "above")), per_block)
    found = written(met.join(blocks, "block", "left").select(
        "user_id", "edge", "above", (F.least(F.col("block") * per_block, F.lit(n_items)) + within).alias("found")), "found")
    found = found.withColumn("genre", F.lit("")) if genres is None else written(_by_genre(found, ranked, genres, per_block), "found-by-genre")

    # A half point has the items from its edge on, less those from the next edge on.
    from_edge = found.where("not above").select("user_id", "genre", F.explode(F.array(
        F.struct(F.col("edge").alias("half"), F.col("found").alias("n"), F.lit(0).cast("long").alias("inside")),
        F.struct((F.col("edge") - 0.5).alias("half"), (-F.col("found")).alias("n"), (-F.col("found")).alias("inside")))).alias("c")).select("user_id", "genre", "c.*")
    above_edge = found.where("above").select("user_id", "genre", F.col("edge").alias("half"), F.lit(0).cast("long").alias("n"), F.col("found").alias("inside"))
    rated = _with_genre(predict(model, distinct_pairs(working.join(t, "user_id", "left_semi"))), genres).select(
        "user_id", "genre", _half(F.col("prediction")).alias("half"), F.lit(-1).cast("long").alias("n"),
        F.when(F.col("prediction") > _half(F.col("prediction")), -1).otherwise(0).cast("long").alias("inside"))
    # The found numbers take up little room as files, so few tasks would read them and hold all their groups.
    tasks = tasks_for(found.sparkSession, 2 * found.count())
    counts = from_edge.unionByName(above_edge).unionByName(rated).repartition(tasks, "user_id").groupBy("user_id", "half", "genre").agg(F.sum("n").alias("n"), F.sum("inside").alias("inside"))
    return counts.where("n > 0").select(
        "user_id", "half", "genre", "n", F.col("half").alias("least"), F.when(F.col("inside") > 0, F.col("half") + 0.25).otherwise(F.col("half")).alias("most"))
