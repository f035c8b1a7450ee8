"""Candidates, top-N ranking and score summaries for recommendations.

Candidates of a user are the distinct items of the working set the user has
not rated.  Listing every candidate is inherently users x items, so it is
only done for an explicit, usually small, set of target users (new users,
users whose full prediction list is stored).

Top-N for a bias model does not need every pair.  For a fixed user the score
``round(clip(mu + b_u + b_i))`` only grows with ``b_i``, so the best items
form a prefix of one global order of items by ``b_i``.  A user with ``d``
rated items finds its ``n`` best unrated items within the first ``n + d``
items of that order; clipping and rounding can make the ``n``-th score tie
with items further down, and only for such users the prefix is doubled
until the tie run ends.  The work is ``n * users + ratings`` rows, and the
result equals ranking every pair.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.expressions import NO_GENRE, clip_score
from ratelake.models.model import DEFAULT_BROADCAST_ROWS, SCORING_BROADCAST_ROWS, RatingModel, maybe_broadcast, predict
from ratelake.operators.indexing import dense_positions
from ratelake.session import checkpoint_root, tasks_for, written


def distinct_pairs(working: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs; a pair rated many times collapses map-side."""
    return working.select("user_id", "item_id").distinct()


def target_users(users: DataFrame) -> DataFrame:
    return users.select("user_id").distinct()


def _met_blocks(items: DataFrame, working: DataFrame, users: DataFrame, broadcast_rows: int, items_per_block: int,
                most: int | None = None) -> DataFrame:
    """A row for each of ``users`` and block of ``items``, with ``left``: the items of the block that the user has not rated.

    ``left`` has their ids, in order, or their places in the arrays ``item_id`` and
    ``bias`` of the block if ``items`` have biases.  Only these few rows are joined and moved; whoever explodes ``left`` does so where user and block meet.  The rows
    are dealt out by the pairs that they stand for, not by their own size, and a
    task has few blocks, so that its pairs repeat few ids and take little room when
    written.  With ``most``, places beyond a user's first so many are left out.
    """
    users = written(users, "targets")
    n_users = users.count()
    ranked = dense_positions(items, [F.asc("item_id")], "pos")
    n_items = ranked.count()
    n_blocks = max(1, -(-n_items // items_per_block))
    n_tasks = tasks_for(users.sparkSession, n_users * n_items)
    n_parts = max(1, min(n_users, -(-4 * n_tasks // n_blocks)))

    with_bias = "bias" in items.columns
    block = F.floor(F.col("pos") / items_per_block).cast("int").alias("block")
    place = (F.col("pos") % items_per_block).cast("int").alias("place")
    blocks = ranked.groupBy(block).agg(F.sort_array(F.collect_list(F.struct(*items.columns))).alias("held")).select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"), *(F.col(f"held.{c}").alias(c) for c in items.columns))
    rated = distinct_pairs(working.join(users, "user_id", "left_semi")).join(
        maybe_broadcast(ranked.select("item_id", block, place), n_items, broadcast_rows), "item_id").groupBy("user_id", "block").agg(
        F.collect_list("place" if with_bias else "item_id").alias("rated"))
    met = users.select("*", F.pmod(F.xxhash64("user_id"), F.lit(n_parts)).cast("int").alias("part"),
                       F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")).join(rated, ["user_id", "block"], "left")
    every = F.sequence(F.lit(0), F.size("item_id") - 1) if with_bias else F.col("item_id")
    left = F.when(F.col("rated").isNull(), every).otherwise(F.array_except(every, F.col("rated")))
    if most is not None:
        n_rated = F.coalesce(F.sum(F.size("rated")).over(
            Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        room = F.lit(most) - (F.col("block").cast("long") * items_per_block - n_rated)
        met = met.withColumn("room", F.least(room, F.lit(items_per_block)).cast("int")).where("room > 0")
        left = F.slice(left, F.lit(1), F.col("room"))
    return met.repartition(n_tasks, "block", "part").join(blocks.repartition(n_tasks, "block", "part").hint("merge"), ["block", "part"]).select(
        *users.columns, *items.columns, left.alias("left"))


def unrated_items(working: DataFrame, targets: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  items_per_block: int = 10_000) -> DataFrame:
    """(user_id, item_id) for every target user and working-set item it has not rated.

    The output is the product of targets and items minus rated pairs, so the
    target set is what bounds it.  The items are held in blocks, and each user
    meets each block once; the pairs are written out where the two meet.
    """
    met = _met_blocks(working.select("item_id").distinct(), working, target_users(targets), broadcast_rows, items_per_block)
    return met.select("user_id", F.explode("left").alias("item_id"))


def cap_candidates(working: DataFrame, targets: DataFrame, n: int = 1_000_000, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   items_per_block: int = 10_000) -> DataFrame:
    """The ``n`` smallest item ids among each target user's unrated items (all of them if fewer).

    The blocks follow the ids, so how many a user takes from each is known before any pair is written out.
    """
    met = _met_blocks(working.select("item_id").distinct(), working, target_users(targets), broadcast_rows, items_per_block, n)
    return met.select("user_id", F.explode("left").alias("item_id"))


def score_unrated(model: RatingModel, working: DataFrame, targets: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  items_per_block: int = 10_000) -> DataFrame:
    """Every unrated item of the target users with its score by a bias-only model.

    The rows are those of ``score_candidates`` over ``unrated_items``.  The biases
    come with the users and the blocks, so no pair is joined with anything.
    """
    if model.n_factors:
        raise ValueError("biases alone give no score of a factor model")
    items = working.select("item_id").distinct().join(model.items.select("item_id", "bias"), "item_id", "left")
    users = target_users(targets).join(model.users.select("user_id", F.col("bias").alias("bu")), "user_id", "left")
    met = _met_blocks(items, working, users, broadcast_rows, items_per_block)
    pairs = met.select("user_id", "bu", "item_id", "bias", F.explode("left").alias("place"))
    raw = F.lit(model.mu) + F.coalesce("bu", F.lit(0.0)) + F.coalesce(F.get("bias", F.col("place")), F.lit(0.0))
    return pairs.select("user_id", F.get("item_id", F.col("place")).alias("item_id"), clip_score(raw, model.min_rating, model.max_rating).alias("prediction"))


def rank_top(scored: DataFrame, n: int = 10, score: str = "prediction") -> DataFrame:
    """Keep each user's ``n`` best rows by score desc, item_id asc, with a 1-based rank."""
    w = Window.partitionBy("user_id").orderBy(F.desc(score), F.asc("item_id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_n_bias(
    model: RatingModel,
    targets: DataFrame,
    working: DataFrame,
    n: int = 10,
    broadcast_rows: int = SCORING_BROADCAST_ROWS,
    datasets: DataFrame | None = None,
) -> DataFrame:
    """Exact top-``n`` unrated items per target user for a bias-only model.

    Returns (user_id, rank, item_id, prediction).  Targets unknown to the
    model give no rows; candidates are the model's items, i.e. the items it
    was trained on.

    With ``datasets`` the model holds many datasets side by side: its ids are
    structs that begin with a ``dataset``, each user draws from the items of
    its own, and ``datasets`` gives each one's ``mu``, ``lo`` and ``hi``.

    Nearly all users look at the first items only, so the first ``broadcast_rows``
    are broadcast.  The others are joined by shuffle, whatever their number.
    """
    if model.n_factors:
        raise ValueError("the prefix ranking needs a bias-only model")
    spark = targets.sparkSession
    scratch = f"{checkpoint_root(spark).rstrip('/')}/top-n-{uuid.uuid4().hex[:12]}"

    def kept_as(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    t = target_users(targets)
    within = [] if datasets is None else [F.asc("item_id.dataset")]
    ranked = dense_positions(model.items.select("item_id", "bias"), [*within, F.desc("bias"), F.asc("item_id")], "pos")
    n_items = ranked.count()
    if n_items == 0:
        return t.limit(0).select("user_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("item_id"),
                                 F.lit(0.0).alias("prediction"))
    placed_items = ranked.select("pos", "item_id", F.col("bias").alias("bi"))

    def with_items(rows: DataFrame) -> DataFrame:
        """Attach the items at the positions ``pos``."""
        first = rows.where(F.col("pos") < broadcast_rows).join(F.broadcast(placed_items.where(F.col("pos") < broadcast_rows)), "pos")
        if n_items <= broadcast_rows:
            return first
        return first.unionByName(rows.where(F.col("pos") >= broadcast_rows).join(placed_items.where(F.col("pos") >= broadcast_rows).hint("merge"), "pos"))

    rated = distinct_pairs(working.join(t, "user_id", "left_semi")).persist()
    n_rated = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("nr"))
    biases = model.users.join(t, "user_id", "left_semi").select("user_id", F.col("bias").alias("bu"))
    # Each user's items are the ``size`` positions from ``first`` on.
    if datasets is None:
        placed = biases.select("*", F.lit(0).cast("long").alias("first"), F.lit(n_items).cast("long").alias("size"),
                               F.lit(model.mu).alias("mu"), F.lit(model.min_rating).alias("lo"), F.lit(model.max_rating).alias("hi"))
    else:
        ranges = ranked.groupBy(F.col("item_id.dataset").alias("dataset")).agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("size"))
        scaled = ranges.join(datasets.withColumnRenamed("dataset", "of"), F.col("dataset").eqNullSafe(F.col("of"))).drop("of")
        placed = biases.join(maybe_broadcast(scaled, datasets.count(), broadcast_rows), F.col("user_id.dataset").eqNullSafe(F.col("dataset"))).drop("dataset")
    users = kept_as(
        placed.join(n_rated, "user_id", "left")
        .withColumn("k", F.least(F.lit(n) + F.coalesce("nr", F.lit(0)), "size").cast("long")).drop("nr"),
        "users",
    )
    score = clip_score(F.col("mu") + F.col("bu") + F.col("bi"), F.col("lo"), F.col("hi"))

    parts: list[DataFrame] = []
    todo = users
    round_no = 0
    while True:
        round_no += 1
        prefix = todo.select("user_id", "bu", "mu", "lo", "hi", F.explode(F.sequence("first", F.col("first") + F.col("k") - 1)).alias("pos"))
        scored = with_items(prefix).select("user_id", "item_id", score.alias("prediction"))
        met = rated if round_no == 1 else rated.join(todo.select("user_id"), "user_id", "left_semi")
        top = kept_as(
            rank_top(scored.join(met.hint("merge"), ["user_id", "item_id"], "left_anti"), n).select(
                "user_id", "rank", "item_id", "prediction"),
            f"top{round_no}",
        )
        # The lowest score of a user's prefix is that of its last item.
        last = with_items(todo.withColumn("pos", F.col("first") + F.col("k") - 1)).select("user_id", "k", "size", score.alias("last_score"))
        tail = top.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"), F.min("prediction").alias("nth"))
        still_open = kept_as(
            tail.join(last, "user_id")
            .where((F.col("cnt") == n) & (F.col("last_score") == F.col("nth")) & (F.col("k") < F.col("size")))
            .select("user_id", "k"),
            f"open{round_no}",
        )
        parts.append(top.join(still_open, "user_id", "left_anti"))
        if still_open.count() == 0:
            break
        todo = users.drop("k").join(still_open, "user_id").withColumn("k", F.least(F.col("k") * 2, "size"))
    rated.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_candidates(model: RatingModel, candidates: DataFrame) -> DataFrame:
    """Score every (user_id, item_id) candidate."""
    return predict(model, candidates.select("user_id", "item_id"))


# --- score summaries --------------------------------------------------------


def with_bins(scored: DataFrame) -> DataFrame:
    """Attach each user's half-point bin to its scores.

    Per user: lo = floor(min), hi = greatest(ceil(max), lo + 0.5); a score's
    bin is least(floor(2p)/2, hi - 0.5), so a score equal to the top edge
    falls in the last, closed bin.
    """
    # One row per user, so the candidates themselves need not be brought together.
    ranges = _bin_ranges(_half_points(scored)).select("user_id", "hi")
    return scored.join(ranges, "user_id").withColumn("bin_lo", F.least(F.floor(F.col("prediction") * 2) / 2, F.col("hi") - 0.5)).drop("hi")


def _half_points(scored: DataFrame, *keys: str) -> DataFrame:
    """Counts per user and half point with the lowest and highest score: all that the bins need."""
    return scored.groupBy("user_id", (F.floor(F.col("prediction") * 2) / 2).alias("half"), *keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("prediction").alias("least"), F.max("prediction").alias("most"))


def _bin_ranges(halves: DataFrame) -> DataFrame:
    lo = F.floor(F.min("least")).cast("double")
    return halves.groupBy("user_id").agg(lo.alias("lo"), F.greatest(F.ceil(F.max("most")).cast("double"), lo + 0.5).alias("hi"))


def _binned(halves: DataFrame, ranges: DataFrame, *keys: str) -> DataFrame:
    bin_lo = F.least("half", F.col("hi") - 0.5)
    return halves.join(ranges, "user_id").groupBy("user_id", bin_lo.alias("bin_lo"), *keys).agg(F.sum("n").alias("n"))


def _all_bins(ranges: DataFrame) -> DataFrame:
    n_bins = ((F.col("hi") - F.col("lo")) * 2).cast("int")
    return ranges.select(
        "user_id", F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("k"), "lo"
    ).select("user_id", (F.col("lo") + F.col("k") * 0.5).alias("bin_lo"))


def prediction_histogram(scored: DataFrame) -> DataFrame:
    """Candidates per half-point score bin, every bin of the user's range listed."""
    return histogram_of(_half_points(scored))


def histogram_of(halves: DataFrame) -> DataFrame:
    """The score histogram from counts per half point (``user_id, half, n, least, most``)."""
    ranges = _bin_ranges(halves)
    return _all_bins(ranges).join(_binned(halves, ranges), ["user_id", "bin_lo"], "left").select(
        "user_id",
        "bin_lo",
        (F.col("bin_lo") + 0.5).alias("bin_hi"),
        F.format_string("[%.1f, %.1f)", F.col("bin_lo"), F.col("bin_lo") + 0.5).alias("label"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def genre_histogram(scored: DataFrame, genres: DataFrame) -> DataFrame:
    """Candidates per (bin, genre token), zero-filled over the user's bins and genres.

    ``genres`` is (item_id, genres array); items missing from it count as the
    default token through the caller's item table.  An item counts once per
    token.
    """
    tokens = F.array_distinct(F.coalesce(F.col("genres"), F.array(F.lit(NO_GENRE))))
    exploded = scored.join(genres, "item_id", "left").select("user_id", "prediction", F.explode(tokens).alias("genre"))
    return genre_histogram_of(_half_points(exploded, "genre"))


def genre_histogram_of(halves: DataFrame) -> DataFrame:
    """The genre histogram from counts per half point and genre."""
    ranges = _bin_ranges(halves)
    cells = _all_bins(ranges).join(halves.select("user_id", "genre").distinct(), "user_id")
    return cells.join(_binned(halves, ranges, "genre"), ["user_id", "bin_lo", "genre"], "left").select(
        "user_id", "bin_lo", "genre", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def genre_shares(hist: DataFrame) -> DataFrame:
    """Each genre's candidates spread over the bins, in percent of that genre."""
    total = F.sum("n").over(Window.partitionBy("user_id", "genre"))
    return hist.select(
        "user_id", "genre", "bin_lo", F.round(F.try_divide(F.col("n") * 100.0, total), 2).alias("share_pct")
    )


def column_names(tokens: list[str], taken: tuple[str, ...] = ()) -> dict[str, str]:
    """A column name for each token, in sorted order.

    Column names ignore case, so a token that differs from an earlier one only
    by case gets a number; the empty token is called ``(empty)``.
    """
    used, names = {t.lower() for t in taken}, {}
    for token in sorted(tokens):
        name, n = token or "(empty)", 1
        while name.lower() in used:
            n += 1
            name = f"{token or '(empty)'} ({n})"
        used.add(name.lower())
        names[token] = name
    return names


def genre_pivot(hist: DataFrame, genre_list: list[str]) -> DataFrame:
    """The genre histogram as a matrix: a row per (user, bin), a column per genre."""
    columns = [F.coalesce(F.sum(F.when(F.col("genre") == token, F.col("n"))), F.lit(0)).alias(name)
               for token, name in column_names(genre_list, ("user_id", "bin_lo")).items()]
    return hist.groupBy("user_id", "bin_lo").agg(*columns)


# --- top-N for factor models: blocked scoring ------------------------------------

BLOCK_SCHEMA = "user_id long, item_id long, prediction double"


def _best_of_block(raw: np.ndarray, lo: float, hi: float, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and scores of each row's ``n`` best finite values, after clipping and rounding; ties go to the lower column.

    Of the largest values of short stretches, the ``n``-th best is reached by at
    least ``n`` values.  So only what scores as much needs to be sorted.
    """
    stretches = np.maximum.reduceat(raw, np.arange(0, raw.shape[1], max(1, raw.shape[1] // (20 * n))), axis=1)
    reached = np.full(len(raw), -np.inf)
    if stretches.shape[1] >= n:
        reached = np.partition(stretches, -n, axis=1)[:, -n]
    least = np.round(np.clip(reached, lo, hi), 6)
    row, col = np.nonzero(raw >= np.where(least > lo, least - 1e-6, np.finfo(float).min)[:, None])
    score = np.round(np.clip(raw[row, col], lo, hi), 6)
    order = np.lexsort((col, -score, row))
    row, col, score = row[order], col[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[best], col[best], score[best]


def _block_ranker(mu: float, lo: float, hi: float, n: int, scores_at_once: int = 2_000_000):
    """Score one (user batch, item block) cell with NumPy, a few users at a time, and keep each user's best ``n``."""

    def rank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        users = left[left["kind"] == 0]
        if users.empty or right.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "prediction": []})
        right = right.sort_values("i_item", kind="mergesort")
        items, uids = right["i_item"].to_numpy(), users["user_id"].to_numpy()
        q, p = np.stack(right["i_factors"].to_numpy()), np.stack(users["u_factors"].to_numpy())
        u_bias, i_bias = mu + users["u_bias"].to_numpy(), right["i_bias"].to_numpy()
        rated = left[left["kind"] == 1]
        row, col = pd.Index(uids).get_indexer(rated["user_id"]), pd.Index(items).get_indexer(rated["item_id"])
        known = np.flatnonzero((row >= 0) & (col >= 0))
        known = known[np.argsort(row[known], kind="stable")]
        row, col = row[known], col[known]
        found = []
        step = max(1, scores_at_once // len(items))
        for start in range(0, len(uids), step):
            raw = u_bias[start:start + step, None] + i_bias
            raw += p[start:start + step] @ q.T
            here = slice(*np.searchsorted(row, [start, start + step]))
            raw[row[here] - start, col[here]] = -np.inf
            user, item, score = _best_of_block(raw, lo, hi, n)
            found.append((uids[start + user], items[item], score))
        return pd.DataFrame(dict(zip(("user_id", "item_id", "prediction"), map(np.concatenate, zip(*found)))))

    return rank


def top_n_blocked(
    model: RatingModel,
    targets: DataFrame,
    working: DataFrame,
    n: int = 10,
    users_per_batch: int = 20_000,
    items_per_block: int = 20_000,
) -> DataFrame:
    """Exact top-``n`` unrated items per target user for any model, factor models included.

    Users are cut into batches and items into blocks; every (batch, block)
    cell is one ``cogroup().applyInPandas`` task that scores its users
    against its items as one matrix product, masks rated pairs and keeps each
    user's best ``n`` of the block.  Because (score desc, item id asc) is a
    total order, the overall best ``n`` are among the blocks' best ``n``; a
    window per user picks them.  A task holds at most one batch of users and
    one block of items, whatever the catalog size, and the scores of a few users.
    """
    import math

    t = target_users(targets)
    users = model.users.join(t, "user_id", "left_semi")
    n_users = users.count()
    n_items = model.items.count()
    n_batches = max(1, math.ceil(n_users / users_per_batch))
    n_blocks = max(1, math.ceil(n_items / items_per_block))
    batch = F.pmod(F.xxhash64(F.lit("ub"), F.col("user_id")), F.lit(n_batches)).cast("int")
    block = F.pmod(F.xxhash64(F.lit("ib"), F.col("item_id")), F.lit(n_blocks)).cast("int")
    empty_factors = F.array().cast("array<double>")
    factors = F.col("factors") if model.n_factors else empty_factors
    left_users = users.select(
        batch.alias("ub"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("ib"),
        F.lit(0).alias("kind"), "user_id", F.lit(None).cast("long").alias("item_id"),
        F.col("bias").alias("u_bias"), factors.alias("u_factors"),
    )
    rated = distinct_pairs(working.join(t, "user_id", "left_semi")).select(
        batch.alias("ub"), block.alias("ib"), F.lit(1).alias("kind"), "user_id", "item_id",
        F.lit(None).cast("double").alias("u_bias"), empty_factors.alias("u_factors"),
    )
    right = model.items.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_batches - 1))).alias("ub"), block.alias("ib"),
        F.col("item_id").alias("i_item"), F.col("bias").alias("i_bias"), factors.alias("i_factors"),
    )
    best = (
        left_users.unionByName(rated).groupBy("ub", "ib")
        .cogroup(right.groupBy("ub", "ib"))
        .applyInPandas(_block_ranker(model.mu, model.min_rating, model.max_rating, n), BLOCK_SCHEMA)
    )
    return rank_top(best, n).select("user_id", "rank", "item_id", "prediction")
