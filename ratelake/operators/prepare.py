"""Preparing ratings and item metadata.

These operators turn raw tables into the canonical rating set that every
other job reads:

* the *base ratings*: rows with a user, an item and a real rating; repeated
  rows and repeated (user, item) pairs are kept as separate observations;
* the *catalog*: exactly one metadata row per item, chosen deterministically;
* the *working set*: base ratings plus ratings added by new users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.expressions import parse_integral, parse_number, split_literal
from ratelake.session import tasks_for, written

RATING_COLS = ["user_id", "item_id", "rating"]


def _valid_rating(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def base_ratings(raw: DataFrame, *more: str) -> DataFrame:
    """Canonical (user_id, item_id, rating) rows: ids present, rating a number; ``more`` names columns to keep.

    The null tests become Parquet filters; other columns are pruned from the
    scan.  Off-grid ratings and repeats stay as given.
    """
    return raw.where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & _valid_rating(F.col("rating"))
    ).select(*RATING_COLS, *more)


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Rows that cannot enter the rating set, with the first failing column."""
    reason = (
        F.when(F.col("user_id").isNull(), "user_id")
        .when(F.col("item_id").isNull(), "item_id")
        .when(~_valid_rating(F.col("rating")), "rating")
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rating_scale(base: DataFrame) -> DataFrame:
    """One row: smallest and largest rating."""
    return base.agg(F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def scale_values(base: DataFrame) -> tuple[float, float]:
    """The rating scale as two Python floats (a single aggregate row)."""
    row = rating_scale(base).first()
    return float(row["min_rating"]), float(row["max_rating"])


def chosen_items(item_meta: DataFrame) -> DataFrame:
    """One metadata row per item: the least by (title, genres), nulls last.

    Strings compare by UTF-8 bytes, which is code-point order.  A single hash
    aggregate keeps the minimum per item with map-side partial aggregation,
    so conflicting and copied rows never need a sort.
    """
    key = F.struct(
        F.col("title").isNull().alias("t_null"),
        F.col("title").alias("title"),
        F.col("genres").isNull().alias("g_null"),
        F.col("genres").alias("genres"),
        F.col("release_year").isNull().alias("y_null"),
        F.col("release_year").alias("release_year"),
    )
    return (
        item_meta.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.min(key).alias("m"))
        .select("item_id", "m.title", "m.genres", "m.release_year")
    )


def conflicting_item_ids(item_meta: DataFrame) -> DataFrame:
    """Item ids that have two or more distinct metadata rows."""
    cols = [c for c in item_meta.columns if c != "item_id"]
    return (
        item_meta.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )


def attach_items(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join ratings to the one-row-per-item catalog.

    The rating always comes from the ratings side.  Catalyst broadcasts the
    catalog when its size estimate is under the broadcast threshold and uses a
    sort-merge join otherwise, where adaptive execution splits hot items.
    """
    meta = items.select("item_id", F.col("title").alias("name"), F.col("genres").alias("genre"))
    return ratings.join(meta, "item_id", "left").select("user_id", "item_id", "rating", "name", "genre")


def genre_tokens(genre: Column, sep: str = "|") -> Column:
    """Split a genre string into its tokens, kept exactly as written."""
    return F.when(genre.isNotNull(), split_literal(genre, sep))


def enriched_ratings(ratings: DataFrame, items: DataFrame, sep: str = "|") -> DataFrame:
    """Ratings with the item name and its genre list (null when unknown)."""
    return attach_items(ratings, items).select(
        "user_id", "item_id", "rating", "name", genre_tokens(F.col("genre"), sep).alias("genres")
    )


def item_genres(items: DataFrame, sep: str = "|", default: str = "No genre") -> DataFrame:
    """(item_id, genres array) with a one-token default for missing genres."""
    return items.select(
        "item_id",
        F.when(F.col("genres").isNull(), F.array(F.lit(default)))
        .otherwise(split_literal(F.col("genres"), sep))
        .alias("genres"),
    )


# --- new ratings typed into the web form ---------------------------------


def parsed_entries(submitted: DataFrame) -> DataFrame:
    """Form entries with item id and rating read as numbers; null when unreadable."""
    return submitted.select(
        "submission_id",
        "user_id",
        "seq",
        F.col("item_id").alias("item_text"),
        F.col("rating").alias("rating_text"),
        parse_integral(F.col("item_id")).alias("item_id"),
        parse_number(F.col("rating")).alias("rating"),
    )


def on_scale(rating: Column, min_rating: float, max_rating: float) -> Column:
    lo, hi = F.lit(float(min_rating)), F.lit(float(max_rating))
    steps = (rating - lo) * 2
    return (rating >= lo) & (rating <= hi) & (steps == F.floor(steps))


def _last_entries(parsed: DataFrame) -> DataFrame:
    """Per (submission, item), the readable entry with the largest seq."""
    readable = parsed.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    return (
        readable.groupBy("submission_id", "item_id")
        .agg(F.max(F.struct("seq", "rating", "user_id")).alias("last"))
        .select("submission_id", "last.user_id", "item_id", "last.rating", "last.seq")
    )


def clean_new_ratings(submitted: DataFrame, min_rating: float, max_rating: float) -> DataFrame:
    """Valid new ratings: each item's last choice per submission, unrated dropped.

    The scale is that of the base ratings; values must lie on it in half-point
    steps from its minimum.  Resent copies of a submission collapse in the
    per-(submission, item) aggregate.
    """
    last = _last_entries(parsed_entries(submitted))
    return last.where((F.col("rating") != 0.0) & on_scale(F.col("rating"), min_rating, max_rating)).select(
        "submission_id", "user_id", "item_id", "rating"
    )


def dropped_entries(submitted: DataFrame, min_rating: float, max_rating: float) -> DataFrame:
    """Form entries that do not become ratings, with the reason."""
    parsed = parsed_entries(submitted)
    unreadable = parsed.where(F.col("item_id").isNull() | F.col("rating").isNull()).select(
        "submission_id",
        "user_id",
        "seq",
        "item_text",
        "rating_text",
        F.when(F.col("item_id").isNull(), "item_id").otherwise("rating").alias("reason"),
    )
    readable = parsed.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    last = _last_entries(parsed).select("submission_id", "item_id", F.col("seq").alias("last_seq"))
    judged = (
        readable.join(last, ["submission_id", "item_id"])
        .select(
            "submission_id",
            "user_id",
            "seq",
            "item_text",
            "rating_text",
            F.when(F.col("seq") < F.col("last_seq"), "superseded")
            .when(F.col("rating") == 0.0, "unrated")
            .when(~on_scale(F.col("rating"), min_rating, max_rating), "off_scale")
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    return unreadable.unionByName(judged)


def add_ratings(base: DataFrame, added: DataFrame) -> DataFrame:
    """The working set: base ratings followed by added ratings (UNION ALL)."""
    return base.select(*RATING_COLS).unionByName(
        added.select(
            F.col("user_id").cast("long"), F.col("item_id").cast("long"), F.col("rating").cast("double")
        )
    )


def reset_ratings(working: DataFrame, added_users: DataFrame) -> DataFrame:
    """Drop every row of an added user, returning the base ratings."""
    return working.join(added_users.select("user_id").distinct(), "user_id", "left_anti")


def next_user_id(base: DataFrame) -> DataFrame:
    """One row: one more than the largest user id."""
    return base.agg((F.max("user_id") + 1).alias("next_user_id"))


def user_ratings(base: DataFrame, items: DataFrame, user_text: str) -> DataFrame:
    """One user's ratings with item names; the id may arrive as padded text."""
    text = user_text.strip()
    try:
        user = int(text) if text.lstrip("+-").isdecimal() else int(number) if (number := float(text)).is_integer() else None
    except ValueError:
        user = None
    if user is None:
        return base.limit(0).select("item_id", F.lit(None).cast("string").alias("name"), "rating")
    mine = base.where(F.col("user_id") == F.lit(user))
    return attach_items(mine, items).select("item_id", "name", "rating")


def inline_items(entries: DataFrame) -> DataFrame:
    """Item table from rows that carry the name beside the rating.

    One row per readable item id, the least by (item_name, genres), nulls last.
    """
    key = F.struct(
        F.col("item_name").isNull().alias("n_null"),
        F.col("item_name").alias("name"),
        F.col("genres").isNull().alias("g_null"),
        F.col("genres").alias("genres"),
    )
    return (
        entries.select(parse_integral(F.col("item_id")).alias("item_id"), "item_name", "genres")
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.min(key).alias("m"))
        .select("item_id", "m.name", "m.genres")
    )


# --- copying a user ---------------------------------------------------------


def distinct_picks(picks: DataFrame) -> DataFrame:
    """One row per (request, item): a double click counts once."""
    return picks.select("request_id", "source_user_id", "clone_user_id", "item_id").distinct()


def clone_user(base: DataFrame, picks: DataFrame) -> DataFrame:
    """Copy the source's ratings on picked items to the clone, per request.

    A repeated source pair yields a row per repeat; picks the source never
    rated yield nothing.  The join key is (source user, item), so the hot
    guest account spreads over its items instead of one task.
    """
    p = distinct_picks(picks).withColumnRenamed("source_user_id", "user_id")
    return base.join(p, ["user_id", "item_id"]).select(
        "request_id", F.col("clone_user_id").alias("user_id"), "item_id", "rating"
    )


def one_copy_requests(picks: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The picks of requests with one (source, clone) pair, as nearly all have, and those of the others if there are any."""
    copies = picks.select("request_id", "source_user_id", "clone_user_id").distinct().groupBy("request_id").count()
    several = copies.where(F.col("count") > 1).select(F.col("request_id").alias("of"))
    if several.isEmpty():
        return picks, None
    same = F.col("request_id").eqNullSafe(F.col("of"))
    return picks.join(several, same, "left_anti"), picks.join(several, same, "left_semi")


def holdout_pairs(base: DataFrame, picks: DataFrame, details: DataFrame | None = None, by_copy: bool = False,
                  pairs_per_block: int = 10_000) -> DataFrame:
    """Per (request, source, clone), the source's distinct (item, rating) pairs on items the request did not pick.

    A request normally has one source and one clone; should an id carry
    several, each (source, clone) pair of it is evaluated on its own, and with
    ``by_copy`` only its own picks count.  ``details`` adds columns by ``item_id``.

    Many requests may copy the same busy user.  The users' pairs are held in
    blocks, each block meets the requests for its user once, and the rows are
    written out there, so they are never moved.
    """
    copy = ["request_id", "user_id", "clone_user_id"]
    picks = picks.withColumnRenamed("source_user_id", "user_id").select(*copy, "item_id").distinct()
    copies = picks.select(*copy).distinct()
    pairs = base.select("user_id", "item_id", "rating").join(copies.select("user_id").distinct(), "user_id", "left_semi").distinct()
    pairs = written(pairs if details is None else pairs.join(details, "item_id", "left"), "rated-pairs")
    sizes = pairs.groupBy("user_id").agg(F.count("*").alias("n"))
    n_rows = copies.join(sizes, "user_id").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_tasks = tasks_for(base.sparkSession, n_rows)

    # No more users can be above the limit than there are blocks of pairs, which bounds this table.
    busy = F.broadcast(sizes.where(F.col("n") > pairs_per_block).select("user_id", F.ceil(F.col("n") / pairs_per_block).alias("n_blocks")))
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block = F.pmod(F.xxhash64("item_id"), n_blocks).alias("block")
    blocks = pairs.join(busy, "user_id", "left").groupBy("user_id", block).agg(
        F.collect_list(F.struct(*(c for c in pairs.columns if c != "user_id"))).alias("held"))

    picked = picks if by_copy else copies.join(picks.select("request_id", "item_id").distinct(), "request_id")
    every = copies.join(busy, "user_id", "left").select(
        *copy, F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"), F.lit(None).cast("long").alias("item_id"))
    asked = every.unionByName(picked.join(busy, "user_id", "left").select(*copy, block, "item_id")).groupBy(*copy, "block").agg(
        F.collect_set("item_id").alias("picked")).groupBy("user_id", "block").agg(
        F.collect_list(F.struct("request_id", "clone_user_id", "picked")).alias("requests"))

    met = blocks.repartition(n_tasks, "user_id", "block").join(asked.repartition(n_tasks, "user_id", "block").hint("merge"), ["user_id", "block"])
    left = F.when(F.size("r.picked") == 0, F.col("held")).otherwise(F.filter("held", lambda h: ~F.array_contains("r.picked", h["item_id"])))
    return met.select("user_id", "held", F.explode("requests").alias("r")).select(
        "r.request_id", "user_id", "r.clone_user_id", F.explode(left).alias("p")).select(*copy, "p.*")


def holdout_items(base: DataFrame, picks: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Per request, the distinct (item, rating) pairs its source rated on unpicked items."""
    names = None if items is None else items.select("item_id", F.col("title").alias("name"))
    columns = ["request_id", "item_id", *([] if items is None else ["name"]), "rating"]
    one, several = one_copy_requests(picks)
    out = holdout_pairs(base, one, names).select(*columns)
    return out if several is None else out.unionByName(holdout_pairs(base, several, names).select(*columns).distinct())
