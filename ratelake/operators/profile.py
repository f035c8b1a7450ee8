"""Profiling a rating set: counts, degrees, buckets, density and coverage.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key (the guest account, a site-wide hit) is collapsed inside each task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.functions.expressions import NO_GENRE, bucket_table, degree_bucket, portable_hash, split_literal
from ratelake.models.model import maybe_broadcast
from ratelake.operators.indexing import dense_index


def degrees(base: DataFrame, key: str) -> DataFrame:
    """Ratings per key (repeats counted): (key, degree)."""
    return base.groupBy(key).agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(base: DataFrame, key: str, count_name: str) -> DataFrame:
    """Number of keys at each exact degree."""
    return degrees(base, key).groupBy("degree").agg(F.count(F.lit(1)).alias(count_name))


def degree_buckets(spark: SparkSession, base: DataFrame, key: str, count_name: str) -> DataFrame:
    """Keys per degree bucket; all 12 buckets, empty ones as 0."""
    counts = (
        degrees(base, key)
        .groupBy(degree_bucket(F.col("degree")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return (
        bucket_table(spark)
        .join(F.broadcast(counts), "bucket", "left")
        .select("bucket", "lo", "hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))
    )


def degree_bucket_shares(spark: SparkSession, base: DataFrame) -> DataFrame:
    """Each bucket's count and percentage of all users and of all items."""
    users = degree_buckets(spark, base, "user_id", "n").select(F.lit("user").alias("side"), "bucket", "n")
    items = degree_buckets(spark, base, "item_id", "n").select(F.lit("item").alias("side"), "bucket", "n")
    both = users.unionByName(items)
    total = F.sum("n").over(Window.partitionBy("side"))
    return both.select(
        "side", "bucket", "n", F.round(F.try_divide(F.col("n") * 100.0, total), 2).alias("share_pct")
    )


def bucket_shares_from_distributions(spark: SparkSession, users: DataFrame, items: DataFrame) -> DataFrame:
    """Bucket counts and shares of both sides from (degree, n_users) and (degree, n_items)."""

    def side(dist: DataFrame, count_col: str, name: str) -> DataFrame:
        per = dist.groupBy(degree_bucket(F.col("degree")).alias("bucket")).agg(F.sum(count_col).alias("n"))
        return bucket_table(spark).join(F.broadcast(per), "bucket", "left").select(
            F.lit(name).alias("side"), "bucket", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))

    both = side(users, "n_users", "user").unionByName(side(items, "n_items", "item"))
    total = F.sum("n").over(Window.partitionBy("side"))
    return both.select("side", "bucket", "n", F.round(F.try_divide(F.col("n") * 100.0, total), 2).alias("share_pct"))


def rating_counts(base: DataFrame) -> DataFrame:
    """Ratings per rating value."""
    return base.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def density(base: DataFrame) -> DataFrame:
    """Ratings, users, items and 100 * ratings / (users * items), in one row."""
    agg = base.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    return agg.select(
        "n_ratings",
        "n_users",
        "n_items",
        F.round(
            F.try_divide(F.col("n_ratings") * 100.0, F.col("n_users").cast("double") * F.col("n_items")), 2
        ).alias("density_pct"),
    )


def representative_users(base: DataFrame, thresholds=range(10, 100, 10)) -> DataFrame:
    """Per threshold, the most active user with strictly fewer ratings.

    Degrees below the top threshold collapse to one row per degree value (the
    smallest user id), at most ``max(thresholds)`` rows; each then fans out
    to the thresholds above it.  No join between users and thresholds.
    """
    ts = sorted(int(t) for t in thresholds)
    top = ts[-1]
    per_degree = (
        degrees(base, "user_id")
        .where(F.col("degree") < top)
        .groupBy("degree")
        .agg(F.min("user_id").alias("user_id"))
    )
    th = F.array(*[F.lit(t) for t in ts])
    fanned = per_degree.select(
        "degree", "user_id", F.explode(F.filter(th, lambda t: t > F.col("degree"))).alias("threshold")
    )
    best = fanned.groupBy("threshold").agg(F.max(F.struct("degree", (-F.col("user_id")).alias("neg"))).alias("b"))
    return best.select(
        F.col("threshold").cast("int"), (-F.col("b.neg")).alias("user_id"), F.col("b.degree").alias("degree")
    )


def repeated_pairs(base: DataFrame) -> DataFrame:
    """(user, item) pairs rated more than once and how their values differ."""
    return (
        base.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n") >= 2)
    )


def catalog_coverage(base: DataFrame, item_meta: DataFrame) -> DataFrame:
    """How well the metadata covers the rated items, in one row."""
    meta_ids = item_meta.where(F.col("item_id").isNotNull())
    per_meta = meta_ids.groupBy("item_id").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in item_meta.columns if c != "item_id"])).alias("n_rows"),
        F.max(F.col("genres").isNotNull().cast("int")).alias("has_genre"),
    )
    per_rated = base.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    both = per_rated.join(per_meta, "item_id", "full_outer")
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("n_rows").isNull(), F.col("n"))), F.lit(0)).alias("ratings_without_item"),
        F.count(F.when(F.col("n_rows").isNull(), 1)).alias("items_without_row"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("unrated_catalog_items"),
        F.count(F.when(F.col("n_rows") >= 2, 1)).alias("conflicting_items"),
        F.count(F.when(F.col("has_genre") == 0, 1)).alias("null_genre_items"),
    ).select(*[F.col(c).cast("long") for c in [
        "ratings_without_item", "items_without_row", "unrated_catalog_items", "conflicting_items", "null_genre_items"
    ]])


def genre_token_counts(items: DataFrame, sep: str = "|") -> DataFrame:
    """Distinct genre tokens of the catalog with the number of items carrying each."""
    tokens = F.when(F.col("genres").isNull(), F.array(F.lit(NO_GENRE))).otherwise(
        split_literal(F.col("genres"), sep)
    )
    return (
        items.select("item_id", F.explode(F.array_distinct(tokens)).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def popular_items(base: DataFrame, items: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Items with more than ``min_ratings`` ratings that have a name and genres."""
    counts = degrees(base, "item_id").where(F.col("degree") > min_ratings)
    named = items.where(F.col("title").isNotNull() & F.col("genres").isNotNull())
    return counts.join(named, "item_id").select(
        "item_id", F.col("title").alias("name"), "genres", F.col("degree").alias("n_ratings")
    )


def sample_items(eligible: DataFrame, n: int = 100, seed: int = 5) -> DataFrame:
    """A seeded sample of up to ``n`` eligible items (smallest portable hash).

    The limit is the feature: ``orderBy(...).limit(n)`` plans as a top-k that
    keeps ``n`` rows per task before one small merge.
    """
    return (
        eligible.withColumn("_h", portable_hash(seed, "item_id"))
        .orderBy("_h", "item_id")
        .limit(n)
        .drop("_h")
    )


def _indices(base: DataFrame) -> tuple[DataFrame, int, DataFrame, int]:
    users = dense_index(base.select("user_id").distinct(), "user_id", "user_idx")
    items = dense_index(base.select("item_id").distinct(), "item_id", "item_idx")
    return users, users.count(), items, items.count()


def interaction_matrix(base: DataFrame) -> DataFrame:
    """Ratings with zero-based dense user and item indices in sorted id order.

    Each index table is broadcast when its row count is under the limit;
    otherwise the join shuffles and adaptive execution splits hot ids.
    """
    users, n_users, items, n_items = _indices(base)
    return (
        base.join(maybe_broadcast(users, n_users), "user_id")
        .join(maybe_broadcast(items, n_items), "item_id")
        .select("user_idx", "item_idx", "rating")
    )


def occupancy_grid(spark: SparkSession, base: DataFrame, grid: int = 100) -> DataFrame:
    """Rating counts on a grid x grid partition of the dense index ranges.

    Each side's ids are indexed once; a rating's cell needs only its two
    indices and the two id counts.
    """
    users, n_users, items, n_items = _indices(base)
    g = F.lit(grid)
    cells_u = users.select("user_id", F.floor(F.col("user_idx") * g / F.lit(max(n_users, 1))).cast("int").alias("row_cell"))
    cells_i = items.select("item_id", F.floor(F.col("item_idx") * g / F.lit(max(n_items, 1))).cast("int").alias("col_cell"))
    counts = (
        base.join(maybe_broadcast(cells_u, n_users), "user_id")
        .join(maybe_broadcast(cells_i, n_items), "item_id")
        .groupBy("row_cell", "col_cell")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_cells = spark.range(grid * grid).select(
        (F.col("id") / grid).cast("int").alias("row_cell"), (F.col("id") % grid).cast("int").alias("col_cell")
    )
    return all_cells.join(counts, ["row_cell", "col_cell"], "left").select(
        "row_cell", "col_cell", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


# --- approximate profiles for very large rating sets -------------------------


def approx_density(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Ratings exactly, users and items by HyperLogLog++ (relative sd ``rsd``)."""
    agg = base.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
        F.approx_count_distinct("item_id", rsd).alias("n_items_est"),
    )
    return agg.select(
        "n_ratings",
        "n_users_est",
        "n_items_est",
        F.try_divide(F.col("n_ratings") * 100.0, F.col("n_users_est").cast("double") * F.col("n_items_est")).alias(
            "density_pct_est"
        ),
    )


def approx_degree_quantiles(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact min and max, approximate median degree per side (no full sort)."""

    def side(key: str, name: str) -> DataFrame:
        return degrees(base, key).agg(
            F.lit(name).alias("side"),
            F.min("degree").alias("min_degree"),
            F.percentile_approx("degree", 0.5, accuracy).alias("median_degree"),
            F.max("degree").alias("max_degree"),
        )

    return side("user_id", "user").unionByName(side("item_id", "item"))


def top_items(base: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-rated items with their counts.

    Counts come from one pass with map-side partial aggregation, so they are
    exact (never above the true degree); a top-k keeps ``k`` rows per task.
    """
    return (
        degrees(base, "item_id")
        .orderBy(F.desc("degree"), "item_id")
        .limit(k)
        .select("item_id", F.col("degree").alias("n_est"))
    )
