"""Profiling jobs: what a rating set looks like before any model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators import core, prepare, profile
from ratelake.plans.common import BASE_CTE, ITEMS_CTE, load_base, load_items, load_raw_ratings, with_ctes
from ratelake.session import fresh_folder
from ratelake.sources.tables import ITEM_META, read_table

_BASE = with_ctes(BASE_CTE)
_BASE_ITEMS = with_ctes(BASE_CTE, ITEMS_CTE)

# Degree buckets as a SQL table: (bucket, lo, hi).
_BUCKETS_SQL = """buckets(bucket, lo, hi) AS (VALUES (0,1,2),(1,3,3),(2,4,6),(3,7,10),(4,11,15),(5,16,30),
  (6,31,50),(7,51,60),(8,61,100),(9,101,200),(10,201,500),(11,501,NULL))"""


def canonical_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ratings log reduced to valid (user_id, item_id, rating) triples."""
    return load_base(spark, data_dir)


CANONICAL_RATINGS_SQL = _BASE + "SELECT user_id, item_id, rating FROM base"


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings rows that cannot enter the rating set, with the reason."""
    return prepare.rejected_ratings(load_raw_ratings(spark, data_dir))


REJECTED_RATINGS_SQL = """SELECT *, CASE WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'item_id'
  ELSE 'rating' END AS reason
FROM ratings WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR isnan(rating)"""


def rating_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest rating observed."""
    return prepare.rating_scale(load_base(spark, data_dir))


RATING_SCALE_SQL = _BASE + "SELECT min(rating) AS min_rating, max(rating) AS max_rating FROM base"


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """How filled the user-item matrix is, with the counts behind it."""
    return profile.density(load_base(spark, data_dir))


DENSITY_SQL = _BASE + """SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  count(DISTINCT item_id) AS n_items,
  round(100.0 * count(*) / (CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT item_id)), 2) AS density_pct
FROM base"""


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per rating value."""
    return profile.rating_counts(load_base(spark, data_dir))


RATING_COUNTS_SQL = _BASE + "SELECT rating, count(*) AS n FROM base GROUP BY rating"


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user."""
    return profile.degrees(load_base(spark, data_dir), "user_id")


USER_DEGREES_SQL = _BASE + "SELECT user_id, count(*) AS degree FROM base GROUP BY user_id"


def item_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item."""
    return profile.degrees(load_base(spark, data_dir), "item_id")


ITEM_DEGREES_SQL = _BASE + "SELECT item_id, count(*) AS degree FROM base GROUP BY item_id"


def user_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at each exact number of ratings."""
    return profile.degree_distribution(load_base(spark, data_dir), "user_id", "n_users")


USER_DEGREE_DISTRIBUTION_SQL = _BASE + """SELECT degree, count(*) AS n_users
FROM (SELECT user_id, count(*) AS degree FROM base GROUP BY user_id) GROUP BY degree"""


def item_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items at each exact number of ratings."""
    return profile.degree_distribution(load_base(spark, data_dir), "item_id", "n_items")


ITEM_DEGREE_DISTRIBUTION_SQL = _BASE + """SELECT degree, count(*) AS n_items
FROM (SELECT item_id, count(*) AS degree FROM base GROUP BY item_id) GROUP BY degree"""


def user_degree_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in each of the 12 activity buckets, empty buckets included."""
    return profile.degree_buckets(spark, load_base(spark, data_dir), "user_id", "n_users")


def _bucket_sql(key: str, count_name: str) -> str:
    return with_ctes(BASE_CTE, _BUCKETS_SQL) + f"""SELECT b.bucket, b.lo, b.hi, count(d.{key}) AS {count_name}
FROM buckets b LEFT JOIN (SELECT {key}, count(*) AS degree FROM base GROUP BY {key}) d
  ON d.degree >= b.lo AND (b.hi IS NULL OR d.degree <= b.hi)
GROUP BY b.bucket, b.lo, b.hi"""


USER_DEGREE_BUCKETS_SQL = _bucket_sql("user_id", "n_users")


def item_degree_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in each of the 12 popularity buckets, empty buckets included."""
    return profile.degree_buckets(spark, load_base(spark, data_dir), "item_id", "n_items")


ITEM_DEGREE_BUCKETS_SQL = _bucket_sql("item_id", "n_items")


def degree_bucket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bucket's share of all users and of all items, in percent."""
    return profile.degree_bucket_shares(spark, load_base(spark, data_dir))


DEGREE_BUCKET_SHARES_SQL = with_ctes(BASE_CTE, _BUCKETS_SQL) + """, per_side AS (
  SELECT 'user' AS side, b.bucket, count(d.k) AS n FROM buckets b LEFT JOIN
    (SELECT user_id AS k, count(*) AS degree FROM base GROUP BY user_id) d
    ON d.degree >= b.lo AND (b.hi IS NULL OR d.degree <= b.hi) GROUP BY b.bucket
  UNION ALL
  SELECT 'item' AS side, b.bucket, count(d.k) AS n FROM buckets b LEFT JOIN
    (SELECT item_id AS k, count(*) AS degree FROM base GROUP BY item_id) d
    ON d.degree >= b.lo AND (b.hi IS NULL OR d.degree <= b.hi) GROUP BY b.bucket)
SELECT side, bucket, n, round(100.0 * n / sum(n) OVER (PARTITION BY side), 2) AS share_pct FROM per_side"""


def representative_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per threshold 10..90, the most active user with fewer ratings than it."""
    return profile.representative_users(load_base(spark, data_dir))


REPRESENTATIVE_USERS_SQL = _BASE + """, deg AS (SELECT user_id, count(*) AS degree FROM base GROUP BY user_id),
th AS (SELECT unnest(range(10, 100, 10)) AS threshold)
SELECT threshold, user_id, degree FROM (
  SELECT CAST(th.threshold AS INTEGER) AS threshold, deg.user_id, deg.degree,
         row_number() OVER (PARTITION BY th.threshold ORDER BY deg.degree DESC, deg.user_id) AS rn
  FROM th JOIN deg ON deg.degree < th.threshold)
WHERE rn = 1"""


def next_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id a new user gets: one more than the largest user id."""
    return prepare.next_user_id(load_base(spark, data_dir))


NEXT_USER_ID_SQL = _BASE + "SELECT max(user_id) + 1 AS next_user_id FROM base"


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item pairs rated more than once and how their values differ."""
    return profile.repeated_pairs(load_base(spark, data_dir))


REPEATED_PAIRS_SQL = _BASE + """SELECT user_id, item_id, count(*) AS n, count(DISTINCT rating) AS n_values,
  min(rating) AS min_rating, max(rating) AS max_rating
FROM base GROUP BY user_id, item_id HAVING count(*) >= 2"""


def core_ratings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Base ratings of users and items that keep more than ``k`` ratings among themselves."""
    return core.core_ratings(load_base(spark, data_dir), k)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the item metadata covers the rated items, in one row."""
    return profile.catalog_coverage(load_base(spark, data_dir), read_table(spark, data_dir, ITEM_META))


CATALOG_COVERAGE_SQL = _BASE + """, meta AS (
  SELECT item_id, count(DISTINCT (title, genres, release_year, added_at)) AS n_rows,
         max(CASE WHEN genres IS NOT NULL THEN 1 ELSE 0 END) AS has_genre
  FROM item_meta WHERE item_id IS NOT NULL GROUP BY item_id),
rated AS (SELECT item_id, count(*) AS n FROM base GROUP BY item_id)
SELECT
  CAST(coalesce((SELECT sum(n) FROM rated WHERE item_id NOT IN (SELECT item_id FROM meta)), 0) AS BIGINT)
    AS ratings_without_item,
  (SELECT count(*) FROM rated WHERE item_id NOT IN (SELECT item_id FROM meta)) AS items_without_row,
  (SELECT count(*) FROM meta WHERE item_id NOT IN (SELECT item_id FROM rated)) AS unrated_catalog_items,
  (SELECT count(*) FROM meta WHERE n_rows >= 2) AS conflicting_items,
  (SELECT count(*) FROM meta WHERE has_genre = 0) AS null_genre_items"""


def dedupe_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exactly one metadata row per item, chosen deterministically.

    The ids that had conflicting rows are stored beside the chosen rows.
    """
    root = root or fresh_folder(spark, "catalog")
    meta = read_table(spark, data_dir, ITEM_META)
    prepare.conflicting_item_ids(meta).write.mode("overwrite").parquet(f"{root}/catalog/conflicting_ids")
    prepare.chosen_items(meta).write.mode("overwrite").parquet(f"{root}/catalog/items")
    return spark.read.parquet(f"{root}/catalog/items")


DEDUPE_CATALOG_SQL = with_ctes(ITEMS_CTE) + "SELECT item_id, title, genres, release_year FROM items"


def genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens of the catalog with the number of items carrying each."""
    return profile.genre_token_counts(load_items(spark, data_dir))


GENRE_TOKENS_SQL = with_ctes(ITEMS_CTE) + """SELECT genre, count(DISTINCT item_id) AS n_items FROM (
  SELECT item_id, unnest(CASE WHEN genres IS NULL THEN ['No genre'] ELSE string_split(genres, '|') END) AS genre
  FROM items) GROUP BY genre"""


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with more than 5 ratings and a name and genres, offered to new users."""
    return profile.popular_items(load_base(spark, data_dir), load_items(spark, data_dir))


POPULAR_ITEMS_SQL = _BASE_ITEMS + """SELECT d.item_id, i.title AS name, i.genres, d.n AS n_ratings
FROM (SELECT item_id, count(*) AS n FROM base GROUP BY item_id) d JOIN items i USING (item_id)
WHERE d.n > 5 AND i.title IS NOT NULL AND i.genres IS NOT NULL"""


def sample_items(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 5) -> DataFrame:
    """A seeded sample of up to 100 eligible items, with the rating scale."""
    base = load_base(spark, data_dir)
    eligible = profile.popular_items(base, load_items(spark, data_dir))
    picked = profile.sample_items(eligible, n, seed)
    return picked.crossJoin(F.broadcast(prepare.rating_scale(base))).select(
        "item_id", "name", "genres", "min_rating", "max_rating"
    )


SAMPLE_ITEMS_SQL = _BASE_ITEMS + """, eligible AS (
  SELECT d.item_id, i.title AS name, i.genres
  FROM (SELECT item_id, count(*) AS n FROM base GROUP BY item_id) d JOIN items i USING (item_id)
  WHERE d.n > 5 AND i.title IS NOT NULL AND i.genres IS NOT NULL)
SELECT item_id, name, genres, (SELECT min(rating) FROM base) AS min_rating, (SELECT max(rating) FROM base) AS max_rating
FROM eligible
ORDER BY ('0x' || substr(md5(concat_ws(':', 5, item_id)), 1, 8))::BIGINT, item_id
LIMIT 100"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with dense, zero-based user and item indices."""
    return profile.interaction_matrix(load_base(spark, data_dir))


INTERACTION_MATRIX_SQL = _BASE + """SELECT u.user_idx, i.item_idx, b.rating FROM base b
JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM base)) u
  USING (user_id)
JOIN (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_idx FROM (SELECT DISTINCT item_id FROM base)) i
  USING (item_id)"""


def occupancy_grid(spark: SparkSession, data_dir: str, grid: int = 100) -> DataFrame:
    """Rating counts on a 100 x 100 grid over the dense index ranges."""
    return profile.occupancy_grid(spark, load_base(spark, data_dir), grid)


OCCUPANCY_GRID_SQL = _BASE + """, u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx,
  count(*) OVER () AS n FROM (SELECT DISTINCT user_id FROM base)),
i AS (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS idx,
  count(*) OVER () AS n FROM (SELECT DISTINCT item_id FROM base)),
c AS (SELECT CAST(floor(u.idx * 100 / u.n) AS INTEGER) AS row_cell, CAST(floor(i.idx * 100 / i.n) AS INTEGER) AS col_cell,
  count(*) AS n FROM base JOIN u USING (user_id) JOIN i USING (item_id) GROUP BY ALL),
cells AS (SELECT CAST(r AS INTEGER) AS row_cell, CAST(cc AS INTEGER) AS col_cell FROM range(100) t(r), range(100) s(cc))
SELECT cells.row_cell, cells.col_cell, coalesce(c.n, 0) AS n FROM cells LEFT JOIN c USING (row_cell, col_cell)"""


def profile_dataset(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Counts, distinct pairs, rating range and density of a rating set, in one row.

    The distributions behind it are stored first (ratings per value, user and
    item degree distributions, both sides' bucket counts with shares); the
    one-row summary is then read off those small stored tables, so the
    ratings are scanned once per distribution plus once for distinct pairs.
    """
    root = root or fresh_folder(spark, "profile")
    base = load_base(spark, data_dir)
    out = f"{root}/profile"
    profile.rating_counts(base).write.mode("overwrite").parquet(f"{out}/rating_counts")
    profile.degree_distribution(base, "user_id", "n_users").write.mode("overwrite").parquet(
        f"{out}/user_degree_distribution")
    profile.degree_distribution(base, "item_id", "n_items").write.mode("overwrite").parquet(
        f"{out}/item_degree_distribution")
    counts = spark.read.parquet(f"{out}/rating_counts")
    users = spark.read.parquet(f"{out}/user_degree_distribution")
    items = spark.read.parquet(f"{out}/item_degree_distribution")
    profile.bucket_shares_from_distributions(spark, users, items).write.mode("overwrite").parquet(
        f"{out}/bucket_shares")
    n_pairs = base.select("user_id", "item_id").distinct().agg(F.count(F.lit(1)).alias("n_pairs"))
    summary = counts.agg(
        F.sum("n").cast("long").alias("n_ratings"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ).crossJoin(users.agg(F.sum("n_users").cast("long").alias("n_users"))).crossJoin(
        items.agg(F.sum("n_items").cast("long").alias("n_items"))).crossJoin(n_pairs)
    return summary.select(
        "n_ratings", "n_users", "n_items", "n_pairs", "min_rating", "max_rating",
        F.round(F.try_divide(F.col("n_ratings") * 100.0, F.col("n_users").cast("double") * F.col("n_items")), 2)
        .alias("density_pct"),
    )


PROFILE_DATASET_SQL = _BASE + """SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_pairs,
  min(rating) AS min_rating, max(rating) AS max_rating,
  round(100.0 * count(*) / (CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT item_id)), 2) AS density_pct
FROM base"""


def approx_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, items and density estimated with distinct-count sketches."""
    return profile.approx_density(load_base(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, approximate median and max degree per side."""
    return profile.approx_degree_quantiles(load_base(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most-rated items with their rating counts."""
    return profile.top_items(load_base(spark, data_dir), k)
