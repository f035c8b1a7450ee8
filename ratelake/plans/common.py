"""Inputs shared by the jobs, and the SQL that defines them.

Each job in ``plans`` reads a data folder holding the Parquet tables, builds
its answer as one lazy DataFrame and returns it.  The SQL constants state the
same definitions for a plain SQL engine with the tables registered as views;
the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import prepare
from ratelake.sources.tables import ITEM_META, RATINGS, SUBMITTED_RATINGS, read_table

# Base ratings and the one-row-per-item catalog, as SQL common table expressions.
BASE_CTE = """base AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)"""

ITEMS_CTE = """items AS (
  SELECT item_id, title, genres, release_year FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id
      ORDER BY title ASC NULLS LAST, genres ASC NULLS LAST, release_year ASC NULLS LAST) AS rn
    FROM item_meta WHERE item_id IS NOT NULL)
  WHERE rn = 1
)"""

SCALE_CTE = """scale AS (SELECT min(rating) AS min_rating, max(rating) AS max_rating FROM base)"""

# Valid new ratings from the web form: readable values, last seq per item, on scale.
KEPT_CTE = """parsed AS (
  SELECT submission_id, user_id, seq,
         CASE WHEN try_cast(trim(item_id) AS DOUBLE) = floor(try_cast(trim(item_id) AS DOUBLE))
              AND NOT isnan(try_cast(trim(item_id) AS DOUBLE))
              AND NOT isinf(try_cast(trim(item_id) AS DOUBLE))
              THEN CAST(try_cast(trim(item_id) AS DOUBLE) AS BIGINT) END AS item_id,
         CASE WHEN NOT isnan(try_cast(trim(rating) AS DOUBLE)) AND NOT isinf(try_cast(trim(rating) AS DOUBLE))
              THEN try_cast(trim(rating) AS DOUBLE) END AS rating
  FROM submitted_ratings
), last_entry AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY submission_id, item_id ORDER BY seq DESC) AS rn
    FROM parsed WHERE item_id IS NOT NULL AND rating IS NOT NULL)
  WHERE rn = 1
), kept AS (
  SELECT submission_id, user_id, item_id, rating FROM last_entry, scale
  WHERE rating <> 0.0 AND rating BETWEEN min_rating AND max_rating
    AND (rating - min_rating) * 2 = floor((rating - min_rating) * 2)
)"""

WORKING_CTE = """working AS (
  SELECT user_id, item_id, rating FROM base
  UNION ALL SELECT user_id, item_id, rating FROM kept
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def load_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS)


def load_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base ratings of a data folder."""
    return prepare.base_ratings(load_raw_ratings(spark, data_dir))


def load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen metadata row per item."""
    return prepare.chosen_items(read_table(spark, data_dir, ITEM_META))


def load_kept(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> tuple[DataFrame, float, float]:
    """Valid new ratings of the web form, with the base scale they were checked on."""
    base = base if base is not None else load_base(spark, data_dir)
    lo, hi = prepare.scale_values(base)
    kept = prepare.clean_new_ratings(read_table(spark, data_dir, SUBMITTED_RATINGS), lo, hi)
    return kept, lo, hi


def als_ctes(train: str, epochs: int = 10, reg_i: float = 10, reg_u: float = 15) -> str:
    """Bias ALS unrolled into SQL common table expressions over the view ``train``.

    Defines ``als_mu(mu)``, ``als_items(item_id, bias)`` and ``als_users(user_id, bias)``.
    """
    parts = [f"als_mu AS (SELECT avg(rating) AS mu FROM {train})"]
    prev = None
    for k in range(1, epochs + 1):
        if prev is None:
            parts.append(
                f"bi{k} AS (SELECT item_id, sum(rating - mu) / ({reg_i} + count(*)) AS bias "
                f"FROM {train}, als_mu GROUP BY item_id)"
            )
        else:
            parts.append(
                f"bi{k} AS (SELECT t.item_id, sum(t.rating - mu - u.bias) / ({reg_i} + count(*)) AS bias "
                f"FROM {train} t JOIN {prev} u ON t.user_id = u.user_id, als_mu GROUP BY t.item_id)"
            )
        parts.append(
            f"bu{k} AS (SELECT t.user_id, sum(t.rating - mu - i.bias) / ({reg_u} + count(*)) AS bias "
            f"FROM {train} t JOIN bi{k} i ON t.item_id = i.item_id, als_mu GROUP BY t.user_id)"
        )
        prev = f"bu{k}"
    parts.append(f"als_items AS (SELECT item_id, bias FROM bi{epochs})")
    parts.append(f"als_users AS (SELECT user_id, bias FROM bu{epochs})")
    return ",\n".join(parts)


def score_sql(user: str, item: str) -> str:
    """SQL expression of a clipped, rounded bias-model score; needs als_mu and scale in scope."""
    return (
        f"round(least(greatest((SELECT mu FROM als_mu) + coalesce({user}, 0) + coalesce({item}, 0), "
        f"(SELECT min_rating FROM scale)), (SELECT max_rating FROM scale)), 6)"
    )
