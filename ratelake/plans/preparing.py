"""Preparation jobs: the enriched rating set, new users' ratings and user copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import prepare
from ratelake.plans.common import (
    BASE_CTE,
    ITEMS_CTE,
    KEPT_CTE,
    SCALE_CTE,
    load_base,
    load_items,
    load_kept,
    with_ctes,
)
from ratelake.sources.tables import COPY_PICKS, SUBMITTED_RATINGS, read_table


def attach_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base rating with its item's name and genre string (null when unknown)."""
    return prepare.attach_items(load_base(spark, data_dir), load_items(spark, data_dir))


ATTACH_ITEMS_SQL = with_ctes(BASE_CTE, ITEMS_CTE) + """SELECT b.user_id, b.item_id, b.rating,
  i.title AS name, i.genres AS genre FROM base b LEFT JOIN items i USING (item_id)"""


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base ratings with name and genre token list: the set later jobs read."""
    return prepare.enriched_ratings(load_base(spark, data_dir), load_items(spark, data_dir))


ENRICHED_SQL = with_ctes(BASE_CTE, ITEMS_CTE) + """SELECT b.user_id, b.item_id, b.rating, i.title AS name,
  CASE WHEN i.genres IS NULL THEN NULL ELSE string_split(i.genres, '|') END AS genres
FROM base b LEFT JOIN items i USING (item_id)"""


def clean_new_ratings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Valid new ratings from the web form: last choice per item, unrated and invalid dropped.

    Entries that do not become ratings are stored with their reason.
    """
    from ratelake.session import fresh_folder

    root = root or fresh_folder(spark, "form")
    base = load_base(spark, data_dir)
    kept, lo, hi = load_kept(spark, data_dir, base)
    prepare.dropped_entries(read_table(spark, data_dir, SUBMITTED_RATINGS), lo, hi).write.mode(
        "overwrite").parquet(f"{root}/form/dropped")
    return kept


_KEPT = with_ctes(BASE_CTE, SCALE_CTE, KEPT_CTE)

CLEAN_NEW_RATINGS_SQL = _KEPT + "SELECT submission_id, user_id, item_id, rating FROM kept"


def dropped_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form entries that did not become ratings, with the reason."""
    base = load_base(spark, data_dir)
    lo, hi = prepare.scale_values(base)
    return prepare.dropped_entries(read_table(spark, data_dir, SUBMITTED_RATINGS), lo, hi)


def add_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working set: base ratings plus every kept form rating, nothing replaced."""
    base = load_base(spark, data_dir)
    kept, _, _ = load_kept(spark, data_dir, base)
    return prepare.add_ratings(base, kept)


ADD_RATINGS_SQL = _KEPT + """SELECT user_id, item_id, rating FROM base
UNION ALL SELECT user_id, item_id, rating FROM kept"""


def reset_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working set with every added user's rows removed again."""
    base = load_base(spark, data_dir)
    kept, _, _ = load_kept(spark, data_dir, base)
    working = prepare.add_ratings(base, kept)
    added_users = read_table(spark, data_dir, SUBMITTED_RATINGS).select("user_id")
    return prepare.reset_ratings(working, added_users)


RESET_RATINGS_SQL = with_ctes(BASE_CTE) + "SELECT user_id, item_id, rating FROM base"


def clone_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every copy request, the source's ratings on the picked items under the clone's id."""
    return prepare.clone_user(load_base(spark, data_dir), read_table(spark, data_dir, COPY_PICKS))


CLONE_USER_SQL = with_ctes(BASE_CTE) + """, picks AS (
  SELECT DISTINCT request_id, source_user_id, clone_user_id, item_id FROM copy_picks)
SELECT p.request_id, p.clone_user_id AS user_id, b.item_id, b.rating
FROM base b JOIN picks p ON b.user_id = p.source_user_id AND b.item_id = p.item_id"""


def holdout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per copy request, the source's rated items that were not copied, with name and rating."""
    return prepare.holdout_items(
        load_base(spark, data_dir), read_table(spark, data_dir, COPY_PICKS), load_items(spark, data_dir)
    )


HOLDOUT_ITEMS_SQL = with_ctes(BASE_CTE, ITEMS_CTE) + """, req AS (
  SELECT DISTINCT request_id, source_user_id FROM copy_picks),
src AS (SELECT DISTINCT r.request_id, b.item_id, b.rating FROM base b JOIN req r ON b.user_id = r.source_user_id)
SELECT s.request_id, s.item_id, i.title AS name, s.rating FROM src s LEFT JOIN items i USING (item_id)
WHERE NOT EXISTS (SELECT 1 FROM copy_picks p WHERE p.request_id = s.request_id AND p.item_id = s.item_id)"""


def inline_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """An item table from rows that carry names beside the ratings (the form entries)."""
    return prepare.inline_items(read_table(spark, data_dir, SUBMITTED_RATINGS))


INLINE_ITEMS_SQL = """WITH e AS (
  SELECT CASE WHEN try_cast(trim(item_id) AS DOUBLE) = floor(try_cast(trim(item_id) AS DOUBLE))
              AND NOT isinf(try_cast(trim(item_id) AS DOUBLE))
         THEN CAST(try_cast(trim(item_id) AS DOUBLE) AS BIGINT) END AS item_id, item_name, genres
  FROM submitted_ratings)
SELECT item_id, name, genres FROM (
  SELECT item_id, item_name AS name, genres,
    row_number() OVER (PARTITION BY item_id ORDER BY item_name ASC NULLS LAST, genres ASC NULLS LAST) AS rn
  FROM e WHERE item_id IS NOT NULL) WHERE rn = 1"""


def user_ratings(spark: SparkSession, data_dir: str, user: str = " 0 ") -> DataFrame:
    """One user's ratings with item names; the id may be given as padded text.

    The default asks for the shared guest account, whose ratings are the
    largest single group in the log.
    """
    return prepare.user_ratings(load_base(spark, data_dir), load_items(spark, data_dir), user)


USER_RATINGS_SQL = with_ctes(BASE_CTE, ITEMS_CTE) + """SELECT b.item_id, i.title AS name, b.rating
FROM base b LEFT JOIN items i USING (item_id) WHERE b.user_id = 0"""


def dedupe_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids whose metadata had two or more distinct rows."""
    from ratelake.sources.tables import ITEM_META

    return prepare.conflicting_item_ids(read_table(spark, data_dir, ITEM_META))
