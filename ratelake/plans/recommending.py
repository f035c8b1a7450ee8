"""Fitting the bias model and recommending from it.

The standard model is bias ALS (10 epochs, regularisation 10 for items and 15
for users) on either the base ratings or the working set (base plus the new
users' form ratings).  Predictions are clipped to the base rating scale and
rounded to 6 decimals so that ranks and bins are stable across engines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.models.als import fit_als
from ratelake.models.model import RatingModel, parameter_rows, predict
from ratelake.operators import prepare, profile
from ratelake.operators import recommend as R
from ratelake.operators.score_counts import half_point_counts
from ratelake.plans.common import (
    BASE_CTE,
    ITEMS_CTE,
    KEPT_CTE,
    SCALE_CTE,
    WORKING_CTE,
    als_ctes,
    load_base,
    load_items,
    load_kept,
    score_sql,
    with_ctes,
)
from ratelake.session import fresh_folder, written
from ratelake.sources import store
from ratelake.sources.tables import COPY_PICKS, read_table


@dataclass
class Fitted:
    base: DataFrame
    training: DataFrame
    model: RatingModel
    kept: DataFrame | None = None


def fit_on_base(spark: SparkSession, data_dir: str, epochs: int = 10) -> Fitted:
    """Bias ALS on the base ratings, clipped to their scale.

    The scale is taken from the fit's own one-pass statistics of the same
    rows, so the ratings are not scanned an extra time for it.
    """
    base = load_base(spark, data_dir)
    model = fit_als(base, epochs=epochs)
    return Fitted(base, base, model)


def fit_on_working_set(spark: SparkSession, data_dir: str, epochs: int = 10) -> Fitted:
    """Bias ALS on base ratings plus the new users' valid form ratings."""
    base = load_base(spark, data_dir)
    kept, lo, hi = load_kept(spark, data_dir, base)
    kept = kept.checkpoint(eager=True)
    working = prepare.add_ratings(base, kept)
    model = fit_als(working, epochs=epochs, min_rating=lo, max_rating=hi)
    return Fitted(base, working, model, kept)


def default_users(base: DataFrame) -> DataFrame:
    """Users to recommend for when none are given: the representative users.

    One per activity threshold 10..90, so light and heavier users are both
    covered; derived from the ratings themselves.
    """
    return profile.representative_users(base).select("user_id").distinct()


# --- model parameters -------------------------------------------------------


def fit_baseline_als(spark: SparkSession, data_dir: str, epochs: int = 10) -> DataFrame:
    """User and item biases by alternating least squares: (side, id, bias, mu)."""
    return parameter_rows(fit_on_base(spark, data_dir, epochs).model)


_ALS_BASE = with_ctes(BASE_CTE, SCALE_CTE, als_ctes("base"))

FIT_BASELINE_ALS_SQL = _ALS_BASE + """SELECT 'user' AS side, user_id AS id, bias, (SELECT mu FROM als_mu) AS mu
FROM als_users UNION ALL
SELECT 'item' AS side, item_id AS id, bias, (SELECT mu FROM als_mu) AS mu FROM als_items"""


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the (user, item) pairs named in the copy picks, unknown ids included."""
    fitted = fit_on_base(spark, data_dir)
    pairs = read_table(spark, data_dir, COPY_PICKS).select(
        F.col("source_user_id").alias("user_id"), "item_id"
    ).distinct()
    return predict(fitted.model, pairs)


PREDICT_SQL = _ALS_BASE + f""", pairs AS (SELECT DISTINCT source_user_id AS user_id, item_id FROM copy_picks)
SELECT p.user_id, p.item_id, {score_sql('u.bias', 'i.bias')} AS prediction
FROM pairs p LEFT JOIN als_users u ON p.user_id = u.user_id LEFT JOIN als_items i ON p.item_id = i.item_id"""


# --- top-N ------------------------------------------------------------------


def store_outputs(root: str, model: RatingModel, scored: DataFrame, top: DataFrame) -> None:
    """Store scored candidates, the top-N and the score histogram under the model's algorithm.

    The histogram is computed from the stored candidates, so the scoring runs once.
    """
    spark = scored.sparkSession
    store.write_results(scored, root, "scored_candidates", model.alg)
    stored = store.read_results(spark, root, "scored_candidates", model.alg, "user_id bigint").drop("alg")
    store.write_results(top, root, "top_n", model.alg)
    store.write_results(R.prediction_histogram(stored), root, "score_histogram", model.alg)


def recommend(spark: SparkSession, data_dir: str, users: list[int] | None = None, n: int = 10,
              root: str | None = None) -> DataFrame:
    """Top-10 unrated items for a set of existing users (default: representative users).

    All scored candidates, the top 10 and the score histogram are stored
    under the algorithm.
    """
    root = root or fresh_folder(spark, "recommend")
    fitted = fit_on_base(spark, data_dir)
    targets = (
        spark.createDataFrame([(int(u),) for u in users], "user_id bigint") if users is not None
        else default_users(fitted.base)
    ).join(fitted.model.users.select("user_id"), "user_id", "left_semi")
    top = R.top_n_bias(fitted.model, targets, fitted.base, n).select("user_id", "rank", "item_id", "prediction")
    scored = R.score_unrated(fitted.model, fitted.base, targets)
    store_outputs(root, fitted.model, scored, top)
    return store.read_results(spark, root, "top_n", "als", "user_id bigint").drop("alg")


def _top_sql(targets_cte: str, train: str, select_extra: str = "", join_extra: str = "") -> str:
    return f""", targets AS ({targets_cte}),
cand AS (SELECT t.user_id, i.item_id FROM targets t JOIN als_users u ON t.user_id = u.user_id
  CROSS JOIN (SELECT DISTINCT item_id FROM {train}) i
  WHERE NOT EXISTS (SELECT 1 FROM {train} w WHERE w.user_id = t.user_id AND w.item_id = i.item_id)),
scored AS (SELECT c.user_id, c.item_id, {score_sql('u.bias', 'i.bias')} AS prediction
  FROM cand c LEFT JOIN als_users u ON c.user_id = u.user_id LEFT JOIN als_items i ON c.item_id = i.item_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS INTEGER) AS rank
  FROM scored)
SELECT r.user_id, r.rank, r.item_id{select_extra}, r.prediction FROM ranked r {join_extra} WHERE r.rank <= 10"""


REPRESENTATIVE_USERS_CTE = """SELECT DISTINCT user_id FROM (
  SELECT user_id, row_number() OVER (PARTITION BY th ORDER BY degree DESC, user_id) AS rn FROM
    (SELECT unnest(range(10, 100, 10)) AS th) t JOIN
    (SELECT user_id, count(*) AS degree FROM base GROUP BY user_id) d ON d.degree < t.th) WHERE rn = 1"""

RECOMMEND_SQL = _ALS_BASE + _top_sql(REPRESENTATIVE_USERS_CTE, "base")


def recommend_all_users(spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    """Top-10 unrated items for every user of the base ratings; model and lists are stored."""
    root = root or fresh_folder(spark, "recommend-all")
    fitted = fit_on_base(spark, data_dir)
    store.save_model(fitted.model, root, "main")
    users = fitted.base.select("user_id").distinct()
    top = R.top_n_bias(fitted.model, users, fitted.base, n).select("user_id", "rank", "item_id", "prediction")
    store.write_results(top, root, "top_n", fitted.model.alg)
    return store.read_results(spark, root, "top_n", "als", "user_id bigint").drop("alg")


_ALS_WORKING = with_ctes(BASE_CTE, SCALE_CTE, KEPT_CTE, WORKING_CTE, ITEMS_CTE, als_ctes("working"))


def top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each new user's 10 best unrated items with name and genres."""
    fitted = fit_on_working_set(spark, data_dir)
    top = R.top_n_bias(fitted.model, fitted.kept, fitted.training, n)
    items = load_items(spark, data_dir).select("item_id", F.col("title").alias("name"), "genres")
    return top.join(items.hint("merge"), "item_id", "left").select("user_id", "rank", "item_id", "name", "genres", "prediction")


TOP_N_SQL = _ALS_WORKING + _top_sql(
    "SELECT DISTINCT user_id FROM kept", "working", ", it.title AS name, it.genres",
    "LEFT JOIN items it ON r.item_id = it.item_id",
)


def new_user_recommendations(spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    """Add the form submissions as new users, fit, and rank each new user's top 10.

    Stored: the working set and the added ratings under the dataset, and the
    model, all scored candidates, the top 10 and the score histogram under the
    algorithm.
    """
    root = root or fresh_folder(spark, "new-users")
    fitted = fit_on_working_set(spark, data_dir)
    fitted.kept.write.mode("overwrite").parquet(f"{root}/datasets/main/added")
    store.save_dataset(fitted.training, None, root, "main")
    store.save_model(fitted.model, root, "main")
    top = R.top_n_bias(fitted.model, fitted.kept, fitted.training, n).select("user_id", "rank", "item_id", "prediction")
    scored = R.score_unrated(fitted.model, fitted.training, fitted.kept)
    store_outputs(root, fitted.model, scored, top)
    return store.read_results(spark, root, "top_n", "als", "user_id bigint").drop("alg")


NEW_USER_RECOMMENDATIONS_SQL = _ALS_WORKING + _top_sql("SELECT DISTINCT user_id FROM kept", "working")


# --- candidates and full score lists -----------------------------------------


def _new_user_candidates(spark: SparkSession, data_dir: str) -> tuple[Fitted, DataFrame]:
    fitted = fit_on_working_set(spark, data_dir)
    cands = R.unrated_items(fitted.training, fitted.kept)
    return fitted, cands


def unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every new user, the working-set items that user has not rated."""
    base = load_base(spark, data_dir)
    kept, _, _ = load_kept(spark, data_dir, base)
    return R.unrated_items(prepare.add_ratings(base, kept), kept)


_WORKING = with_ctes(BASE_CTE, SCALE_CTE, KEPT_CTE, WORKING_CTE)

UNRATED_ITEMS_SQL = _WORKING + """SELECT t.user_id, i.item_id FROM (SELECT DISTINCT user_id FROM kept) t
CROSS JOIN (SELECT DISTINCT item_id FROM working) i
WHERE NOT EXISTS (SELECT 1 FROM working w WHERE w.user_id = t.user_id AND w.item_id = i.item_id)"""


def cap_candidates(spark: SparkSession, data_dir: str, n: int = 1_000_000) -> DataFrame:
    """Each new user's candidates limited to the first N by item id."""
    base = load_base(spark, data_dir)
    kept, _, _ = load_kept(spark, data_dir, base)
    return R.cap_candidates(prepare.add_ratings(base, kept), kept, n)


CAP_CANDIDATES_SQL = _WORKING + """SELECT user_id, item_id FROM (
  SELECT t.user_id, i.item_id, row_number() OVER (PARTITION BY t.user_id ORDER BY i.item_id) AS rn
  FROM (SELECT DISTINCT user_id FROM kept) t CROSS JOIN (SELECT DISTINCT item_id FROM working) i
  WHERE NOT EXISTS (SELECT 1 FROM working w WHERE w.user_id = t.user_id AND w.item_id = i.item_id))
WHERE rn <= 1000000"""


def write_predictions_frame(spark: SparkSession, data_dir: str, users: list[int] | None = None) -> DataFrame:
    """Every candidate of the given users scored (default: representative users)."""
    fitted = fit_on_base(spark, data_dir)
    targets = (
        spark.createDataFrame([(int(u),) for u in users], "user_id bigint") if users is not None
        else default_users(fitted.base)
    )
    targets = targets.join(fitted.model.users.select("user_id"), "user_id", "left_semi")
    return R.score_unrated(fitted.model, fitted.base, targets)


_SCORED_NEW = _ALS_WORKING + f""", cand AS (SELECT t.user_id, i.item_id FROM (SELECT DISTINCT user_id FROM kept) t
  CROSS JOIN (SELECT DISTINCT item_id FROM working) i
  WHERE NOT EXISTS (SELECT 1 FROM working w WHERE w.user_id = t.user_id AND w.item_id = i.item_id)),
scored AS (SELECT c.user_id, c.item_id, {score_sql('u.bias', 'i.bias')} AS p
  FROM cand c LEFT JOIN als_users u ON c.user_id = u.user_id LEFT JOIN als_items i ON c.item_id = i.item_id),
ranges AS (SELECT user_id, floor(min(p)) AS lo, greatest(ceil(max(p)), floor(min(p)) + 0.5) AS hi
  FROM scored GROUP BY user_id),
binned AS (SELECT s.user_id, s.item_id, s.p, least(floor(2 * s.p) / 2, r.hi - 0.5) AS bin_lo
  FROM scored s JOIN ranges r USING (user_id)),
bins AS (SELECT user_id, lo + k * 0.5 AS bin_lo FROM ranges, LATERAL (SELECT unnest(range(0, CAST((hi - lo) * 2 AS BIGINT))) AS k))"""


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's candidates per half-point score bin, empty bins included."""
    fitted = fit_on_working_set(spark, data_dir)
    return R.histogram_of(written(half_point_counts(fitted.model, fitted.training, fitted.kept), "counts"))


PREDICTION_HISTOGRAM_SQL = _SCORED_NEW + """
SELECT b.user_id, b.bin_lo, b.bin_lo + 0.5 AS bin_hi, printf('[%.1f, %.1f)', b.bin_lo, b.bin_lo + 0.5) AS label,
  count(x.item_id) AS n
FROM bins b LEFT JOIN binned x ON b.user_id = x.user_id AND b.bin_lo = x.bin_lo
GROUP BY b.user_id, b.bin_lo"""


def genre_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's candidates per score bin and genre token, empty cells 0."""
    fitted = fit_on_working_set(spark, data_dir)
    genres = prepare.item_genres(load_items(spark, data_dir))
    return R.genre_histogram_of(written(half_point_counts(fitted.model, fitted.training, fitted.kept, genres), "counts"))


_GENRE_CELLS = _SCORED_NEW + """,
tok AS (SELECT x.user_id, x.bin_lo, x.item_id, unnest(list_distinct(
    CASE WHEN it.genres IS NULL THEN ['No genre'] ELSE string_split(it.genres, '|') END)) AS genre
  FROM binned x LEFT JOIN items it ON x.item_id = it.item_id),
counts AS (SELECT user_id, bin_lo, genre, count(*) AS n FROM tok GROUP BY ALL),
cells AS (SELECT b.user_id, b.bin_lo, g.genre FROM bins b JOIN (SELECT DISTINCT user_id, genre FROM tok) g
  ON b.user_id = g.user_id),
hist AS (SELECT c.user_id, c.bin_lo, c.genre, coalesce(n.n, 0) AS n FROM cells c
  LEFT JOIN counts n ON c.user_id = n.user_id AND c.bin_lo = n.bin_lo AND c.genre = n.genre)"""

GENRE_HISTOGRAM_SQL = _GENRE_CELLS + "\nSELECT user_id, bin_lo, genre, n FROM hist"


def genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new user and genre, the percentage of its candidates in each bin."""
    return R.genre_shares(genre_histogram(spark, data_dir))


GENRE_SHARES_SQL = _GENRE_CELLS + """
SELECT user_id, genre, bin_lo, round(100.0 * n / sum(n) OVER (PARTITION BY user_id, genre), 2) AS share_pct FROM hist"""


def genre_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre histogram as a matrix: a row per (user, bin), a column per genre."""
    folder = fresh_folder(spark, "genre-histogram")
    genre_histogram(spark, data_dir).write.parquet(folder)  # counted once, read for the columns and for the matrix
    hist = spark.read.parquet(folder)
    genres = [r["genre"] for r in hist.select("genre").distinct().collect()]
    return R.genre_pivot(hist, genres)


def recommend_by_genre(spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    """Each new user's top 10 with the item's genre tokens.

    Stored: the score histogram, the genre histogram and shares, and every
    scored candidate with both its score and its bin.
    """
    root = root or fresh_folder(spark, "by-genre")
    fitted = fit_on_working_set(spark, data_dir)
    top = R.top_n_bias(fitted.model, fitted.kept, fitted.training, n)
    genres = prepare.item_genres(load_items(spark, data_dir))
    binned = R.with_bins(R.score_unrated(fitted.model, fitted.training, fitted.kept))
    store.write_results(binned, root, "scored_candidates", "als")
    scored = store.read_results(spark, root, "scored_candidates", "als", "user_id bigint").drop("alg", "bin_lo")
    store.write_results(R.prediction_histogram(scored), root, "score_histogram", "als")
    hist = R.genre_histogram(scored, genres).checkpoint(eager=True)
    store.write_results(hist, root, "genre_histogram", "als")
    store.write_results(R.genre_shares(hist), root, "genre_shares", "als")
    return top.join(genres, "item_id", "left").select(
        "user_id", "rank", "item_id",
        F.coalesce(F.col("genres"), F.array(F.lit("No genre"))).alias("genres"), "prediction",
    )


RECOMMEND_BY_GENRE_SQL = _ALS_WORKING + _top_sql(
    "SELECT DISTINCT user_id FROM kept", "working",
    ", CASE WHEN it.genres IS NULL THEN ['No genre'] ELSE string_split(it.genres, '|') END AS genres",
    "LEFT JOIN items it ON r.item_id = it.item_id",
)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-set rows with the working-set mean and the base rating scale."""
    base = load_base(spark, data_dir)
    kept, lo, hi = load_kept(spark, data_dir, base)
    working = prepare.add_ratings(base, kept)
    mu = working.agg(F.avg("rating")).first()[0]
    return working.select(
        "user_id", "item_id", "rating", F.lit(mu).alias("mu"), F.lit(lo).alias("min_rating"),
        F.lit(hi).alias("max_rating"),
    )


TRAINING_SET_SQL = _WORKING + """SELECT user_id, item_id, rating, (SELECT avg(rating) FROM working) AS mu,
  (SELECT min_rating FROM scale) AS min_rating, (SELECT max_rating FROM scale) AS max_rating FROM working"""


RECOMMEND_ALL_USERS_SQL = _ALS_BASE + _top_sql("SELECT DISTINCT user_id FROM base", "base")


def new_user_recommendations_with(spark: SparkSession, data_dir: str, alg: str = "svd", n: int = 10,
                                  epochs: int = 10, lr: float = 0.005) -> DataFrame:
    """Each new user's top 10 from a model of any algorithm fitted on the working set.

    Bias-only models use the exact prefix ranking; svd scores users against
    items in blocks with matrix products and keeps each user's best per block.
    """
    return _new_user_top(spark, data_dir, alg, epochs, lr, n)[1]


def _new_user_top(spark: SparkSession, data_dir: str, alg: str, epochs: int, lr: float, n: int) -> tuple[RatingModel, DataFrame]:
    """A model fitted on the working set, and each new user's best items by it."""
    from ratelake.plans.tuning import fit_by_name

    base = load_base(spark, data_dir)
    kept, lo, hi = load_kept(spark, data_dir, base)
    kept = kept.checkpoint(eager=True)
    working = prepare.add_ratings(base, kept)
    model = fit_by_name(alg, working, epochs, lr, lo, hi)
    top = R.top_n_blocked(model, kept, working, n) if model.n_factors else R.top_n_bias(model, kept, working, n)
    return model, top.select("user_id", "rank", "item_id", "prediction")


def tuned_recommendations(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 5, root: str | None = None) -> DataFrame:
    """Each new user's top 10 from the best setting that a search over all algorithms finds.

    The search scores its trials on the holdout split; the winner is then
    fitted on the whole working set and stored with its setting.
    """
    from ratelake.plans.tuning import best_of, stored_trials

    best = best_of(stored_trials(spark, data_dir, "all", seed)).where(F.col("scope") == "all").first()
    model, top = _new_user_top(spark, data_dir, best["alg"], best["n_epochs"], best["lr"], n)
    store.save_model(model, root or fresh_folder(spark, "tuned"), "main")
    items = load_items(spark, data_dir).select("item_id", F.col("title").alias("name"))
    return top.join(items, "item_id", "left").select(
        "user_id", "rank", "item_id", "name", "prediction", F.lit(best["alg"]).alias("alg"), F.lit(best["n_epochs"]).cast("int").alias("n_epochs"),
        F.lit(best["lr"]).cast("double").alias("lr"))


def svd_new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new user's top 10 from the svd model (100 factors, 10 epochs) on the working set."""
    return new_user_recommendations_with(spark, data_dir, "svd")


def svd_recommend_all_users(spark: SparkSession, data_dir: str, n: int = 10, epochs: int = 10,
                            lr: float = 0.005) -> DataFrame:
    """Top-10 unrated items for every user from the svd model fitted on the base ratings.

    Users are scored against items in blocks by matrix products (see
    ``operators.recommend.top_n_blocked``), so no users x items table is built.
    """
    from ratelake.plans.tuning import fit_by_name

    base = load_base(spark, data_dir)
    lo, hi = prepare.scale_values(base)
    model = fit_by_name("svd", base, epochs, lr, lo, hi)
    return R.top_n_blocked(model, base.select("user_id").distinct(), base, n)
