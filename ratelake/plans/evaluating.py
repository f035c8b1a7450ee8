"""Evaluation jobs: a reproducible holdout split and test errors of the models.

The split puts a rating in the test part when the portable hash of
``seed:user_id:item_id`` is 0 modulo 10, so every repeat of a pair lands on
the same side and the split is identical on any cluster.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.expressions import clip_score, portable_hash
from ratelake.models.als import fit_als
from ratelake.models.als_blocks import fit_epochs
from ratelake.models.model import RatingModel, predict, rmse
from ratelake.operators import prepare
from ratelake.plans.common import BASE_CTE, SCALE_CTE, als_ctes, load_base, score_sql, with_ctes
from ratelake.session import fresh_folder, written
from ratelake.sources import store

SPLIT_SEED = 5

# Epoch counts tried by the fixed als trial grid, as trials 1 to 8.
ALS_TRIAL_EPOCHS = [1, 2, 3, 5, 10, 20, 50, 100]


def with_test_flag(base: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return base.withColumn("is_test", (portable_hash(seed, "user_id", "item_id") % 10) == 0)


def split(base: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    flagged = with_test_flag(base, seed)
    train = flagged.where(~F.col("is_test")).drop("is_test")
    test = flagged.where(F.col("is_test")).drop("is_test")
    return train, test


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base rating with its side of the seeded 90/10 split."""
    return with_test_flag(load_base(spark, data_dir))


_HASH = "('0x' || substr(md5(concat_ws(':', 5, user_id, item_id)), 1, 8))::BIGINT % 10 = 0"

TRAIN_TEST_SPLIT_SQL = with_ctes(BASE_CTE) + f"SELECT user_id, item_id, rating, {_HASH} AS is_test FROM base"

_SPLIT = with_ctes(
    BASE_CTE,
    SCALE_CTE,
    f"train AS (SELECT * FROM base WHERE NOT ({_HASH}))",
    f"test AS (SELECT * FROM base WHERE {_HASH})",
)


def rmse_of_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting every test rating by the training mean."""
    train, test = split(load_base(spark, data_dir))
    mu = train.agg(F.avg("rating")).first()[0]
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2))).alias("rmse"),
    )


RMSE_SQL = _SPLIT + """SELECT count(*) AS n_test,
  sqrt(avg(power(rating - (SELECT avg(rating) FROM train), 2))) AS rmse FROM test"""


def test_rmse(model: RatingModel, test: DataFrame) -> float:
    """Test error of a model as one Python float."""
    scored = predict(model, test.select("user_id", "item_id", "rating"))
    return float(scored.agg(rmse(scored)).first()[0])


class SplitData:
    """Base ratings split once, with the test rows cached for repeated scoring."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED):
        self.base = load_base(spark, data_dir)
        self.min_rating, self.max_rating = prepare.scale_values(self.base)
        train, test = split(self.base, seed)
        self.train = train
        self.test = test.persist(StorageLevel.MEMORY_AND_DISK)


def per_user_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the bias model broken down by user."""
    data = SplitData(spark, data_dir)
    model = fit_als(data.train, 10, min_rating=data.min_rating, max_rating=data.max_rating)
    scored = predict(model, data.test)
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse")
    )


_ALS_SPLIT = _SPLIT + ",\n" + als_ctes("train")

PER_USER_RMSE_SQL = "WITH " + _ALS_SPLIT[len("WITH "):] + f"""
, scored AS (SELECT t.user_id, t.rating, {score_sql('u.bias', 'i.bias')} AS p
  FROM test t LEFT JOIN als_users u ON t.user_id = u.user_id LEFT JOIN als_items i ON t.item_id = i.item_id)
SELECT user_id, count(*) AS n_test, sqrt(avg(power(rating - p, 2))) AS rmse FROM scored GROUP BY user_id"""


def als_errors_by_epoch(data: SplitData, epochs: list[int]) -> list[tuple[int, float, float]]:
    """One als fit scored after each listed epoch: (epoch, test rmse, fit seconds so far).

    All epochs are fitted in one stage and scored together, so the test rows meet
    each parameter table once.  Fit seconds count only the fitting.
    """
    fitted = fit_epochs(data.train, epochs, min_rating=data.min_rating, max_rating=data.max_rating)
    names = {e: f"e{e}" for e in fitted.models}
    users = fitted.users.withColumnsRenamed({n: f"u{n}" for n in names.values()})
    items = fitted.items.withColumnsRenamed({n: f"i{n}" for n in names.values()})
    scored = data.test.select("user_id", "item_id", "rating").join(users, "user_id", "left").join(items, "item_id", "left")

    def error(epoch: int, name: str):
        raw = F.lit(fitted.models[epoch].mu) + F.coalesce(f"u{name}", F.lit(0.0)) + F.coalesce(f"i{name}", F.lit(0.0))
        return F.sqrt(F.avg(F.pow(F.col("rating") - clip_score(raw, data.min_rating, data.max_rating), 2))).alias(name)

    errors = scored.agg(*(error(e, name) for e, name in names.items())).first()
    return [(e, float(errors[name]), fitted.seconds[e]) for e, name in names.items()]


def als_epoch_curve(spark: SparkSession, data_dir: str, epochs: int = 30) -> DataFrame:
    """Test error of the als bias model after each epoch 1..E of one fit."""
    data = SplitData(spark, data_dir)
    rows = [(e, r) for e, r, _ in als_errors_by_epoch(data, list(range(1, epochs + 1)))]
    return spark.createDataFrame(rows, "epoch int, rmse double")


def _curve_cte(max_epochs: int, wanted: list[int]) -> str:
    """ALS unrolled to ``max_epochs`` plus ``curve(epoch, rmse)`` at the wanted epochs."""
    selects = []
    for e in wanted:
        selects.append(
            f"SELECT {e} AS epoch, sqrt(avg(power(t.rating - "
            f"{score_sql('u.bias', 'i.bias')}, 2))) AS rmse FROM test t "
            f"LEFT JOIN bu{e} u ON t.user_id = u.user_id LEFT JOIN bi{e} i ON t.item_id = i.item_id"
        )
    return als_ctes("train", max_epochs) + ",\ncurve AS (\n" + "\nUNION ALL\n".join(selects) + ")"


def _curve_sql(max_epochs: int, wanted: list[int]) -> str:
    return _SPLIT + ",\n" + _curve_cte(max_epochs, wanted) + "\nSELECT CAST(epoch AS INTEGER) AS epoch, rmse FROM curve"


ALS_EPOCH_CURVE_SQL = _curve_sql(30, list(range(1, 31)))


def evaluate_trial(spark: SparkSession, data_dir: str, alg: str = "als", epochs: float = 10.0,
                   lr: float = 0.005) -> DataFrame:
    """Fit one setting on the train split, time the fit alone, report the test error."""
    from ratelake.plans.tuning import fit_by_name

    data = SplitData(spark, data_dir)
    n_epochs = int(epochs)
    start = time.perf_counter()
    model = fit_by_name(alg, data.train, n_epochs, lr, data.min_rating, data.max_rating)
    model.users.count()
    seconds = time.perf_counter() - start
    error = test_rmse(model, data.test)
    return spark.createDataFrame(
        [(alg, n_epochs, float(lr), error, seconds)],
        "alg string, n_epochs int, lr double, rmse double, fit_seconds double",
    )


EVALUATE_TRIAL_SQL = _SPLIT + ",\n" + als_ctes("train", 10) + f"""
SELECT 'als' AS alg, 10 AS n_epochs, 0.005 AS lr, sqrt(avg(power(t.rating - {score_sql('u.bias', 'i.bias')}, 2))) AS rmse
FROM test t LEFT JOIN als_users u ON t.user_id = u.user_id LEFT JOIN als_items i ON t.item_id = i.item_id"""


def als_trials(spark: SparkSession, data_dir: str, epochs: list[int] = ALS_TRIAL_EPOCHS,
               lr: float = 0.005) -> DataFrame:
    """The fixed als trial grid: (alg, trial, n_epochs, lr, rmse, fit_seconds).

    All trials share one fit, scored at each listed epoch count; an als epoch
    does not depend on how many epochs follow it.
    """
    data = SplitData(spark, data_dir)
    results = {e: (r, s) for e, r, s in als_errors_by_epoch(data, epochs)}
    rows = [("als", t + 1, int(e), float(lr), results[e][0], results[e][1]) for t, e in enumerate(epochs)]
    return spark.createDataFrame(
        rows, "alg string, trial int, n_epochs int, lr double, rmse double, fit_seconds double"
    )


def trial_series(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Tuning trials reshaped into test error against epochs and against rate.

    The trials themselves are stored with the seconds that each fit took.
    """
    from ratelake.plans.tuning import series_of

    trials = als_trials(spark, data_dir)
    store.write_results(trials.drop("alg"), root or fresh_folder(spark, "trials"), "trials", "als")
    return series_of(trials)


_TRIALS = _SPLIT + ",\n" + _curve_cte(100, ALS_TRIAL_EPOCHS) + """,
trials AS (SELECT CAST(row_number() OVER (ORDER BY epoch) AS INTEGER) AS trial, epoch, rmse FROM curve)"""

TRIAL_SERIES_SQL = _TRIALS + """
SELECT 'als' AS alg, trial, 'n_epochs' AS measure, CAST(epoch AS DOUBLE) AS value, rmse FROM trials
UNION ALL SELECT 'als', trial, 'lr', 0.005, rmse FROM trials"""


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-error trial per algorithm and overall, with its rate, epochs and fit time."""
    from ratelake.plans.tuning import best_of

    return best_of(als_trials(spark, data_dir))


BEST_TRIAL_SQL = _TRIALS + """, best AS (SELECT * FROM trials ORDER BY rmse, trial LIMIT 1)
SELECT 'als' AS scope, 'als' AS alg, trial, CAST(epoch AS INTEGER) AS n_epochs, 0.005 AS lr, rmse FROM best
UNION ALL SELECT 'all', 'als', trial, CAST(epoch AS INTEGER), 0.005, rmse FROM best"""


# --- copying a user and predicting the rest of that user -----------------------


def _clone_scores(spark: SparkSession, data_dir: str, request_id: int | None) -> DataFrame:
    from ratelake.sources.tables import COPY_PICKS, read_table

    base = load_base(spark, data_dir)
    lo, hi = prepare.scale_values(base)
    picks = read_table(spark, data_dir, COPY_PICKS)
    if request_id is not None:
        picks = picks.where(F.col("request_id") == F.lit(request_id))
    copies = prepare.clone_user(base, picks).checkpoint(eager=True)
    model = fit_als(prepare.add_ratings(base, copies), 10, min_rating=lo, max_rating=hi)
    # The biases come with the held-out pairs and in a small table of the clones, so the rows are scored where they are written out.
    items = model.items.select("item_id", F.col("bias").alias("bi"))
    clones = F.broadcast(written(copies.select("user_id").distinct().join(model.users, "user_id").select(
        F.col("user_id").alias("clone_user_id"), F.col("bias").alias("bu")), "clones"))
    one, several = prepare.one_copy_requests(picks)
    hold = prepare.holdout_pairs(base, one, items).select("request_id", "clone_user_id", "item_id", "rating", "bi")
    if several is not None:
        # One row per (request, item, rating): when an id carries several
        # (source, clone) pairs, the smallest clone that holds the pair out wins.
        hold = hold.unionByName(prepare.holdout_pairs(base, several, items).groupBy("request_id", "item_id", "rating", "bi").agg(
            F.min("clone_user_id").alias("clone_user_id")))
    raw = F.lit(model.mu) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))
    scored = hold.join(clones, "clone_user_id", "left").select("request_id", "item_id", "rating", clip_score(raw, lo, hi).alias("prediction"))
    errors = written(scored.groupBy(F.col("request_id").alias("request")).agg(rmse(scored).alias("rmse")), "errors")
    return scored.join(F.broadcast(errors), F.col("request_id").eqNullSafe(F.col("request"))).drop("request")


def clone_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each request's picks to its new user, fit once, and score the source's other items."""
    return _clone_scores(spark, data_dir, None).select("request_id", "item_id", "rating", "prediction", "rmse")


def first_request(spark: SparkSession, data_dir: str) -> int | None:
    from ratelake.sources.tables import COPY_PICKS, read_table

    return read_table(spark, data_dir, COPY_PICKS).agg(F.min("request_id")).first()[0]


def clone_evaluation(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """One copy request (default: the first): fit on base plus that copy, score the uncopied items."""
    from ratelake.plans.common import load_items

    rid = request_id if request_id is not None else first_request(spark, data_dir)
    scored = _clone_scores(spark, data_dir, rid)
    names = load_items(spark, data_dir).select("item_id", F.col("title").alias("name"))
    return scored.join(names, "item_id", "left").select("item_id", "name", "rating", "prediction", "rmse")


def _clone_sql(one_request: bool) -> str:
    picks = "(SELECT * FROM copy_picks WHERE request_id = (SELECT min(request_id) FROM copy_picks))" \
        if one_request else "copy_picks"
    head = with_ctes(
        BASE_CTE,
        SCALE_CTE,
        f"picks AS (SELECT DISTINCT request_id, source_user_id, clone_user_id, item_id FROM {picks})",
        """copies AS (SELECT p.clone_user_id AS user_id, b.item_id, b.rating FROM base b
  JOIN picks p ON b.user_id = p.source_user_id AND b.item_id = p.item_id)""",
        "working AS (SELECT user_id, item_id, rating FROM base UNION ALL SELECT * FROM copies)",
        als_ctes("working"),
        """hold AS (SELECT r.request_id, min(r.clone_user_id) AS clone_user_id, b.item_id, b.rating
  FROM base b JOIN (SELECT DISTINCT request_id, source_user_id, clone_user_id FROM picks) r
  ON b.user_id = r.source_user_id
  WHERE NOT EXISTS (SELECT 1 FROM picks p WHERE p.request_id = r.request_id AND p.item_id = b.item_id)
  GROUP BY r.request_id, b.item_id, b.rating)""",
        f"""scored AS (SELECT h.request_id, h.item_id, h.rating, {score_sql('u.bias', 'i.bias')} AS prediction
  FROM hold h LEFT JOIN als_users u ON h.clone_user_id = u.user_id LEFT JOIN als_items i ON h.item_id = i.item_id)""",
    )
    return head


CLONE_EVALUATIONS_SQL = _clone_sql(False) + """SELECT request_id, item_id, rating, prediction,
  sqrt(avg(power(rating - prediction, 2)) OVER (PARTITION BY request_id)) AS rmse FROM scored"""

CLONE_EVALUATION_SQL = _clone_sql(True) + """, named AS (SELECT s.*, it.title AS name FROM scored s
  LEFT JOIN (SELECT item_id, title FROM (SELECT item_id, title, row_number() OVER (PARTITION BY item_id
    ORDER BY title ASC NULLS LAST, genres ASC NULLS LAST, release_year ASC NULLS LAST) AS rn
    FROM item_meta WHERE item_id IS NOT NULL) WHERE rn = 1) it USING (item_id))
SELECT item_id, name, rating, prediction, sqrt(avg(power(rating - prediction, 2)) OVER ()) AS rmse FROM named"""
