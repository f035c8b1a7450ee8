"""The fitted model: parameter tables plus a few scalars.

A model is two DataFrames keyed by id, ``users(user_id, bias[, factors])``
and ``items(item_id, bias[, factors])``, with the global mean and the rating
scale that predictions are clipped to.  Scoring is a pair of left joins and
built-in arithmetic, so it stays in generated code and never calls Python.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.expressions import clip_score

# Size above which a table is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
# The same for scoring and ranking, which a job may do many times over.
SCORING_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class RatingModel:
    alg: str
    mu: float
    min_rating: float
    max_rating: float
    users: DataFrame
    items: DataFrame
    n_epochs: int
    lr: float | None = None
    n_factors: int = 0
    n_users: int | None = None
    n_items: int | None = None

    def with_tables(self, users: DataFrame, items: DataFrame) -> "RatingModel":
        return replace(self, users=users, items=items)


def maybe_broadcast(df: DataFrame, n_rows: int | None, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Have ``df`` broadcast up to ``limit`` rows and joined by shuffle above; Spark decides if the row count is unknown.

    Spark would go by the size of the files, which may hold millions of rows in a few megabytes.
    """
    if n_rows is None:
        return df
    return F.broadcast(df) if n_rows <= limit else df.hint("merge")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays, as a built-in higher-order expression."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def raw_estimate(model: RatingModel) -> Column:
    """mu + b_u + b_i (+ p_u . q_i); an unknown id contributes nothing."""
    est = F.lit(model.mu) + F.coalesce(F.col("_bu"), F.lit(0.0)) + F.coalesce(F.col("_bi"), F.lit(0.0))
    if model.n_factors:
        est = est + F.coalesce(dot(F.col("_pu"), F.col("_qi")), F.lit(0.0))
    return est


def attach_parameters(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Left-join user and item parameters onto (user_id, item_id, ...) rows."""
    u = model.users.select("user_id", F.col("bias").alias("_bu"), *(
        [F.col("factors").alias("_pu")] if model.n_factors else []))
    i = model.items.select("item_id", F.col("bias").alias("_bi"), *(
        [F.col("factors").alias("_qi")] if model.n_factors else []))
    u = maybe_broadcast(u, model.n_users, SCORING_BROADCAST_ROWS)
    i = maybe_broadcast(i, model.n_items, SCORING_BROADCAST_ROWS)
    return pairs.join(u, "user_id", "left").join(i, "item_id", "left")


def predict(model: RatingModel, pairs: DataFrame, name: str = "prediction", digits: int = 6) -> DataFrame:
    """Score (user_id, item_id) rows, clipped to the scale and rounded."""
    joined = attach_parameters(model, pairs)
    keep = [c for c in pairs.columns]
    return joined.select(*keep, clip_score(raw_estimate(model), model.min_rating, model.max_rating, digits).alias(name))


def rmse(scored: DataFrame, truth: str = "rating", pred: str = "prediction") -> Column:
    """Root mean squared error as an aggregate expression."""
    return F.sqrt(F.avg(F.pow(F.col(truth) - F.col(pred), 2)))


def parameter_rows(model: RatingModel) -> DataFrame:
    """Long form of the biases: (side, id, bias, mu)."""
    u = model.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "bias")
    i = model.items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "bias")
    return u.unionByName(i).withColumn("mu", F.lit(model.mu))
