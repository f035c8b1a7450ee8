"""The store: named datasets, fitted models and result tables as Parquet folders.

Layout under a root folder (a shared file system or object store path):

    datasets/<name>/ratings, datasets/<name>/items, datasets/<name>/added
    models/<dataset>/alg=<alg>/{users,items,meta}
    results/<kind>/alg=<alg>/...            (one partition per algorithm)

Writes replace whole folders, or single ``alg`` partitions with dynamic
partition overwrite, so re-running a job replaces its output and never
doubles it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.models.model import RatingModel
from ratelake.session import store_root


def default_root(spark: SparkSession) -> str:
    return store_root(spark)


# --- datasets ---------------------------------------------------------------


def save_dataset(ratings: DataFrame, items: DataFrame | None, root: str, name: str) -> None:
    """Store a rating set (and its item table) under a name, replacing earlier content."""
    ratings.write.mode("overwrite").parquet(f"{root}/datasets/{name}/ratings")
    if items is not None:
        items.write.mode("overwrite").parquet(f"{root}/datasets/{name}/items")


def open_dataset(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame | None]:
    ratings = spark.read.parquet(f"{root}/datasets/{name}/ratings")
    try:
        items = spark.read.parquet(f"{root}/datasets/{name}/items")
    except AnalysisException:
        items = None
    return ratings, items


# --- models -----------------------------------------------------------------


def save_model(model: RatingModel, root: str, dataset: str) -> str:
    """Store parameters and a one-row metadata table for (dataset, algorithm)."""
    spark = model.users.sparkSession
    path = f"{root}/models/{dataset}/alg={model.alg}"
    model.users.write.mode("overwrite").parquet(f"{path}/users")
    model.items.write.mode("overwrite").parquet(f"{path}/items")
    meta = spark.createDataFrame(
        [(model.alg, model.mu, model.min_rating, model.max_rating, int(model.n_epochs),
          None if model.lr is None else float(model.lr), int(model.n_factors))],
        "alg string, mu double, min_rating double, max_rating double, n_epochs int, lr double, n_factors int",
    )
    meta.write.mode("overwrite").parquet(f"{path}/meta")
    return path


def load_model(spark: SparkSession, root: str, dataset: str, alg: str) -> RatingModel:
    path = f"{root}/models/{dataset}/alg={alg}"
    meta = spark.read.parquet(f"{path}/meta").first()
    users = spark.read.parquet(f"{path}/users")
    items = spark.read.parquet(f"{path}/items")
    return RatingModel(
        meta["alg"], meta["mu"], meta["min_rating"], meta["max_rating"], users, items,
        meta["n_epochs"], meta["lr"], meta["n_factors"],
    )


# --- results ----------------------------------------------------------------


def write_results(rows: DataFrame, root: str, kind: str, alg: str) -> None:
    """Replace the rows of one algorithm in a result table, leaving other algorithms."""
    (
        rows.withColumn("alg", F.lit(alg))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("alg")
        .parquet(f"{root}/results/{kind}")
    )


def read_results(spark: SparkSession, root: str, kind: str, alg: str, schema: str) -> DataFrame:
    """Rows of one algorithm; nothing when the table or the algorithm was never stored."""
    try:
        stored = spark.read.parquet(f"{root}/results/{kind}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if "alg" not in stored.columns:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("alg") == alg)


# Null fields are written as \N so that they stay apart from empty strings.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """CSV folder with a header per file; fields quoted when they need it.

    Quoted fields may hold line breaks, so a file is read by one task and must not grow with the data.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("nullValue", CSV_NULL)
        .schema(schema).csv(path)
    )
