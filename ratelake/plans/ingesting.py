"""Upload jobs: validate uploaded files, read them, and turn them into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.models.als import fit_als
from ratelake.operators.recommend import top_n_bias
from ratelake.session import fresh_folder
from ratelake.sources import uploads as U
from ratelake.sources.tables import UPLOAD_FILES, UPLOAD_LINES, read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, UPLOAD_FILES), read_table(spark, data_dir, UPLOAD_LINES)


def validate_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each uploaded file by format and required role columns."""
    return U.validate(*_inputs(spark, data_dir))


def read_csv_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV upload read into (file_id, line_no, field, value) text cells."""
    return U.read_csv_fields(*_inputs(spark, data_dir))


def read_jsonl_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON Lines upload read into (file_id, line_no, key, value) pairs."""
    return U.read_jsonl_pairs(*_inputs(spark, data_dir))


def ingest_rating_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed rating rows of every accepted ratings upload.

    Rejected files (with reasons) and quarantined records (with file, line
    and reason) are written apart; accepted rows are appended to the stored
    ratings of their dataset, one folder per file so a rerun replaces rather
    than doubles them.
    """
    root = root or fresh_folder(spark, "uploads")
    files, lines = _inputs(spark, data_dir)
    parsed = U.Parsed(files, lines)
    U.validate(files, lines, parsed).where(~F.col("accepted")).write.mode("overwrite").parquet(
        f"{root}/rejected_files")
    typed = U.typed_ratings(files, lines, parsed)
    typed.write.mode("overwrite").parquet(f"{root}/typed/ratings")
    typed = spark.read.parquet(f"{root}/typed/ratings")
    parsed.release()
    typed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason").write.mode("overwrite").parquet(
        f"{root}/quarantine/ratings"
    )
    good = typed.where(F.col("reason").isNull())
    (
        good.select("dataset", "file_id", "line_no", "user_id", "item_id", "rating")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "file_id").parquet(f"{root}/datasets_ratings")
    )
    return good.select("file_id", "line_no", "user_id", "item_id", "rating")


def ingest_catalog_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One metadata row per (dataset, item) from every accepted catalog upload."""
    root = root or fresh_folder(spark, "uploads")
    files, lines = _inputs(spark, data_dir)
    parsed = U.Parsed(files, lines)
    U.validate(files, lines, parsed).where(~F.col("accepted")).write.mode("overwrite").parquet(
        f"{root}/rejected_files")
    typed = U.typed_catalog(files, lines, parsed)
    typed.write.mode("overwrite").parquet(f"{root}/typed/catalog")
    typed = spark.read.parquet(f"{root}/typed/catalog")
    parsed.release()
    typed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason").write.mode("overwrite").parquet(
        f"{root}/quarantine/catalog"
    )
    items = U.catalog_items(typed)
    (
        items.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset").parquet(f"{root}/datasets_items")
    )
    return spark.read.parquet(f"{root}/datasets_items").select("dataset", "item_id", "name", "genres")


def profile_uploaded_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rating range and density of every uploaded ratings dataset."""
    files, lines = _inputs(spark, data_dir)
    good = U.typed_ratings(files, lines).where(F.col("reason").isNull())
    agg = good.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return agg.withColumn(
        "density_pct",
        F.round(F.try_divide(F.col("n_ratings") * 100.0, F.col("n_users").cast("double") * F.col("n_items")), 2),
    )


UPLOADED_RECOMMENDATIONS = "dataset string, user_id string, rank int, item_id string, name string, prediction double"


def recommend_datasets(files: DataFrame, lines: DataFrame, root: str, epochs: int = 10, n: int = 10) -> DataFrame:
    """Top ``n`` unrated items for every user of every uploaded dataset.

    Ids are any text.  All datasets are fitted in one run: ratings are taken
    relative to their dataset's mean and ids carry the dataset, so the biases
    equal those of separate fits however many datasets there are.  Items are
    named by the dataset's catalog, or by their id where it has none.

    ``root`` receives the rejected files, the unusable records and each
    dataset's model, in a folder per dataset.
    """
    spark = files.sparkSession
    parsed = U.Parsed(files, lines)
    verdicts = U.validate(files, lines, parsed)
    verdicts.where(~F.col("accepted")).write.parquet(f"{root}/rejected_files")
    U.typed_ratings(files, lines, parsed, text_ids=True).write.parquet(f"{root}/typed/ratings")
    U.typed_catalog(files, lines, parsed, text_ids=True).write.parquet(f"{root}/typed/catalog")
    catalogs = files.where("kind = 'catalog'").join(verdicts.where("accepted"), "file_id").select("dataset").distinct()
    catalogs.write.parquet(f"{root}/catalogs")
    parsed.release()
    typed = {kind: spark.read.parquet(f"{root}/typed/{kind}") for kind in ("ratings", "catalog")}
    for kind, records in typed.items():
        records.where("reason is not null").select("file_id", "line_no", "reason").write.parquet(f"{root}/quarantine/{kind}")

    ratings = typed["ratings"].where("reason is null")
    ratings.groupBy("dataset").agg(F.avg("rating").alias("mu"), F.min("rating").alias("lo"), F.max("rating").alias("hi")).withColumn(
        "n_epochs", F.lit(epochs)).write.parquet(f"{root}/models/scales")
    scales = spark.read.parquet(f"{root}/models/scales")
    if scales.isEmpty():
        return spark.createDataFrame([], UPLOADED_RECOMMENDATIONS)
    own = lambda column: F.struct(ratings["dataset"].alias("dataset"), F.col(column).alias("id")).alias(column)
    centred = ratings.join(scales, ratings["dataset"].eqNullSafe(scales["dataset"])).select(
        own("user_id"), own("item_id"), (F.col("rating") - F.col("mu")).alias("rating"))
    model = fit_als(centred, epochs)
    for side, table in (("user", model.users), ("item", model.items)):
        table.select(f"{side}_id.dataset", F.col(f"{side}_id.id").alias(f"{side}_id"), "bias").write.partitionBy("dataset").parquet(
            f"{root}/models/{side}s")

    top = top_n_bias(model, model.users, centred, n, datasets=scales.drop("n_epochs")).select(
        "user_id.dataset", F.col("user_id.id").alias("user_id"), "rank", F.col("item_id.id").alias("item_id"), "prediction")
    # Datasets may lack a name, which equals itself here.
    key = F.struct("dataset", "item_id").alias("key")
    names = typed["catalog"].where("reason is null").groupBy(key).agg(F.min("name").alias("name"))
    with_catalog = spark.read.parquet(f"{root}/catalogs").select(F.struct("dataset").alias("in"), F.lit(True).alias("listed"))
    return top.select("*", key, F.struct("dataset").alias("in")).join(names, "key", "left").join(with_catalog, "in", "left").select(
        "dataset", "user_id", "rank", "item_id", F.when(F.col("listed"), F.col("name")).otherwise(F.col("item_id")).alias("name"), "prediction")


def recommend_uploaded_datasets(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ten recommendations for every user of every uploaded dataset."""
    return recommend_datasets(*_inputs(spark, data_dir), root or fresh_folder(spark, "uploaded-datasets"))
