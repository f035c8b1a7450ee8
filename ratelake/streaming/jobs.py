"""Structured Streaming versions of the incremental jobs.

Each job reads a table folder as a file stream (new Parquet files are new
loads), keeps its state in Spark's state store under a checkpoint folder,
and writes its result table through ``foreachBatch``.  Restarting a job with
the same checkpoint folder resumes after the last committed micro-batch: the
state is restored and already processed files are not read again, so
nothing is counted twice.  Result tables are versioned by batch id, so a
micro-batch replayed after a failure rewrites its own version.

``trigger(availableNow=True)`` processes what has arrived and stops, which
suits scheduled runs; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.expressions import bucket_table, degree_bucket
from ratelake.operators import prepare
from ratelake.plans.preparing import CLEAN_NEW_RATINGS_SQL
from ratelake.session import fresh_folder
from ratelake.sources.tables import RATINGS, SUBMITTED_RATINGS, read_table, table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of the data folder as a stream of its Parquet files.

    A table stored as a folder streams every file added to it; a table stored
    as one file streams that file.
    """
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _latest(spark: SparkSession, folder: str, empty_schema: str) -> DataFrame:
    try:
        versions = spark.read.parquet(f"{folder}/commits").agg(F.max("batch")).first()[0]
    except AnalysisException:
        versions = None
    if versions is None:
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(f"{folder}/batch={versions}")


def _commit(spark: SparkSession, folder: str, batch_id: int, df: DataFrame) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    spark.createDataFrame([(int(batch_id),)], "batch long").write.mode("append").parquet(f"{folder}/commits")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _valid_ratings(stream: DataFrame) -> DataFrame:
    return stream.where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    )


# --- running counts per rating value -------------------------------------------

COUNTS_SCHEMA = "rating double, n bigint"


def streaming_rating_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Running number of ratings per rating value as the ratings log streams in."""
    out = out or fresh_folder(spark, "stream-rating-counts")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    counts = _valid_ratings(table_stream(spark, data_dir, RATINGS)).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _commit(spark, out, batch_id, batch)

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return _latest(spark, out, COUNTS_SCHEMA)


# --- users per activity bucket ---------------------------------------------------

def streaming_user_degree_buckets(spark: SparkSession, data_dir: str, out: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Users in each of the 12 activity buckets, maintained as ratings stream in.

    A built-in count keeps every user's degree in the state store.  Each batch
    writes the new degrees of the users it touched to a change log, one folder
    per batch id, so a replayed batch rewrites its own changes.  Degrees only
    grow, so a user's current degree is the largest in the log.
    """
    out = out or fresh_folder(spark, "stream-degree-buckets")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    degrees = _valid_ratings(table_stream(spark, data_dir, RATINGS)).groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    _run(degrees.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    buckets = bucket_table(spark).select("bucket")
    try:
        changes = spark.read.parquet(f"{out}/changes")
    except AnalysisException:
        changes = spark.createDataFrame([], "user_id long, degree long")
    users = changes.groupBy("user_id").agg(F.max("degree").alias("degree"))
    counts = users.groupBy(degree_bucket(F.col("degree")).alias("bucket")).agg(F.count(F.lit(1)).alias("n_users"))
    return buckets.join(counts, "bucket", "left").select("bucket", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"))


# --- cleaning form entries as they arrive ----------------------------------------

CLEAN_SCHEMA = "submission_id bigint, user_id bigint, item_id bigint, rating double"


def streaming_clean_submissions(spark: SparkSession, data_dir: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Each item's final valid rating per submission, as form entries stream in.

    The state keeps, per (submission, item), the readable entry with the
    largest seq; a later seq replaces it.  Each micro-batch appends only the
    entries it changed to a change log (one folder per batch id, rewritten if
    the batch is replayed), and the current table is the newest change per
    key.  "Not rated" or invalid final values drop the item from the output.
    The scale comes from the base ratings when the job starts.
    """
    out = out or fresh_folder(spark, "stream-clean")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    lo, hi = prepare.scale_values(prepare.base_ratings(read_table(spark, data_dir, RATINGS)))
    parsed = prepare.parsed_entries(table_stream(spark, data_dir, SUBMITTED_RATINGS))
    readable = parsed.where(F.col("item_id").isNotNull() & F.col("rating").isNotNull())
    last = readable.groupBy("submission_id", "item_id").agg(
        F.max(F.struct("seq", "rating", "user_id")).alias("last")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("submission_id", "item_id", "last.user_id", "last.rating", "last.seq")
        changes.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    _run(last.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    final = current_entries(spark, out)
    valid = (F.col("rating") != 0.0) & prepare.on_scale(F.col("rating"), lo, hi)
    return final.where(valid).select("submission_id", "user_id", "item_id", "rating")


def current_entries(spark: SparkSession, out: str) -> DataFrame:
    """The newest entry per (submission, item): the last compaction plus later changes."""
    parts = []
    upto = -1
    try:
        compacted = spark.read.parquet(f"{out}/compacted")
        upto = compacted.agg(F.max("batch")).first()[0]
        parts.append(compacted)
    except AnalysisException:
        pass
    try:
        changes = spark.read.parquet(f"{out}/changes")
        parts.append(changes.where(F.col("batch") > F.lit(upto if upto is not None else -1)).select(
            "submission_id", "item_id", "user_id", "rating", "seq", "batch"))
    except AnalysisException:
        pass
    if not parts:
        return spark.createDataFrame([], "submission_id bigint, item_id bigint, user_id bigint, rating double")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    newest = rows.groupBy("submission_id", "item_id").agg(
        F.max(F.struct("batch", "seq", "rating", "user_id")).alias("n")
    )
    return newest.select("submission_id", "item_id", "n.user_id", "n.rating")


def compact_changes(spark: SparkSession, out: str) -> None:
    """Fold the change log into one table of newest entries.

    The compacted rows keep the batch that produced them, so readers apply
    only later changes on top; the change folders themselves are left in place.
    """
    try:
        changes = spark.read.parquet(f"{out}/changes")
    except AnalysisException:
        return
    rows = changes.select("submission_id", "item_id", "user_id", "rating", "seq", "batch")
    try:
        rows = spark.read.parquet(f"{out}/compacted").unionByName(rows)
    except AnalysisException:
        pass
    newest = rows.groupBy("submission_id", "item_id").agg(
        F.max(F.struct("batch", "seq", "rating", "user_id")).alias("n")
    ).select("submission_id", "item_id", "n.user_id", "n.rating", "n.seq", "n.batch")
    tmp = f"{out}/compacting-{uuid.uuid4().hex[:12]}"
    newest.write.parquet(tmp)
    spark.read.parquet(tmp).write.mode("overwrite").parquet(f"{out}/compacted")


# What each stream's result equals once the whole table has arrived, in SQL.
_VALID = """ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"""

STREAMING_RATING_COUNTS_SQL = f"SELECT rating, count(*) AS n FROM {_VALID} GROUP BY rating"

STREAMING_USER_DEGREE_BUCKETS_SQL = f"""WITH buckets(bucket, lo, hi) AS (VALUES (0,1,2),(1,3,3),(2,4,6),(3,7,10),
  (4,11,15),(5,16,30),(6,31,50),(7,51,60),(8,61,100),(9,101,200),(10,201,500),(11,501,NULL)),
deg AS (SELECT user_id, count(*) AS degree FROM {_VALID} GROUP BY user_id)
SELECT CAST(b.bucket AS INTEGER) AS bucket, count(d.user_id) AS n_users FROM buckets b
LEFT JOIN deg d ON d.degree >= b.lo AND (b.hi IS NULL OR d.degree <= b.hi) GROUP BY b.bucket"""

STREAMING_CLEAN_SUBMISSIONS_SQL = CLEAN_NEW_RATINGS_SQL
