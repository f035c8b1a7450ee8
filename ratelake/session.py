"""Session helpers: building a session and finding shared scratch storage.

Iterative jobs cut their lineage with reliable checkpoints, and the store jobs
write tables.  Both need a folder every executor can reach, which a cluster
names in ``spark.checkpoint.dir``.  Only when no such folder is configured and
Spark runs in local mode do we fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.ratelake.storeDir"


def build_session(master: str | None = None, partitions: int = 8, app: str = "ratelake",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs."""
    builder = SparkSession.builder.appName(app).config("spark.driver.memory", driver_memory)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only where none exists.

    A configured ``spark.checkpoint.dir`` (or a folder already given to the
    SparkContext) always wins.  Without one, local sessions get a fresh
    temporary folder; a cluster session must configure the shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratelake-ckpt-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Folder holding stored datasets, models and results.

    ``spark.ratelake.storeDir`` names it; otherwise a ``store`` folder beside
    the reliable checkpoints is used.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/store"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the store root for one run of a job."""
    return f"{store_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which computes it once and cuts its plan there."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Rows that one task writes out, at least while there are fewer tasks than a few per core, and at most.
ROWS_PER_TASK = (1_000_000, 20_000_000)


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Tasks for a step that makes ``n_rows`` of little input, which Spark would leave to a few."""
    fewest, largest = (-(-n_rows // rows) for rows in ROWS_PER_TASK)
    return max(1, largest, min(fewest, 4 * spark.sparkContext.defaultParallelism))
