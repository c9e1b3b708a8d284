"""SparkSession settings for the warehouse jobs.

Adaptive execution is on so that Spark picks broadcast or sort-merge joins
from runtime sizes, coalesces small shuffle partitions and splits skewed
join partitions (one customer key can hold a tenth of all store lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Target shuffle partition size after coalescing, and the size of file
    # splits read per task: large enough that 100 TB does not become
    # millions of tiny tasks, small enough to sort and aggregate in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # Spark broadcasts a join side only when its measured size is below this
    # threshold and falls back to a shuffled join above it.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "aislewise",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the warehouse defaults, overridable per key."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and state.

    Streaming progress and lineage cuts go there so that they survive the
    loss of an executor or of the driver machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset: fall back to a folder beside the session's table warehouse,
        # which a cluster keeps on shared storage, and name it for later use.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the shared checkpoint folder, so
    that later steps neither repeat the work nor depend on the executors that
    did it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def run_concurrently(fn, items, workers: int = 4) -> list:
    """Apply ``fn`` to each item from a few driver threads, so the Spark jobs
    of independent tables are scheduled side by side; results keep the order
    of ``items``.  The first exception is raised after all have finished."""
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(fn, i) for i in items]
        return [f.result() for f in futures]
