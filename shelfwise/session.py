"""Session helpers: a configured SparkSession and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps are zone-less),
# adaptive execution with skew-join splitting (one customer holds a large
# share of all order lines), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove checkpoint files of plans that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "shelfwise",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir``; on a cluster it must be a shared folder.
    ``driver_memory`` matters in local mode, where the driver JVM also runs
    the tasks; it defaults to 16g there and is left to the launcher otherwise.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", driver_memory or "16g")
    elif driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the driver's folder, where it is not installed."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder; return it.

    The folder comes from the session setting ``spark.checkpoint.dir``, which a
    cluster points at shared storage so checkpoints survive executor loss. In
    local mode (one machine) an unset folder is replaced by a new local one; on
    a cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder so "
                "checkpointed tables survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
