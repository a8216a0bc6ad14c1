"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "parcelflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that joins against small computed tables become broadcasts
    only when their measured size allows it, skewed partitions are split and
    small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state (replay keys, window counts) kept in RocksDB on
        # local disk and checkpointed, instead of on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    try:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (shared
    storage); a machine-local folder would be lost with its executor.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for cluster runs")
    local = tempfile.mkdtemp(prefix="parcelflow-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def saved(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and return the
    saved copy: lineage is cut, and a lost executor's work is read back instead
    of recomputed.

    A checkpoint holds whole rows, uncompressed, and every later step reads all of
    them. Parquet takes a fraction of the space, and steps read the columns they use.
    """
    path = work_path(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_in_order(df):
    """Checkpoint a small table ``df`` and return the copy, whose rows keep their
    order and partitions, for steps whose outcome depends on these."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for job outputs.

    Each call returns a new, unused location, so concurrent or repeated runs
    never overwrite one another's state.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/parcelflow/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
