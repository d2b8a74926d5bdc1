"""Session settings and shared storage locations.

The engine relies on adaptive query execution for runtime re-planning: it
coalesces small shuffle partitions, turns joins into broadcasts when a side turns
out small, and splits skewed join partitions.  Scratch data (stream checkpoints,
staged copies) always goes under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Keeps the state of stream joins on disk instead of in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "martcraft",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the engine's recommended settings.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128-256 MB of the largest table's shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh private folder, because a
    machine-local folder is useless to a cluster's executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        current = tempfile.mkdtemp(prefix="martcraft-checkpoints-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables: the session's ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size on storage of the given files or folders (missing paths count 0)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return int(total)


def size_shuffle_partitions(
    spark: SparkSession,
    paths: list[str],
    target_bytes: int = 256 * 1024 * 1024,
    expansion: float = 3.0,
    minimum: int | None = None,
) -> int:
    """Set ``spark.sql.shuffle.partitions`` for inputs of the given size and return it.

    Compressed columnar input grows when decoded and shuffled, so the estimate is
    input bytes x ``expansion`` / ``target_bytes``, never below the default
    parallelism.  Adaptive execution then coalesces partitions that turn out small.
    """
    floor = minimum or spark.sparkContext.defaultParallelism
    estimate = int(input_bytes(spark, paths) * expansion / target_bytes) + 1
    partitions = max(floor, estimate)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions
