"""Session settings and the shared folder for checkpoints and job state."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins at
# run time (small sides become broadcasts only once their real size is known),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tickwright", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder, so tests and single-machine runs work; a
    cluster session must name a shared folder, since executors can be lost and
    a machine-local folder would not survive them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder for job state and checkpoints")
    root = tempfile.mkdtemp(prefix="tickwright-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(spark: SparkSession, input_bytes: int, expansion: float = 3.0,
                           partition_bytes: int = PARTITION_BYTES,
                           max_partitions: int = 100_000) -> int:
    """Partitions of about ``partition_bytes`` for ``input_bytes`` of landed data."""
    cores = spark.sparkContext.defaultParallelism
    wanted = int(input_bytes * expansion // partition_bytes) + 1
    return min(max(cores, wanted), max(cores, max_partitions))


def size_shuffles(spark: SparkSession, input_bytes: int, expansion: float = 3.0,
                  partition_bytes: int = PARTITION_BYTES, max_partitions: int = 100_000) -> int:
    """Set the shuffle partition count for a job reading ``input_bytes``.

    Decoded trades take more room than the compressed landed frames
    (``expansion``); partitions of about ``partition_bytes`` fit executor
    memory, and adaptive execution coalesces them when they come out
    smaller. Never fewer partitions than cores; beyond ``max_partitions``
    partitions grow instead (and spill), which keeps shuffle bookkeeping on
    the driver bounded. Returns the count.
    """
    count = shuffle_partitions_for(spark, input_bytes, expansion, partition_bytes, max_partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    return count


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Needed only where Python runs in tasks (the streaming state function).
    The package is zipped once per application into the checkpoint root, a
    folder every executor can read, and added with ``addPyFile``; a package
    installed on the executors makes this a harmless repeat.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tickwright-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tickwright"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    target = os.path.join(checkpoint_root(spark), f"tickwright-{uuid.uuid4().hex[:8]}.zip")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dest = jvm.org.apache.hadoop.fs.Path(target)
    dest.getFileSystem(conf).copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dest)
    shutil.rmtree(staging)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
