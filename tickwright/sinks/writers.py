"""Writers with the guarantees the serving side needs.

* Feed topics (raw frames, flat trades, keyed records) go to Kafka when a
  bootstrap address is given, else to a folder; reruns replace the same
  output, so no message is written twice.
* The keyed table is published as a new complete snapshot folder per update;
  readers take the newest snapshot that finished writing, so they never see
  half a merge.
* The price history and the statistics store are partitioned by day; a
  rewrite replaces only the partitions it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def content_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a listing, no data read)."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def kafka_address(address: str) -> tuple[str, str]:
    """Servers and topic of ``kafka://host:port[,host:port]/topic``."""
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    return servers, topic


def in_arrival_order(records: DataFrame, key: str) -> DataFrame:
    """Keyed records (with msg_id and pos) dealt out by key, each key's in the order of arrival.

    One task holds all records of a key and passes them on one after the
    other, so a topic that deals records out by key keeps this order.
    """
    return records.repartition(key).sortWithinPartitions(key, "msg_id", "pos")


def in_key_order(records: DataFrame, key: str) -> DataFrame:
    """Keyed records (with msg_id and pos) sorted by key and arrival over all tasks.

    For folders and readers, where one task after the other keeps the order:
    a frequent key's records are cut into ranges of arrival, and no task needs all of them.
    """
    return records.orderBy(key, "msg_id", "pos")


def write_topic(df: DataFrame, target: str, kafka_bootstrap: str | None = None,
                ordered_by: str | None = None) -> None:
    """Write ``value`` (and ``key`` if present) records to a Kafka topic or a folder.

    Records with a key and an arrival (msg_id, pos) go out in the order of
    arrival within each key; others in ``ordered_by`` order when given. A
    folder gets them as Parquet, replacing earlier output of the same run.
    """
    if {"key", "msg_id", "pos"} <= set(df.columns):
        out = in_arrival_order(df, "key")
    else:
        out = df.orderBy(ordered_by) if ordered_by else df
    if kafka_bootstrap:
        cols = [c for c in ("key", "value") if c in df.columns]
        (out.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in cols]).write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_bootstrap).option("topic", target).save())
        return
    out.write.mode("overwrite").parquet(target)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def snapshot_path(base: str, version: int) -> str:
    return os.path.join(base, f"v={version:012d}")


def read_snapshot(spark: SparkSession, base: str, version: int) -> DataFrame | None:
    """Snapshot ``version`` if it was committed, else None."""
    path = snapshot_path(base, version)
    if version < 0 or not path_exists(spark, os.path.join(path, SUCCESS)):
        return None
    return spark.read.parquet(path)


def publish_snapshot(df: DataFrame, base: str, version: int) -> str:
    """Write a complete snapshot of a keyed table as version ``version``.

    The snapshot becomes visible to ``read_latest_snapshot`` only once Spark
    has committed it (its success marker exists). Writing the same version
    again replaces it with the same content.
    """
    target = snapshot_path(base, version)
    df.write.mode("overwrite").parquet(target)
    return target


class RecentSnapshots:
    """Publishes a keyed table's snapshots and removes those it has replaced.

    Only folders that this object has written are removed, and the last
    ``keep`` of them stay: a repeated micro-batch reads the one before it, and
    readers may still be at an older one.
    """

    def __init__(self, base: str, keep: int = 3) -> None:
        self.base, self.keep, self._written = base, keep, []

    def publish(self, df: DataFrame, version: int) -> str:
        path = publish_snapshot(df, self.base, version)
        self._written = [p for p in self._written if p != path] + [path]
        while len(self._written) > self.keep:
            fs, old = _fs(df.sparkSession, self._written.pop(0))
            fs.delete(old, True)
        return path


def latest_snapshot_path(spark: SparkSession, base: str) -> str | None:
    versions = sorted(d for d in list_dirs(spark, base) if d.startswith("v="))
    for name in reversed(versions):
        candidate = os.path.join(base, name)
        if path_exists(spark, os.path.join(candidate, SUCCESS)):
            return candidate
    return None


def read_latest_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    path = latest_snapshot_path(spark, base)
    return spark.read.parquet(path) if path else None
