"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``, which a cluster must set.  When a local
    session names none, a folder under the session's warehouse is registered, so
    ``DataFrame.checkpoint()`` and the written work tables share one place.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_logmart_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's tables under the shared checkpoint root.

    ``key`` (usually the input folder) makes reruns on the same input land in
    the same place, so a rerun replaces what the previous run wrote.  Without
    a key every call gets a fresh folder.
    """
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12] if key else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/logmart/{job}/{tag}"


def configure(spark: SparkSession) -> SparkSession:
    """Settings that every logmart job expects on its session.

    Times are wall-clock times without zone, stored and rendered as UTC;
    adaptive execution re-plans joins and coalesces partitions at run time;
    dynamic partition overwrite makes day-partitioned writes replace only the
    days present in the input.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths``: name, length and modification time.

    Layers derived from an input are reused only while this digest is unchanged.
    """
    digest = hashlib.sha1()
    for path in paths:
        hadoop_path, fs = _filesystem(spark, path)
        if not fs.exists(hadoop_path):
            digest.update(f"{path}:missing".encode("utf-8"))
            continue
        files = fs.listFiles(hadoop_path, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None when it does not exist."""
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file, replacing an earlier one."""
    hadoop_path, fs = _filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a mounted file system, or None for one in another store."""
    hadoop_path, fs = _filesystem(spark, path)
    return hadoop_path.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has just made itself."""
    hadoop_path, fs = _filesystem(spark, path)
    fs.delete(hadoop_path, True)


def cluster_settings(input_bytes: int, executor_cores: int = 8, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions are sized so each holds about ``partition_bytes`` of
    the raw input (adaptive execution coalesces small ones and splits skewed
    ones); scan splits stay at 128 MiB so a task's input fits in memory.
    """
    shuffle = max(executor_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
