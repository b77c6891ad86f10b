"""Session helpers: where jobs keep state, and filesystem checks through Hadoop.

Jobs that write tables or keep streaming progress put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scale_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings the jobs are planned for on a large cluster.

    Adaptive execution coalesces the many initial shuffle partitions to about
    256 MB each, splits skewed join partitions, and turns joins with a measured
    small side into broadcasts; streaming state lives in RocksDB.  Apply them
    when building the session; the library never changes them itself, apart
    from choosing RocksDB for the streaming state it creates.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def work_root(spark: SparkSession) -> str:
    """The session's shared folder for job state.

    Read from the session's checkpoint directory.  A cluster session without one
    is an error: a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        # Register the configured folder so DataFrame.checkpoint() can use it.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daily-events-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under ``work_root``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def settled(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new work table in the shared folder, and read back.

    Later steps neither repeat the work behind it nor depend on executors that
    may be lost meanwhile, and Spark plans joins with its real size.  Work
    tables stay under ``work_root`` for the results that read them; the
    folder's retention clears them.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, decompressed if its name says so; None if it is empty."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    stream = fs.open(p)
    try:
        body = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(body, "UTF-8")).readLine()
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def is_dir(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def holds_parquet(spark: SparkSession, path: str) -> bool:
    """True if the folder ``path`` directly holds Parquet files or partitions."""
    fs, p = _fs(spark, path)
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if name.endswith(".parquet") or (s.isDirectory() and "=" in name):
            return True
    return False
