"""Session helpers: shared scratch space, settings held for one action, a builder.

Jobs that must materialise an intermediate result (a staged upsert, a table
version, a streaming checkpoint) write it under the session's checkpoint
directory, ``spark.checkpoint.dir``, which on a cluster names a shared,
fault-tolerant file system.  Nothing is written to a machine-local temporary
folder unless Spark itself runs on one machine.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, made known to the SparkContext.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only a single-machine session without one gets a fresh local
    directory; a cluster session without one is an error, because a local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared file system"
            )
        configured = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique, not yet existing folder path under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerline/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (a metadata call)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a path or a pattern such as ``in/*.parquet`` names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [pattern] if fs.exists(p) else [s.getPath().toString() for s in fs.globStatus(p) or []]


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``orders_5f3a...``."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


@contextlib.contextmanager
def held_setting(spark: SparkSession, key: str, value):
    """Set a session setting for the duration of a block, then restore it.

    Spark reads planner settings such as ``spark.sql.autoBroadcastJoinThreshold``
    when an action plans the query, not when the DataFrame is built, so the
    action itself must run inside the block.
    """
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` now and cut its lineage with a reliable checkpoint.

    The copy lives under the checkpoint directory, so a lost executor does
    not force the whole upstream plan to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over the cluster's cores when they arrive in fewer
    partitions than that, for CPU-heavy per-row work.

    A Parquet row group is never split, so a large single-group file reaches
    one task; input already read in enough partitions is left as it is, with
    no added shuffle.  Meant for rows read straight from files (or a
    streaming micro-batch), whose partitions Spark counts without running a
    job.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


# Target bytes of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024
# Beyond so many partitions the bookkeeping of map and reduce pairs costs more
# than larger partitions do.
MOST_PARTITIONS = 20_000


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size of the files under ``paths`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return total


def size_shuffles_for(spark: SparkSession, total_input_bytes: int) -> int:
    """Set the initial shuffle partition count from the input size.

    One partition per advisory size of input, never fewer than twice the
    cores; adaptive execution then merges partitions that come out small, so
    a generous start costs little while a too-small one spills.  Very large
    inputs get larger partitions, not more than ``MOST_PARTITIONS``.  Returns
    the count set.
    """
    cores = spark.sparkContext.defaultParallelism
    size = max(ADVISORY_PARTITION_BYTES, -(-total_input_bytes // MOST_PARTITIONS))
    wanted = max(2 * cores, -(-total_input_bytes // size))
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(size))
    return wanted


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs.

    Adaptive execution re-plans joins, coalesces small shuffle partitions at
    run time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if os.environ.get("LEDGERLINE_EVENT_LOG_DIR"):
        builder = builder.config("spark.eventLog.enabled", "true").config(
            "spark.eventLog.dir", os.environ["LEDGERLINE_EVENT_LOG_DIR"]
        )
    return builder.getOrCreate()
