"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: times are compared and printed in UTC, and a payload
# that repeats a name is still read, so that the fault is put down to that field.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale; applied only where the session leaves them unset.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Records take several times their shuffled size when a task sorts them, often in more than one sort at once.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Small partitions are joined up to that size, but large ones are not split: a few would grow with the data.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "512",
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the rules depend on to a running session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in SCALE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor and the driver can
    reach (HDFS, S3, ...). The session's setting wins; it is an error to run
    the jobs that cut lineage or keep state without one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        # A local-mode session runs on one machine, so a private folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="routecast-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used between the stages of the alert replay: each stage reads its input
    more than once (two-level ordering), so without a cut the plan would be
    re-derived, and re-optimized, once per reference. The copy is columnar, so that
    it is small and later stages read only the columns they use.
    """
    path = new_run_folder(df.sparkSession, "stages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
