"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.session import new_run_folder

ROW = "_row_key"

# Folders made in each open block of ``recorded_folders``, the innermost last.
_recorded: list[list[str]] = []


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``, deleted when the session's JVM ends."""
    path = new_run_folder(spark, job)
    files, hadoop_path = _file_system(spark, path)
    files.deleteOnExit(hadoop_path)
    if _recorded:
        _recorded[-1].append(path)
    return path


@contextmanager
def recorded_folders() -> Iterator[list[str]]:
    """Lists the folders that ``new_folder`` makes inside the block."""
    _recorded.append([])
    try:
        yield _recorded[-1]
    finally:
        _recorded.pop()


def delete_unread(spark: SparkSession, folders: list[str], docs: DataFrame) -> None:
    """Delete those of the recorded ``folders`` that ``docs`` does not read."""
    files = docs.inputFiles() if folders else []
    for path in folders:
        if not any(f"{path}/".split(":")[-1] in file for file in files):
            system, hadoop_path = _file_system(spark, path)
            system.delete(hadoop_path, True)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and continue from the written copy.

    For results that later steps read more than once: the copy survives lost executors, cuts the
    lineage and is read back column by column.
    """
    path = new_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, job: str) -> DataFrame:
    """A staged copy of ``docs`` with a distinct number per row in the column ``ROW``.

    Tells rows apart whose ids are null or repeated. The numbers are written with the rows, so that
    every later read finds the same ones.
    """
    return stage(docs.withColumn(ROW, F.monotonically_increasing_id()), job)


def without_rows(keyed: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    """The rows of ``with_row_keys`` whose key is not in ``dropped``, without the keys.

    The keys are written first: Spark then knows their size and moves the texts only if the keys are
    too many to broadcast.
    """
    return keyed.join(stage(dropped.select(ROW), job), ROW, "left_anti").drop(ROW)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
