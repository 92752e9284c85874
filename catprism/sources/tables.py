"""Reading named Parquet tables from a folder, and per-job working folders."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Removes the shuffle files of a query when it ends. Spark otherwise keeps them until the JVM collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that ``kept`` wrote


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large row group is read by a single task, and every
    row-expanding operator after it (unpivot, pair kernels) would then run on
    one core.  Large inputs made of many files already have enough partitions
    and pass through untouched; Catalyst still pushes filters and column
    pruning below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet``, spread over the cores."""
    return spread(spark.read.parquet(table_path(base_dir, name)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or streaming state put them here,
    never on a machine-local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back.

    Later steps start from the files: they read only the columns they need, Spark knows
    the table's size when it plans a join, and a lost executor costs only its own tasks.
    Nothing reads the shuffles behind the table again, so their files go at once.
    """
    spark, path = df.sparkSession, job_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Empties tables that ``kept`` returned, to free their space in the shared folder.

    Only for tables whose every reader has been written itself: a later read, also one
    that makes up for a lost executor, would miss the rows.
    """
    for table in tables:
        table.sparkSession.range(0, numPartitions=1).write.mode("overwrite").parquet(_folders.pop(table))


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/catprism/{name}/{uuid.uuid4().hex}"
