"""Exactly-once sinks for micro-batch jobs.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
totals changed together with their new totals.  ``write_versions`` stores each
batch's rows under ``<table>/_batch=<id>``, overwriting that folder, so a batch
replayed after a failure replaces its own output instead of adding to it.
``read_latest`` takes the newest version of every key, which is its current
total.  Between them the checkpoint of the streaming query guarantees each input
file is counted once, also across a stop and restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catprism.operators.versions import current_rows

BATCH = "_batch"


def write_versions(table_dir: str):
    """A ``foreachBatch`` function that appends one idempotent version per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/{BATCH}={batch_id}")

    return write


def read_latest(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key of a versioned table."""
    versions = spark.read.parquet(table_dir)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.desc(BATCH))
    return (versions.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r", BATCH))


def write_batches(tables: dict[str, str], split):
    """A ``foreachBatch`` function that splits each batch into several tables.

    ``split(batch)`` returns ``{name: DataFrame}``; each part is written to
    ``<tables[name]>/_batch=<id>`` with overwrite, so a replayed batch never
    duplicates rows in any of them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, part in split(batch).items():
                part.write.mode("overwrite").parquet(f"{tables[name]}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row a ``write_batches`` table holds, without the batch column."""
    return spark.read.parquet(table_dir).drop(BATCH)


def write_current(table_dir: str, key: str, version: str, fold_every: int = 20):
    """A ``foreachBatch`` function that keeps one current row of each key.

    Each batch stores its own current rows. Which row is current doesn't depend on the order
    in which they are compared, so no state is held between batches and a late correction
    needs no care. Every ``fold_every`` batches all rows so far are folded to one row of each
    key, so a reader never has more than that many batches to compare. A batch replayed after
    a failure replaces what it wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        own = current_rows(batch, key, version)
        if (batch_id + 1) % fold_every == 0:
            before = _since_fold(batch.sparkSession, table_dir, batch_id - 1, fold_every) if batch_id else None
            folded = current_rows(before.unionByName(own), key, version) if before else own
            folded.write.mode("overwrite").parquet(f"{table_dir}/folded/{BATCH}={batch_id}")
        own.write.mode("overwrite").parquet(f"{table_dir}/changed/{BATCH}={batch_id}")

    return write


def _since_fold(spark: SparkSession, table_dir: str, last: int, fold_every: int) -> DataFrame:
    """The last folded table up to batch ``last`` and what changed after it."""
    folded = (last + 1) // fold_every * fold_every - 1
    rows = spark.read.parquet(f"{table_dir}/changed").where(F.col(BATCH).between(folded + 1, last)).drop(BATCH)
    return rows.unionByName(spark.read.parquet(f"{table_dir}/folded/{BATCH}={folded}")) if folded >= 0 else rows


def read_current(spark: SparkSession, table_dir: str, key: str, version: str, fold_every: int = 20) -> DataFrame:
    """The current row of each key of a table that ``write_current`` keeps."""
    last = spark.read.parquet(f"{table_dir}/changed").agg(F.max(BATCH)).first()[0]
    return current_rows(_since_fold(spark, table_dir, -1 if last is None else last, fold_every), key, version)
