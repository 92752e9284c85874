"""Structured Streaming versions of the case reports.

Every job reads files as they land in a folder, keeps its state in the
checkpoint folder it is given (which must be shared by the cluster) and writes
through an exactly-once sink, so it can be stopped and restarted at any point
without losing or double-counting a record.  ``trigger`` is passed to
``DataStreamWriter.trigger``; ``{"availableNow": True}`` processes what has
landed and stops, ``{"processingTime": "1 minute"}`` keeps running.

Nothing is dropped for lateness: the aggregations keep one state row per key
(label, month, column), which is bounded by the number of keys rather than by
the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from catprism.functions.columns import q, row_digest
from catprism.operators.profile import missing_totals
from catprism.sources.exports import parse_lines
from catprism.streaming.sinks import read_batches, read_latest, write_batches, write_current, write_versions

#: Spark takes the number of state partitions of a new stream from this setting.
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore"
#: Keeps state on the executors' disks, where it may outgrow their memory; each batch saves only its changes.
ON_DISK = {f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true"}


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint_dir: str, trigger: dict, name: str) -> StreamingQuery:
    return (writer.option("checkpointLocation", checkpoint_dir)
            .queryName(name).trigger(**trigger).start())


def _run_with_state(spark: SparkSession, writer, checkpoint_dir: str, trigger: dict, name: str,
                    settings: dict[str, str] | None = None) -> StreamingQuery:
    """Starts a job with one partition of its state for each core.

    Every partition costs each batch a task, state files and an output file. A restarted
    stream keeps the number and the ``settings`` that it first started with.
    """
    cores = min(int(spark.conf.get(STATE_PARTITIONS)), spark.sparkContext.defaultParallelism)
    wanted = {STATE_PARTITIONS: str(cores)} | (settings or {})
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        return _run(writer, checkpoint_dir, trigger, name)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _versioned(agg: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict,
               name: str) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(write_versions(table_dir))
    return _run_with_state(agg.sparkSession, writer, checkpoint_dir, trigger, name)


def start_value_counts(stream: DataFrame, cols: Sequence[str], table_dir: str,
                       checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Keep ``(column_name, value, n)`` label counts of ``cols`` up to date."""
    long = (stream.select(*[q(c).cast("string").alias(c) for c in cols])
            .unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull()))
    agg = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return _versioned(agg, table_dir, checkpoint_dir, trigger, "value_counts")


def value_counts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current label counts, ranked within their column by count, ties by label."""
    latest = read_latest(spark, table_dir, ["column_name", "value"])
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return latest.withColumn("rank", F.row_number().over(w).cast("bigint"))


def start_counts_by(stream: DataFrame, keys: Sequence[str], table_dir: str,
                    checkpoint_dir: str, trigger: dict, name: str) -> StreamingQuery:
    """Keep row counts per combination of ``keys`` (all non-null) up to date."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & q(k).isNotNull()
    agg = stream.where(cond).groupBy(*[q(k) for k in keys]).agg(F.count(F.lit(1)).alias("n"))
    return _versioned(agg, table_dir, checkpoint_dir, trigger, name)


def start_monthly_windows(stream: DataFrame, ts: str, table_dir: str, checkpoint_dir: str,
                          trigger: dict) -> StreamingQuery:
    """Keep row counts per calendar month (UTC) of ``ts`` up to date."""
    month = F.date_trunc("month", q(ts)).alias("window_start")
    agg = stream.where(q(ts).isNotNull()).groupBy(month).agg(F.count(F.lit(1)).alias("n"))
    return _versioned(agg, table_dir, checkpoint_dir, trigger, "publication_windows")


def start_missing_report(stream: DataFrame, cols: Sequence[str], table_dir: str,
                         checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Keep per-column null, blank and marker counts up to date."""
    long = (stream.select(*[q(c).cast("string").alias(c) for c in cols])
            .unpivot([], list(cols), "column_name", "value"))
    agg = missing_totals(long).select("column_name", "rows", "nulls", "blanks", "sentinels")
    return _versioned(agg, table_dir, checkpoint_dir, trigger, "missing_report")


def missing_report_table(spark: SparkSession, table_dir: str) -> DataFrame:
    from catprism.functions.stats import dbl, round_half_even

    latest = read_latest(spark, table_dir, ["column_name"])
    missing = F.col("nulls") + F.col("blanks") + F.col("sentinels")
    return latest.select("column_name", "nulls", "blanks", "sentinels", missing.alias("missing"),
                         round_half_even(F.lit(100.0) * dbl(missing) / dbl("rows"), 2)
                         .alias("pct_missing"))


def start_dedupe(stream: DataFrame, key: str, out_dir: str, checkpoint_dir: str,
                 trigger: dict) -> StreamingQuery:
    """Emit each distinct row once, however late a repeat arrives.

    The state holds ``(key, digest)`` of every row seen; the file sink's commit
    log makes the appended output exactly-once across restarts.
    """
    cols = stream.columns
    keyed = stream.withColumn("_digest", row_digest(stream, cols))
    out = keyed.dropDuplicates([key, "_digest"]).drop("_digest")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _run_with_state(stream.sparkSession, writer, checkpoint_dir, trigger, "dedupe", ON_DISK)


def start_current_rows(stream: DataFrame, key: str, version: str, table_dir: str, checkpoint_dir: str,
                       trigger: dict) -> StreamingQuery:
    """Keep the row of each key with the latest ``version`` up to date; read it with ``sinks.read_current``.

    A correction replaces the earlier row however late it arrives, and an older version that
    arrives later replaces nothing.
    """
    return _run(stream.writeStream.foreachBatch(write_current(table_dir, key, version)), checkpoint_dir, trigger, "current_rows")


def start_ingest(stream: DataFrame, columns: Sequence[str], integer_columns: Sequence[str],
                 typed_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 trigger: dict) -> StreamingQuery:
    """Parse export lines as they land; append typed rows and quarantined lines
    to two tables, each batch exactly once."""

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        typed, bad = parse_lines(batch, columns, integer_columns)
        return {"typed": typed, "quarantine": bad}

    writer = stream.writeStream.foreachBatch(
        write_batches({"typed": typed_dir, "quarantine": quarantine_dir}, split))
    return _run(writer, checkpoint_dir, trigger, "ingest")


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain and surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


__all__ = ["read_batches", "read_latest"]
