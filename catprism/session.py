"""A SparkSession configured the way the jobs in this package expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "catprism",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, **conf) -> SparkSession:
    """Get or create a session with UTC time, adaptive execution and skew-join
    splitting on.  ``checkpoint_dir`` is applied only when the cluster names none,
    since streaming state and intermediate tables must live in a shared folder."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        if checkpoint_dir:
            spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
