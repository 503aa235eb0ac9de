"""Spark session settings for the analytics jobs.

The jobs rely on adaptive query execution for partition coalescing, runtime
broadcast decisions and skew-join splitting (one terminal can hold a large
share of all rows).  ``tune`` applies those settings to an existing session;
``local_session`` builds a small local session for tests and trials.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # What one task reads, compressed.  Its sorts and joins hold several times that.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # A side is broadcast only below this size, as every broadcast passes through
    # the driver.  Planning knows only the sizes of compressed files: ids and labels
    # take about a sixteenth of their size in memory there, often less.
    "spark.sql.sources.fileCompressionFactor": "16",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(32 * 1024 * 1024),
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the settings to an existing session."""
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, partitions: int = 8, app: str = "fleetpay") -> SparkSession:
    """A local session with the UI off and a checkpoint folder of its own."""
    b = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in SETTINGS.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # spark.checkpoint.dir cannot change on a running session; a local
    # session without one gets a context checkpoint folder of its own.
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpay-ckpt-"))
    return spark
