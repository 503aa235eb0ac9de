"""Tables that one run writes and reads again, in the shared checkpoint folder.

A written table cuts the lineage: work before it survives the loss of an
executor and is not repeated for each later reader.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetpay.sources.mirror import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
