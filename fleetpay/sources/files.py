"""Stored data: sizes from the file listing, and tables that may not exist yet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def data_bytes(spark: SparkSession, paths: str | Iterable[str]) -> int:
    """Total size of the data files under ``paths`` (hidden and marker files excluded).

    Only the file listing is read: the ``binaryFile`` source loads file
    contents only when the ``content`` column is selected."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return 0
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    files = files.filter(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[._]"))
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written.
    Every other error is raised: a table that cannot be read is not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
