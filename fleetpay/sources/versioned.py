"""Stored tables whose rows can be replaced without ever being missing.

A table is divided into blocks, such as event days.  A commit writes the new
content of some blocks into a folder of its own, and then appends one small file
to the table's log that names those blocks and the folder.  Until that file is
there, readers see the former content; once it is, they see the new one.  A job
stopped at any point therefore loses nothing, and what it left half-written is
never read.

The log also carries a mark, such as the latest sync time applied, so data and
progress change in the same instant.

    <path>/log/                          one file for each commit
    <path>/data/<commit>/block=<block>/  the rows

Only one job may write to a table at a time.  Former content stays on disk, for
readers that still use it, until the folder's owner clears it away.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.sources.files import read_if_exists

LOG = "version bigint, block string, folder string, mark string"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, block: Column):
        """``block`` gives the block of a row.  Reading lists the folder of each
        block, so there should be at most some thousand."""
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.block = F.coalesce(block.cast("string"), F.lit("none"))

    def _log(self) -> DataFrame:
        found = read_if_exists(self.spark, os.path.join(self.path, "log"), LOG)
        return self.spark.createDataFrame([], LOG) if found is None else found

    def last_commit(self) -> tuple[int, str | None]:
        """Number and mark of the latest commit; ``(0, None)`` before the first."""
        version, mark = self._log().agg(F.max("version"), F.max_by("mark", "version")).first()
        return version or 0, mark

    def read(self, blocks: DataFrame | None = None) -> DataFrame:
        """The current rows, or only those of the blocks listed in column ``block``."""
        log = self._log().filter(F.col("block").isNotNull())
        if blocks is not None:
            log = log.join(blocks.select("block").distinct(), "block", "left_semi")
        folders = [r["folder"] for r in log.groupBy("block").agg(F.max_by("folder", "version").alias("folder")).collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.path, "data", f) for f in folders])

    def touched(self, rows: DataFrame) -> DataFrame:
        """The blocks of ``rows``, as a table with column ``block``."""
        return rows.select(self.block.alias("block")).distinct()

    def replace(self, rows: DataFrame, mark: str | None = None) -> None:
        """Make ``rows`` the whole content of every block that occurs in them.
        Other blocks stay.  Without rows only the mark is recorded."""
        self._commit(self._write(rows), mark)

    def upsert(self, rows: DataFrame, keys: list[str], mark: str | None = None) -> None:
        """Add ``rows`` in place of the rows that equal one of them in ``keys``.

        Rows with equal keys must belong to one block.  ``rows`` is evaluated more
        than once."""
        kept = self.read(self.touched(rows)).join(rows.select(*keys).distinct(), keys, "left_anti")
        self.replace(rows.select(*self.schema.fieldNames()).unionByName(kept), mark)

    def _write(self, rows: DataFrame) -> list[tuple[str, str]]:
        """Write ``rows`` and return their blocks and folders.  Nobody reads them yet."""
        commit = uuid.uuid4().hex
        target = os.path.join(self.path, "data", commit)
        keyed = rows.select(*self.schema.fieldNames(), self.block.alias("block"))
        # One block for each task; adaptive execution splits the large ones.  Streams run
        # without it and ignore the hint: there, only the shuffle before it keeps each task
        # from writing a file for every block.
        keyed.repartition("block").hint("rebalance", "block").write.partitionBy("block").parquet(target)
        written = read_if_exists(self.spark, target, T.StructType([*self.schema.fields, T.StructField("block", T.StringType())]))
        files = written.select("block", F.regexp_extract("_metadata.file_path", r"/(block=[^/]*)/[^/]*$", 1).alias("folder")).distinct()
        return [(r["block"], os.path.join(commit, r["folder"])) for r in files.collect()]

    def _commit(self, written: list[tuple[str, str]], mark: str | None) -> None:
        """Let readers see ``written``: the log gains a single file, or none."""
        version = self.last_commit()[0] + 1
        entries = [(version, block, folder, mark) for block, folder in written] or [(version, None, None, mark)]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "log"))
