"""Access to the raw mirror tables as DataFrames with declared schemas.

``Mirror`` is the one object every job receives.  It reads each table lazily
(Parquet scans with column pruning and filter pushdown left to Catalyst) and
memoizes the derived inputs that many reports share: payments with delivered
copies removed, and the single card-detail row chosen for each payment.
"""

from __future__ import annotations

import datetime
import os
import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpay.sources.schema import MIRROR_SCHEMAS, check_schema

# Card-detail columns a job may ask for, besides the key.
CARD_COLUMNS = (
    "response_code",
    "application_label",
    "pos_entry_mode",
    "aid",
    "pan",
    "issuer",
    "rrn",
    "auth_id",
    "amount",
    "transaction_duration_s",
    "vend_duration_s",
)

# The columns needed to derive the response code and the mis-tap flag.
CARD_BASIC = ("response_code", "pos_entry_mode", "aid", "pan")

# (application id, table location) pairs whose footer schema was already
# compared with the declared one: each input is checked once per application,
# not once per report opened on it.
_CHECKED: set[tuple[str, str]] = set()


class Mirror:
    """The raw tables of one pinned input version."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], path: str | None = None):
        self.spark = spark
        self._tables = dict(tables)
        self.path = path
        self._memo: dict[object, DataFrame] = {}
        # A pinned payment star shared by the sections of one report run.
        self.fact: DataFrame | None = None
        # Last day of the growth population, without and with unknown units left out.
        self.last_days: dict[bool, datetime.date | None] = {}
        # Whether the payments are cut to a range of event times or to some terminals.
        self.is_part = False

    # ------------------------------------------------------------------ reading
    @classmethod
    def read(cls, spark: SparkSession, path: str, names: Iterable[str] | None = None,
             validate: bool = True) -> "Mirror":
        """Open the tables under ``path`` (``<path>/<table>.parquet``).

        With ``validate`` the footer schema of each table is compared with the
        declared one and a missing table or a type change raises at once.
        Tables are opened on first use when ``names`` is None.
        """
        m = cls(spark, {}, path)
        m._validate = validate
        for n in names or ():
            m.table(n)
        return m

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.path is None:
                raise KeyError(f"table {name} not available")
            declared = MIRROR_SCHEMAS[name]
            location = os.path.join(self.path, f"{name}.parquet")
            checked = (self.spark.sparkContext.applicationId, location)
            if getattr(self, "_validate", True) and checked not in _CHECKED:
                found = self.spark.read.parquet(location).schema
                check_schema(name, found, declared)
                _CHECKED.add(checked)
            self._tables[name] = self.spark.read.schema(declared).parquet(location)
        return self._tables[name]

    def open_all(self) -> None:
        """Open every table there is.  An opened table keeps its list of files."""
        for name in MIRROR_SCHEMAS:
            try:
                self.table(name)
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def payment_cashless(self) -> DataFrame:
        return self.table("payment_cashless")

    @property
    def vends(self) -> DataFrame:
        return self.table("vends")

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def orgs(self) -> DataFrame:
        return self.table("orgs")

    @property
    def modules(self) -> DataFrame:
        return self.table("modules")

    @property
    def module_details(self) -> DataFrame:
        return self.table("module_details")

    @property
    def ce_snapshots(self) -> DataFrame:
        return self.table("ce_snapshots")

    @property
    def ce_org_snapshots(self) -> DataFrame:
        return self.table("ce_org_snapshots")

    def register_views(self, names: Iterable[str] = tuple(MIRROR_SCHEMAS)) -> None:
        """Expose the tables as temporary views for ad-hoc ``spark.sql``."""
        for n in names:
            self.table(n).createOrReplaceTempView(n)

    def between(self, lo: str | Column | None = None, hi: str | Column | None = None) -> "Mirror":
        """This mirror with only the payments of event times in [lo, hi).

        The cut comes before delivered copies are removed (copies of a payment
        are identical) and before any join, so it reaches the Parquet scan.
        Card rows are cut to the remaining payments."""
        def cut(df: DataFrame, ts: str) -> DataFrame:
            for bound, keeps in ((lo, F.col(ts).__ge__), (hi, F.col(ts).__lt__)):
                if bound is not None:
                    df = df.filter(keeps((F.lit(bound) if isinstance(bound, str) else bound).cast("timestamp_ntz")))
            return df

        part = self._part()
        if self.fact is not None:
            part.fact = cut(self.fact, "ts")
        part._tables["payments"] = cut(self.payments, "pos_localtime_at")
        return part

    def of_terminals(self, serials: DataFrame) -> "Mirror":
        """This mirror with only the units named in ``serials`` (column ``sn``),
        their vends and the payments of those.

        The cut goes from the small tables to the large ones, so the rows of
        other terminals, however busy, take part in no later join."""
        part = self._part()
        if self.fact is not None:
            part.fact = self.fact.join(serials, "sn", "left_semi")
            return part
        units = self.units.join(serials, "sn", "left_semi")
        vends = self.vends.join(units.select(F.col("id").alias("unit_id")), "unit_id", "left_semi")
        payments = self.payments.join(vends.select(F.col("id").alias("vend_id")), "vend_id", "left_semi")
        part._tables.update(units=units, vends=vends, payments=payments)
        return part

    def with_payments(self, payments: DataFrame) -> "Mirror":
        """This mirror with only ``payments``, a selection of its own."""
        part = self._part()
        part._tables["payments"] = payments
        return part

    def _part(self) -> "Mirror":
        part = Mirror(self.spark, self._tables, self.path)
        part._validate = getattr(self, "_validate", True)
        part.is_part = True
        return part

    # ------------------------------------------------------------- shared inputs
    def memo(self, key: object, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def distinct_payments(self) -> DataFrame:
        """One row per payment id.  Copies of an id are identical, so any copy
        stands for all; the shuffle is on ``id`` and the result stays hash
        partitioned by it for the card-detail join."""
        return self.memo("distinct_payments", lambda: self.payments.dropDuplicates(["id"]))

    def cards(self, columns: Iterable[str] = CARD_BASIC) -> DataFrame:
        """One card-detail row per payment: the row with the lowest ``rrn``, then
        the lowest value of each other column in table order, NULL last.
        The columns up to the last one asked for are read, and the aggregate
        combines map-side before the shuffle on ``payment_id``."""
        wanted = {*CARD_BASIC, *columns} - {"rrn"}
        last = max(CARD_COLUMNS.index(c) for c in wanted)
        cols = tuple(c for c in CARD_COLUMNS[:last + 1] if c != "rrn")
        key = ("cards", cols)

        def build() -> DataFrame:
            order = [x for c in ("rrn", *cols) for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
            best = F.min(F.struct(*order)).alias("_best")
            rows = self.payment_cashless
            if self.is_part:
                rows = rows.join(self.payments.select(F.col("id").alias("payment_id")), "payment_id", "left_semi")
            picked = rows.groupBy("payment_id").agg(best)
            return picked.select(
                "payment_id",
                F.lit(True).alias("has_card"),
                F.col("_best.rrn").alias("rrn"),
                *[F.col(f"_best.{c}").alias(c) for c in cols],
            )

        return self.memo(key, build)

    # ------------------------------------------------------------------ pinning
    def pin(self, base: DataFrame, name: str) -> DataFrame:
        """Materialize ``base`` under the session's checkpoint folder and read it
        back, so every report section sees the same rows and lineage is cut."""
        folder = checkpoint_dir(self.spark)
        target = os.path.join(folder, f"pinned-{name}-{uuid.uuid4().hex}")
        base.write.mode("error").parquet(target)
        return self.spark.read.parquet(target)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder.  A cluster
    session raises instead, as its executors would not see such a folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[[^,\]]*(,\d+)?\])?$", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for pinned inputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpay-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder
