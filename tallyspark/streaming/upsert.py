"""Batch-by-batch maintenance of the curated table.

For every batch the store keeps, per transaction id, the batch's best record
(smallest ``(source, record_no)``) together with its curated row and whether
it passed curation.  Curation after keep-first is row-wise, so a record's
curated row never changes once computed.  The current winner of an id is the
best record over all committed batches; the stored curated table holds the
winners that passed.  Because "best" is a minimum, the result does not depend
on batch boundaries or arrival order, and replaying a batch changes nothing.

With ``track_monthly`` each batch also commits its change to monthly revenue
and orders: the contribution of every winner it replaces is subtracted and
that of the new winner added, so no transaction counts twice.  ``track_purchases`` does
the same for the days on which customers buy.

Every ``compact_every`` batches the current winners are written as a
snapshot (committed like a batch), and reads take the latest snapshot plus
the batches after it, so the work of a read does not grow with the number of
batches merged so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.clean import parse_dates
from tallyspark.operators.customers import identified
from tallyspark.operators.dedup import keep_first_by_key
from tallyspark.options import CurateOptions
from tallyspark.plans.curate import annotate_winners
from tallyspark.schema import CURATED_COLUMNS, TOTAL_TYPE
from tallyspark.streaming.log import BatchLog

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("revenue", TOTAL_TYPE),
        T.StructField("orders", T.LongType()),
    ]
)
PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("orders", T.LongType()),
    ]
)
#: What is needed of a curated row to tell which record wins and what it counts for.
CHANGE_COLUMNS = (
    "transaction_id",
    "source",
    "record_no",
    "passed",
    "customer_id",
    "transaction_date",
    "year_month",
    "revenue",
)


class CuratedStore:
    """Curated table maintained from batches of stacked feed records."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalogue: DataFrame,
        options: CurateOptions = CurateOptions(),
        track_monthly: bool = False,
        track_purchases: bool = False,
        compact_every: int = 20,
    ):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.snapshots = BatchLog(spark, f"{root}/_snapshots")
        self.compact_every = compact_every
        self.catalogue = catalogue
        self.options = options
        self.track_monthly = track_monthly
        self.track_purchases = track_purchases
        self._schema: T.StructType | None = None

    def _annotate(self, records: DataFrame) -> DataFrame:
        known = records.where(F.col("transaction_id").isNotNull())
        best = keep_first_by_key(parse_dates(known, options=self.options))
        return annotate_winners(best, self.catalogue, self.options)

    def _winner_schema(self, sample: DataFrame) -> T.StructType:
        if self._schema is None:
            self._schema = self._annotate(sample.limit(0)).schema
        return self._schema

    def next_batch_id(self) -> int:
        return self.log.next_batch_id()

    def winners(self, schema_from: DataFrame | None = None) -> DataFrame:
        """The winning record of every id over all committed batches, with its
        curated row and ``passed`` flag."""
        if self._schema is None and schema_from is None:
            raise ValueError("pass a frame of records to learn the schema from")
        schema = self._winner_schema(schema_from) if schema_from is not None else self._schema
        return self._current(schema)

    def _current(self, schema: T.StructType) -> DataFrame:
        """Keep-first over the latest snapshot and the batches after it.  Each of them has
        one row per id, so a single one is taken as it is."""
        snaps = self.snapshots.committed()
        upto = max(snaps) if snaps else None
        later = sum(upto is None or batch > upto for batch in self.log.committed())
        if upto is not None and not later:
            return self._snapshot_rows(schema, upto)
        rows = self.log.read("winners", schema, after=upto)
        if upto is None and later <= 1:
            return rows
        if upto is not None:
            rows = rows.unionByName(self._snapshot_rows(schema, upto))
        return keep_first_by_key(rows, ("transaction_id",), ("source", "record_no"))

    def _snapshot_rows(self, schema: T.StructType, upto: int) -> DataFrame:
        attempt = self.snapshots.committed()[upto]
        path = f"{self.snapshots.root}/winners/batch_id={upto}/attempt={attempt}"
        return self.spark.read.schema(schema).parquet(path)

    def compact(self) -> int | None:
        """Write the current winners as a snapshot covering every committed
        batch; returns the last batch id it covers (None when empty)."""
        done = self.log.committed()
        if not done or self._schema is None:
            return None
        upto = max(done)
        if upto in self.snapshots.committed():
            return upto
        self.snapshots.write(upto, {"winners": self._current(self._schema)})
        return upto

    def curated(self, schema_from: DataFrame | None = None) -> DataFrame:
        """The stored curated table: winners that passed curation."""
        w = self.winners(schema_from)
        return w.where("passed").select(*CURATED_COLUMNS)

    def monthly(self) -> DataFrame:
        """Monthly revenue and orders from the committed per-batch changes."""
        deltas = self.log.read("monthly", MONTHLY_SCHEMA)
        g = deltas.groupBy("year_month").agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL_TYPE).alias("revenue"),
            F.sum("orders").cast("bigint").alias("orders"),
        )
        return g.where(F.col("orders") > 0).orderBy("year_month")

    def purchase_days(self) -> DataFrame:
        """The days on which each known customer bought something."""
        changes = self.log.read("purchases", PURCHASES_SCHEMA)
        days = changes.groupBy("customer_id", "day").agg(F.sum("orders").alias("orders"))
        return days.where("orders > 0").select("customer_id", "day")

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of records and commit it; False if ``batch_id`` was
        already committed (a replay), in which case nothing changes."""
        if self.log.is_committed(batch_id):
            return False
        self._winner_schema(batch)
        # what follows from the winners is read from them as written: a batch is curated once
        tables = {"winners": self._annotate(batch)}
        if self.track_monthly:
            tables["monthly"] = lambda written: self._monthly_change(written["winners"])
        if self.track_purchases:
            tables["purchases"] = lambda written: self._purchase_change(written["winners"])
        written = self.log.write(batch_id, tables)
        if written and self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()
        return written

    def _changes(self, delta: DataFrame) -> DataFrame:
        """Curated rows that this batch's winners add (``sign`` 1) or replace (-1), with the
        columns that changes are counted by."""
        delta = delta.select(*CHANGE_COLUMNS)
        if not self.log.committed():  # there is nothing to replace
            return delta.where("passed").withColumn("sign", F.lit(1))
        ids = delta.select("transaction_id")
        previous = self._current(self._schema).select(*CHANGE_COLUMNS).join(ids, "transaction_id", "left_semi")
        both = delta.select("transaction_id", F.struct("*").alias("new")).join(
            previous.select("transaction_id", F.struct("*").alias("old")), "transaction_id", "left"
        )
        order = {side: F.struct(f"{side}.source", f"{side}.record_no") for side in ("new", "old")}
        changed = both.where(F.col("old").isNull() | (order["new"] < order["old"]))
        rows = F.array(
            F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
            F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")),
        )
        return changed.select(F.inline(rows)).select("sign", "row.*").where("passed")

    def _monthly_change(self, delta: DataFrame) -> DataFrame:
        """Monthly revenue and orders change caused by this batch's winners."""
        return (
            self._changes(delta)
            .groupBy("year_month")
            .agg(
                F.sum(F.col("revenue") * F.col("sign")).cast(TOTAL_TYPE).alias("revenue"),
                F.sum("sign").cast("bigint").alias("orders"),
            )
        )

    def _purchase_change(self, delta: DataFrame) -> DataFrame:
        """Orders that each known customer gains or loses on each day."""
        return (
            identified(self._changes(delta))
            .groupBy("customer_id", F.to_date("transaction_date").alias("day"))
            .agg(F.sum("sign").alias("orders"))
            .where("orders <> 0")
        )
