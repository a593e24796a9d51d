"""Idempotent ``foreachBatch`` sinks for the order feeds.

``EarliestRowsSink`` keeps, per key, only the rows with the smallest ordering
value seen so far (optionally all ties).  Its table is partitioned by
``_range`` (of orderIDs, which grow with time) and ``_batch`` (the micro-batch id):

* identical rows are stored once with a ``_copies`` count and expanded when
  the table is read;
* a micro-batch compares its rows only with the stored rows of the ranges it
  touches (partition pruning): recent orders and some stragglers, not the
  whole table;
* stored files are never changed.  When a batch brings an earlier row for a key
  that already has later rows stored (an out-of-order delivery), it notes the key
  in ``_superseded``, and readers leave the later rows out.  So the table does not
  depend on how the stream was split into micro-batches;
* a batch writes only folders of its own, so replaying it after a restart
  rewrites the same files instead of adding rows.  Its id in ``_commits``, written
  last, makes its rows visible; a committed id is skipped.

``SnapshotUpsertSink`` keeps a small keyed result (one row per day, say) and
replaces the updated keys on every micro-batch, writing a new generation
folder before recording it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.operators.loading import read_store
from nightjar.operators.versions import expand_copies
from nightjar.session import cut_lineage

#: orderIDs per range; at 10 billion orders these are 10,000 folders.
RANGE_SPAN = 1_000_000


class EarliestRowsSink:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        order: Column,
        keep_ties: bool,
        range_span: int = RANGE_SPAN,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self.keep_ties = keep_ties
        self.range_span = range_span

    # -- reading -----------------------------------------------------------------

    def _stored(self) -> DataFrame | None:
        return read_store(self.spark, f"{self.path}/data")

    def _commits(self) -> DataFrame | None:
        return read_store(self.spark, f"{self.path}/_commits")

    def table(self, columns: list[str]) -> DataFrame:
        """The kept rows, each identical row repeated as often as it was delivered."""
        stored, commits = self._stored(), self._commits()
        if stored is None or commits is None:
            raise ValueError(f"nothing has been written to {self.path}")
        last = commits.agg(F.max("batch_id")).first()[0]
        rows = stored.where(F.col("_batch") <= last)
        superseded = read_store(self.spark, f"{self.path}/_superseded")
        if superseded is not None:
            # A key may have been superseded several times; the earliest row counts.
            earliest = superseded.where(F.col("_batch") <= last).groupBy(*self.key).agg(F.min("_earlier").alias("_earlier"))
            rows = rows.join(earliest, self._null_safe(rows, earliest) & (rows["_o"] > earliest["_earlier"]), "left_anti")
        return expand_copies(rows.select(*columns, "_copies"), "_copies")

    # -- writing -----------------------------------------------------------------

    def _null_safe(self, left: DataFrame, right: DataFrame):
        return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in self.key])

    def _earliest_rows(self, batch: DataFrame) -> DataFrame:
        """The rows of a batch that no earlier row of the same batch replaces.

        Identical rows are collapsed into a count first (map-side combine), so
        a large group of copies is one row before anything is shuffled.
        """
        rows = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("_copies"))
        id_range = F.coalesce(F.floor(F.col("orderID") / F.lit(self.range_span)), F.lit(-1))
        rows = rows.withColumn("_o", self.order).withColumn("_range", id_range.cast("bigint"))
        rows = rows.withColumn("_first", F.min("_o").over(Window.partitionBy(*self.key))).where(F.col("_o") == F.col("_first"))
        if not self.keep_ties:
            rows = rows.dropDuplicates([*self.key, "_o"]).withColumn("_copies", F.lit(1).cast("bigint"))
        return rows.drop("_first")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        commits = self._commits()
        if commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty():
            return
        rows = self._earliest_rows(batch)
        # A replayed batch ignores whatever it wrote before it was interrupted.
        stored = self._stored() if commits is not None else None
        if stored is not None:
            rows = cut_lineage(rows)
            ranges = [r[0] for r in rows.select("_range").distinct().collect()]
            near = stored.where(F.col("_range").isin(ranges) & (F.col("_batch") < batch_id))
            known = near.groupBy(*self.key).agg(F.min("_o").alias("_known"))
            joined = rows.join(known, self._null_safe(rows, known), "left").drop(*[known[k] for k in self.key])
            is_earlier = F.col("_o") < F.col("_known")
            superseded = joined.where(is_earlier).select(*self.key, F.col("_o").alias("_earlier")).distinct()
            superseded.write.mode("overwrite").parquet(f"{self.path}/_superseded/_batch={batch_id}")
            is_tie = (F.col("_o") == F.col("_known")) & F.lit(self.keep_ties)
            rows = joined.where(F.col("_known").isNull() | is_earlier | is_tie).drop("_known")
        (
            rows.withColumn("_batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_range", "_batch")
            .parquet(f"{self.path}/data")
        )
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(f"{self.path}/_commits")


class SnapshotUpsertSink:
    """Keeps a small keyed table; each micro-batch replaces the keys it updates."""

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def _log(self) -> DataFrame | None:
        return read_store(self.spark, f"{self.path}/_generations")

    def _current(self) -> str | None:
        log = self._log()
        if log is None:
            return None
        return f"{self.path}/gen={log.agg(F.max('batch_id')).first()[0]}"

    def table(self) -> DataFrame:
        current = self._current()
        if current is None:
            raise ValueError(f"nothing has been written to {self.path}")
        return self.spark.read.parquet(current)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        log = self._log()
        if log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty():
            return
        current = self._current()
        # Updates are used twice below; the aggregation behind them runs once.
        updates = cut_lineage(updates)
        if current is None:
            merged = updates
        else:
            old = self.spark.read.parquet(current)
            merged = old.join(updates.select(*self.key), self.key, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(f"{self.path}/gen={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(f"{self.path}/_generations")
