"""The staging store and the nightly loads into it.

A staging store is a folder with one parquet table per source table, plus

* ``_load_log/<table>``: one row per processed extract date of a feed
  (``extract_date, status, rows, reasons, load_id``), written after the data, so
  a restarted run resumes at the first date not in the log and reloading a
  logged date stores nothing;
* ``_rejected/<table>``: the rows of rejected batches, kept for inspection.

Reference and master tables are loaded as one insert-only batch each; the
order feeds are loaded one batch per extract date (see ``operators.feeds``).

Each feed load writes its rows into a folder of its own, ``load_id=<id>``.  The
log entries, written last as a single file, commit that folder: rows of a load
that stopped before them are never read, so a restart begins from exactly what
earlier loads committed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.functions import utc_date
from nightjar.operators.feeds import FeedLoadPlan, plan_header_feed, plan_line_feed
from nightjar.operators.loading import load_table, read_store
from nightjar.operators.versions import expand_copies
from nightjar.session import COMPACT, cut_lineage, run_concurrently
from nightjar.sources.tables import conform

FEEDS = ("order_headers", "order_details")
REPORT_SCHEMA = "extract_date date, rows bigint, reasons array<string>"
LOG_SCHEMA = "extract_date date, status string, rows bigint, reasons array<string>, load_id string"


class StagingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table(self, table: str) -> DataFrame | None:
        """The stored rows, or None; of a feed, only those of committed loads."""
        stored = read_store(self.spark, self.path(table))
        if stored is None or table not in FEEDS:
            return stored
        log = self.log(table)
        if log is None:
            return None
        # One id per load, so the broadcast side grows by one row a night.
        loads = F.broadcast(log.select("load_id").distinct())
        return stored.join(loads, "load_id", "left_semi").drop("load_id")

    def table_or_empty(self, table: str) -> DataFrame:
        df = self.table(table)
        if df is None:
            return self.spark.createDataFrame([], catalog.struct_type(table))
        return conform(df, table)

    def log(self, table: str) -> DataFrame | None:
        return read_store(self.spark, f"{self.root}/_load_log/{table}")

    def loaded_dates(self, table: str) -> DataFrame | None:
        log = self.log(table)
        return None if log is None else log.select("extract_date").distinct()

    def append_log(self, table: str, entries: DataFrame) -> None:
        """Add log entries as one file (one row per extract date), so all of them appear or none."""
        entries.select(*[c.split(" ")[0] for c in LOG_SCHEMA.split(", ")]).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_load_log/{table}"
        )

    def row_counts(self, tables: list[str]) -> DataFrame:
        """(table_name, stored_rows) for the given staging tables, counted in one job."""
        parts = [
            self.table_or_empty(t).agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(t).alias("table_name"), "stored_rows")
            for t in tables
        ]
        return reduce(DataFrame.unionByName, parts)

    def load_audit(self) -> DataFrame:
        """The load log of both feeds: (table_name, extract_date, status, rows, reasons)."""
        parts = []
        for table in FEEDS:
            log = self.log(table)
            if log is not None:
                parts.append(log.select(F.lit(table).alias("table_name"), "extract_date", "status", "rows", "reasons"))
        if not parts:
            return self.spark.createDataFrame([], "table_name string, " + LOG_SCHEMA).drop("load_id")
        return reduce(DataFrame.unionByName, parts)

    def keep_rejected(self, table: str, rows: DataFrame) -> None:
        """Set the rows of rejected batches aside, one partition per extract date.

        Partitions are replaced, not appended to, so a load repeated after a
        stop does not keep the same rejected rows twice.  The rows are brought
        together by date first: otherwise every task would write a small file
        for each date it holds.
        """
        (
            rows.hint("rebalance", "extract_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("extract_date")
            .parquet(f"{self.root}/_rejected/{table}", **COMPACT)
        )


def load_reference_table(store: StagingStore, table: str, batch: DataFrame) -> int:
    """Insert-only load of a whole (non-feed) table, checking keys against staged parents."""
    parents = {fk.parent: store.table_or_empty(fk.parent) for fk in catalog.foreign_keys_of(table)}
    return load_table(store.spark, batch, table, store.path(table), parents)


def _pending(feed: DataFrame, store: StagingStore, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``feed`` whose extract date is not logged yet, and those dates."""
    done = store.loaded_dates(table)
    if done is not None:
        feed = feed.join(F.broadcast(done), utc_date(feed["extracted_at"]) == done["extract_date"], "left_anti")
    return feed, cut_lineage(feed.select(utc_date("extracted_at").alias("extract_date")).distinct())


def _whole_rows(rows: DataFrame, table: str, *extra: str) -> DataFrame:
    """The declared columns of planned feed rows, collapsed copies repeated."""
    columns = [*catalog.columns(table), *extra]
    return expand_copies(rows.select(*columns, "copies")) if "copies" in rows.columns else rows.select(*columns)


def _carry_out(store: StagingStore, table: str, plan: FeedLoadPlan, dates: DataFrame) -> DataFrame:
    """Write a planned load and commit it by logging every one of its dates; returns the rejection report.

    A date whose rows were all stored before is logged as stored with 0 rows.
    """
    load_id = f"load-{uuid.uuid4().hex}"
    _whole_rows(plan.stored, table).write.mode("errorifexists").parquet(
        f"{store.path(table)}/load_id={load_id}", **COMPACT
    )
    store.keep_rejected(table, _whole_rows(plan.rejected_rows, table, "extract_date"))
    entries = (
        dates.join(_log_entries(plan), "extract_date", "left")
        .withColumn("status", F.coalesce("status", F.lit("stored")))
        .withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
    )
    store.append_log(table, entries.withColumn("load_id", F.lit(load_id)))
    return plan.report


def _log_entries(plan: FeedLoadPlan) -> DataFrame:
    accepted = plan.stored_counts.select(
        "extract_date",
        F.lit("stored").alias("status"),
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(None).cast("array<string>").alias("reasons"),
    )
    rejected = plan.report.select("extract_date", F.lit("rejected").alias("status"), F.col("rows").cast("bigint"), "reasons")
    return accepted.unionByName(rejected)


def _parent(store: StagingStore, parents: dict[str, DataFrame] | None, table: str) -> DataFrame:
    if parents is not None and table in parents:
        return parents[table]
    return store.table_or_empty(table)


def load_order_feed(store: StagingStore, headers: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load every pending extract date of the order header feed; returns the rejection report.

    Foreign keys are checked against the staged customers, employees and
    shippers, or against ``parents`` when given.
    """
    feed, dates = _pending(conform(headers, "order_headers"), store, "order_headers")
    if dates.isEmpty():
        return store.spark.createDataFrame([], REPORT_SCHEMA)
    plan = plan_header_feed(
        feed,
        _parent(store, parents, "customers"),
        _parent(store, parents, "employees"),
        _parent(store, parents, "shippers"),
        stored_ids=store.table("order_headers"),
    )
    return _carry_out(store, "order_headers", plan, dates)


def load_line_feed(store: StagingStore, details: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load every pending extract date of the order line feed (headers first).

    Orders are checked against the staged order headers; products against the
    staged products, or ``parents`` when given.
    """
    feed, dates = _pending(conform(details, "order_details"), store, "order_details")
    if dates.isEmpty():
        return store.spark.createDataFrame([], REPORT_SCHEMA)
    orders = store.table_or_empty("order_headers").select("orderID", utc_date("extracted_at").alias("stored_on"))
    products = _parent(store, parents, "products")
    plan = plan_line_feed(feed, orders, products, stored_lines=store.table("order_details"))
    return _carry_out(store, "order_details", plan, dates)


def load_levels() -> list[list[str]]:
    """Tables grouped so that every table comes after all of its parents."""
    levels, placed = [], set()
    remaining = list(catalog.LOAD_ORDER)
    while remaining:
        ready = [t for t in remaining if all(fk.parent in placed for fk in catalog.foreign_keys_of(t) if fk.parent != t)]
        levels.append(ready)
        placed.update(ready)
        remaining = [t for t in remaining if t not in ready]
    return levels


def nightly_staging_load(store: StagingStore, sources: dict[str, DataFrame], max_workers: int = 4) -> DataFrame:
    """Load all eleven tables, parents before children.

    Tables whose parents are all loaded are loaded side by side.  Returns one
    row per table: ``table_name, stored_rows`` (rows held by the staging table
    afterwards).  A rejected reference batch raises; rejected feed batches are
    reported in the load log and kept aside.
    """

    def load(table: str):
        batch = sources[table]
        if table == "order_headers":
            return load_order_feed(store, batch)
        if table == "order_details":
            return load_line_feed(store, batch)
        return load_reference_table(store, table, batch)

    for level in load_levels():
        run_concurrently({t: (lambda t=t: load(t)) for t in level}, max_workers)
    return store.row_counts(catalog.LOAD_ORDER)


def rejected_batches(store: StagingStore, headers, details, customers, employees, shippers, products) -> DataFrame:
    """Rejected (table, extract date) batches of a nightly load from an empty store.

    Their rows are kept in ``store`` for inspection; nothing else is written there.
    """
    header_plan = plan_header_feed(headers, customers, employees, shippers)
    stored_on = header_plan.stored.select("orderID", F.col("extract_date").alias("stored_on"))
    line_plan = plan_line_feed(details, stored_on, products)
    for table, plan in zip(FEEDS, (header_plan, line_plan)):
        store.keep_rejected(table, _whole_rows(plan.rejected_rows, table, "extract_date"))
    cols = ["table_name", "extract_date", F.col("rows").cast("bigint").alias("rows"), "reasons"]
    return (
        header_plan.report.withColumn("table_name", F.lit("order_headers"))
        .select(*cols)
        .unionByName(line_plan.report.withColumn("table_name", F.lit("order_details")).select(*cols))
    )


def _id_range(size: int) -> Column:
    """The orderID range that a row belongs to; rows without an orderID share range -1."""
    return F.coalesce(F.floor(F.col("orderID") / F.lit(size)), F.lit(-1)).cast("bigint")


def _replace_ranges(rows: DataFrame, path: str) -> None:
    """Write ``rows`` over the partitions of their ranges, each as a few files of even size."""
    (
        rows.hint("rebalance", "_range")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_range")
        .parquet(path, **COMPACT)
    )


class LatestOrderTable:
    """An order table holding the latest delivered version of each order.

    Extract dates are merged in ascending order: a new orderID is inserted, an
    existing one replaced when the incoming row has a larger ``extracted_at``;
    nothing is deleted.  The upsert's result does not depend on how the dates
    are grouped, so all pending dates are merged in one job.

    The table is partitioned by orderID range (``_range = orderID div
    range_size``).  Order ids grow with the order date, so a night's new and
    re-delivered orders fall into the newest ranges: a merge reads and
    rewrites only the ranges its rows touch (dynamic partition overwrite), not
    the whole table.  Merged dates are logged after the write, so a restart
    resumes at the first unmerged date; re-merging a date changes nothing,
    because the latest version of an order is the same however often it is
    merged.
    """

    def __init__(self, spark: SparkSession, root: str, range_size: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.range_size = range_size

    def _log(self) -> DataFrame | None:
        return read_store(self.spark, f"{self.root}/_merge_log")

    def merged_dates(self) -> DataFrame | None:
        log = self._log()
        return None if log is None else log.select("extract_date").distinct()

    def _stored(self) -> DataFrame | None:
        return read_store(self.spark, f"{self.root}/data")

    def table(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], catalog.struct_type("order_headers"))
        return conform(stored, "order_headers")

    def merge_pending(self, headers: DataFrame) -> int:
        """Merge every extract date not merged yet; returns the number of dates merged."""
        from nightjar.plans.orders import merge_latest

        feed = conform(headers, "order_headers").withColumn("extract_date", utc_date("extracted_at"))
        done = self.merged_dates()
        if done is not None:
            feed = feed.join(F.broadcast(done), "extract_date", "left_anti")
        dates = cut_lineage(feed.select("extract_date").distinct())
        n_dates = dates.count()
        if n_dates == 0:
            return 0
        incoming = feed.drop("extract_date").withColumn("_range", _id_range(self.range_size))
        stored = self._stored()
        if stored is not None:
            ranges = incoming.select("_range").distinct()
            touched = stored.join(F.broadcast(ranges), "_range", "left_semi")
            incoming = touched.select(*incoming.columns).unionByName(incoming)
        merged = merge_latest(None, incoming)
        if stored is not None:
            # Materialized before the overwrite, which replaces the partitions it reads.
            merged = cut_lineage(merged)
        _replace_ranges(merged, f"{self.root}/data")
        dates.write.mode("append").parquet(f"{self.root}/_merge_log")
        return n_dates


class OrderHistoryTable:
    """The version history of every order, extended extract date by extract date.

    Partitioned by orderID range like ``LatestOrderTable``.  All deliveries are
    kept beside the history.  New ones are added to them first, and the history of
    the ranges they touch is then derived anew, so the result equals a rebuild
    over the whole feed, also when a delivery arrives out of order.  Deliveries
    added twice, after a stop, count once.
    """

    def __init__(self, spark: SparkSession, root: str, range_size: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.range_size = range_size

    def _stored(self) -> DataFrame | None:
        return read_store(self.spark, f"{self.root}/data")

    def table(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            raise ValueError(f"nothing has been written to {self.root}")
        return stored.drop("_range")

    def extend_pending(self, headers: DataFrame) -> int:
        """Add every extract date not added yet; returns the number of dates added."""
        from nightjar.plans.orders import order_version_history

        log = read_store(self.spark, f"{self.root}/_extend_log")
        feed = conform(headers, "order_headers").withColumn("extract_date", utc_date("extracted_at"))
        if log is not None:
            feed = feed.join(F.broadcast(log.select("extract_date").distinct()), "extract_date", "left_anti")
        feed = cut_lineage(feed.withColumn("_range", _id_range(self.range_size)))
        dates = feed.select("extract_date").distinct()
        n_dates = dates.count()
        if n_dates == 0:
            return 0
        kept = f"{self.root}/deliveries"
        feed.drop("extract_date").hint("rebalance", "_range").write.mode("append").partitionBy("_range").parquet(kept)
        touched = self.spark.read.parquet(kept).join(F.broadcast(feed.select("_range").distinct()), "_range", "left_semi")
        history = order_version_history(touched.drop("_range")).withColumn("_range", _id_range(self.range_size))
        _replace_ranges(history, f"{self.root}/data")
        dates.write.mode("append").parquet(f"{self.root}/_extend_log")
        return n_dates
