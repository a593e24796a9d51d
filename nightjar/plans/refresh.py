"""The supplier revenue mart kept as a table and brought forward with each new extract.

A line counts from the day on which both it and its order have been delivered.  From then on neither
its month nor its revenue changes, so an extract only ever adds amounts to the mart (negative
ones too).  A refresh therefore looks at the orders that new extracts touch, sums what
they add per day, month and supplier, and writes the months concerned anew.

Layout: ``<root>/mart/load_id=<id>/month=<month>`` holds whole months and ``<root>/changes/load_id=<id>`` what
changed.  ``<root>/_log`` has one row per refresh, written last: its extract dates and its
months.  The mart consists of the latest logged version of every month.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.functions import line_revenue, month_label, utc_date, weighted
from nightjar.operators.loading import read_store
from nightjar.operators.versions import first_delivered_lines, first_versions
from nightjar.plans.marts import TOTAL
from nightjar.session import cut_lineage

LOG_SCHEMA = "number int, load_id string, dates array<date>, months array<struct<month:string>>"
CHANGES = "extract_date date, month string, supplierID bigint, old_revenue decimal(38,6), new_revenue decimal(38,6)"
MART = f"supplierID bigint, {TOTAL} decimal(38,6), load_id string, month string"


class SupplierMart:
    """The mart in one folder.  Extracts have to come in the order of their dates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        log = read_store(self.spark, f"{self.root}/_log")
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def table(self) -> DataFrame:
        """(month, supplierID, total_gross_revenue) as of the last refresh."""
        if read_store(self.spark, f"{self.root}/mart") is None:
            return self.spark.createDataFrame([], MART).select("month", "supplierID", TOTAL)
        stored = self.spark.read.schema(MART).parquet(f"{self.root}/mart")
        versions = self._log().select("number", "load_id", F.inline("months"))
        latest = versions.groupBy("month").agg(F.max_by("load_id", "number").alias("load_id"))  # one row per month
        current = F.broadcast(latest.select(F.col("month").alias("_month"), F.col("load_id").alias("_load_id")))
        same = (F.col("load_id") == F.col("_load_id")) & F.col("month").eqNullSafe(F.col("_month"))
        return stored.join(current, same, "left_semi").select("month", "supplierID", TOTAL)

    def changes(self) -> DataFrame:
        """Every mart row that was new or had another total after an extract date than before."""
        stored = read_store(self.spark, f"{self.root}/changes")
        if stored is None:
            return self.spark.createDataFrame([], CHANGES)
        logged = stored.join(F.broadcast(self._log().select("load_id")), "load_id", "left_semi")
        return logged.select(*(c.split(" ")[0] for c in CHANGES.split(", ")))

    def refresh(self, headers: DataFrame, details: DataFrame, products: DataFrame, suppliers: DataFrame) -> None:
        """Bring the mart forward through all extract dates that it does not hold yet.

        The feeds hold all deliveries so far.  Products and suppliers count as they are now.
        """
        done = F.broadcast(self._log().select(F.explode("dates").alias("extract_date")).distinct())  # one row per day

        def new(feed: DataFrame) -> DataFrame:
            dated = feed.select("orderID", utc_date("extracted_at").alias("extract_date"))
            return dated.join(done, "extract_date", "left_anti")

        pending = new(headers).unionByName(new(details))
        dates = pending.agg(F.collect_set("extract_date").alias("dates")).first()["dates"]
        if not dates:
            return
        if not self._log().isEmpty():
            touched = pending.select("orderID").distinct()
            headers, details = (feed.join(touched, "orderID", "left_semi") for feed in (headers, details))
        added = cut_lineage(self._added(headers, details, products, suppliers).join(done, "extract_date", "left_anti"))

        months = added.select(F.col("month").alias("_month")).distinct()  # a month of the calendar each
        before = self.table().join(F.broadcast(months), F.col("month").eqNullSafe(F.col("_month")), "left_semi")
        before = before.withColumnRenamed(TOTAL, "revenue").withColumn("extract_date", F.lit(None).cast("date"))
        own = Window.partitionBy("month", "supplierID")
        by_date = own.orderBy(F.col("extract_date").asc_nulls_first())
        total = F.sum("revenue").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(38,6)")
        totals = added.unionByName(before).withColumn("new_revenue", total)
        totals = totals.withColumn("old_revenue", F.lag("new_revenue").over(by_date))
        totals = totals.withColumn("is_new", F.row_number().over(by_date) == 1)
        totals = cut_lineage(totals.withColumn("is_last", F.lead(F.lit(True)).over(by_date).isNull()))

        load_id = f"load-{uuid.uuid4().hex}"
        changed = F.col("is_new") | ~F.col("new_revenue").eqNullSafe(F.col("old_revenue"))
        changes = totals.where(F.col("extract_date").isNotNull() & changed)
        changes.select(*(c.split(" ")[0] for c in CHANGES.split(", "))).write.parquet(f"{self.root}/changes/load_id={load_id}")
        whole = totals.where("is_last").select("month", "supplierID", F.col("new_revenue").alias(TOTAL))
        whole.hint("rebalance", "month").write.partitionBy("month").parquet(f"{self.root}/mart/load_id={load_id}")

        number = 1 + (self._log().agg(F.max("number")).first()[0] or 0)
        entry = months.agg(F.collect_list(F.struct(F.col("_month").alias("month"))).alias("months")).select(
            F.lit(number).alias("number"), F.lit(load_id).alias("load_id"), F.array(*map(F.lit, sorted(dates))).alias("dates"), "months"
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    @staticmethod
    def _added(headers: DataFrame, details: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
        """(extract_date, month, supplierID, revenue) that became known on each date."""
        orders = first_versions(headers).select("orderID", month_label("orderDate").alias("month"), utc_date("extracted_at").alias("_ordered"))
        lines = first_delivered_lines(details.where(F.col("orderID").isNotNull()))
        known = F.greatest(utc_date("extracted_at"), "_ordered").alias("extract_date")
        sold = lines.join(orders, "orderID").select(known, "month", "productID", weighted(line_revenue(), "copies").alias("revenue"))
        sold = sold.groupBy("extract_date", "month", "productID").agg(F.sum("revenue").alias("revenue"))
        supplied = products.select("productID", "supplierID").join(suppliers.select("supplierID"), "supplierID", "left_semi")
        by_supplier = sold.join(supplied, "productID").groupBy("extract_date", "month", "supplierID")
        return by_supplier.agg(F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
