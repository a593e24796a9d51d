"""Distinct customers of any period, answered from one small stored summary per order date.

A summary is a HyperLogLog sketch of the customers who ordered on a date.  Sketches of several dates
merge into that of the whole period without counting a customer twice, so no question about a
period reads the orders again.  New extracts are merged into the stored summaries.

Layout: ``<root>/orders/load_id=<id>`` holds the ids of the orders that a load counted, and
``<root>/days/load_id=<id>`` all summaries after it.  ``<root>/_log`` has one row per load, written
last, so a load that stopped early is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.functions import month_label
from nightjar.operators.loading import read_store
from nightjar.operators.versions import first_versions

# 2^14 registers: a standard error of 0.8%, and at most 16 KB a date.
REGISTERS_LOG2 = 14
LOG = "number int, load_id string, until timestamp"


class CustomerSummaries:
    """The summaries in one folder.  Extracts have to come in the order of their delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _last(self):
        log = read_store(self.spark, f"{self.root}/_log")
        return None if log is None else log.orderBy(F.desc("number")).first()

    def days(self) -> DataFrame:
        """(orderDate, customers): one sketch per date with orders."""
        last = self._last()
        if last is None:
            return self.spark.createDataFrame([], "orderDate date, customers binary")
        return self.spark.read.parquet(f"{self.root}/days/load_id={last.load_id}")

    def add(self, headers: DataFrame) -> None:
        """Count the orders first delivered since the last load.  ``headers`` may hold earlier deliveries too.

        An order counts once, as first delivered; orders without a date are left out.
        """
        last = self._last()
        if last is not None:
            headers = headers.where(F.col("extracted_at") > F.lit(last.until))
        until = headers.agg(F.max("extracted_at")).first()[0]
        if until is None:
            return
        load_id = f"load-{uuid.uuid4().hex}"
        orders = first_versions(headers.select("orderID", "customerID", "orderDate", "extracted_at"))
        if last is not None:
            loads = read_store(self.spark, f"{self.root}/_log").select("load_id")
            stored = read_store(self.spark, f"{self.root}/orders").join(F.broadcast(loads), "load_id", "left_semi")
            orders = orders.join(stored.select("orderID"), "orderID", "left_anti")
        path = f"{self.root}/orders/load_id={load_id}"
        orders.select("orderID", "customerID", "orderDate").write.parquet(path)

        dated = self.spark.read.parquet(path).where(F.col("orderDate").isNotNull())
        days = dated.groupBy("orderDate").agg(F.hll_sketch_agg("customerID", F.lit(REGISTERS_LOG2)).alias("customers"))
        merged = days.unionByName(self.days()).groupBy("orderDate").agg(F.hll_union_agg("customers").alias("customers"))
        merged.write.parquet(f"{self.root}/days/load_id={load_id}")
        entry = [(1 if last is None else last.number + 1, load_id, until)]
        self.spark.createDataFrame(entry, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def periods(self) -> DataFrame:
        """Customers of every period from one month with orders to the same or a later one.

        The windows work on one row per month of the calendar.
        """
        months = self.days().groupBy(month_label("orderDate").alias("last_month"))
        months = months.agg(F.hll_union_agg("customers").alias("customers"))
        so_far = Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        started = months.withColumn("starts", F.collect_list("last_month").over(so_far))
        started = started.select("last_month", "customers", F.explode("starts").alias("first_month"))
        period = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        estimate = F.hll_sketch_estimate(F.hll_union_agg("customers").over(period))
        return started.select("first_month", "last_month", estimate.cast("double").alias("approx_customers"))
