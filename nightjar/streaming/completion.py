"""Order lines completed with their order from a second stream, whichever arrives first.

``CompletedLinesSink`` receives both feeds, each in the order of ``extracted_at``.  A line's order is the
earliest delivered row with its orderID among those extracted at most ``remember_days`` before and at most
``wait_days`` after the line.  A line without one waits; it stays without an order once the order stream
has passed its limit.  An order is forgotten once the line stream has passed its limit.

Every micro-batch writes only folders of its own, and its entry in ``_commits`` last, so a batch that is
replayed after a stop rewrites the same rows:

* ``orders/_period=<n>/_batch=<n>``: the orders that it brought.  Periods before the limit are not read again.
* ``lines/_batch=<n>/_waiting=<bool>``: lines that are finished, and all lines that wait after this batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.operators.loading import read_store

DAY = 24 * 60 * 60 * 1_000_000  # microseconds
ORDER_COLUMNS = ["customerID", "employeeID", "orderDate"]
ORDER_SCHEMA = "orderID bigint, customerID string, employeeID bigint, orderDate date, extracted_at timestamp"


def both_feeds(headers: DataFrame, details: DataFrame) -> DataFrame:
    """The rows of both feeds as one table, as the sink takes them; works on streams and tables."""
    orders = headers.select("orderID", *ORDER_COLUMNS, "extracted_at", F.lit(True).alias("_is_order"))
    lines = details.select(*catalog.columns("order_details"), F.lit(False).alias("_is_order"))
    return lines.unionByName(orders, allowMissingColumns=True)


class CompletedLinesSink:
    def __init__(self, spark: SparkSession, path: str, remember_days: int = 365, wait_days: int = 30):
        self.spark = spark
        self.path = path.rstrip("/")
        self.remember = remember_days * DAY
        self.wait = wait_days * DAY
        self.period = max(self.remember // 4, DAY)
        line = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in catalog.struct_type("order_details"))
        self.line_schema = f"{line}, customerID string, employeeID bigint, orderDate date, completed_at timestamp"

    def table(self) -> DataFrame:
        """Every line once, with its order; lines that still wait or found none have NULLs there."""
        commits = read_store(self.spark, f"{self.path}/_commits")
        if commits is None:
            raise ValueError(f"nothing has been written to {self.path}")
        last = commits.agg(F.max("_batch")).first()[0]
        lines = self.spark.read.schema(f"{self.line_schema}, _batch bigint, _waiting boolean").parquet(f"{self.path}/lines")
        current = (F.col("_batch") == last) | ((F.col("_batch") < last) & ~F.col("_waiting"))
        return lines.where(current).drop("_batch", "_waiting")

    def _commit(self, batch_id: int) -> Row | None:
        """How far both streams had come after a batch, or None if it was not finished."""
        entry = read_store(self.spark, f"{self.path}/_commits/_batch={batch_id}")
        return None if entry is None else entry.first()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._commit(batch_id) is not None:
            return
        before = self._commit(batch_id - 1) or Row(newest_order=None, newest_line=None)
        brought = self._keep_orders(batch, batch_id)
        newest_order, newest_line = (
            max((t for t in (before[name], brought[name]) if t is not None), default=None)
            for name in ("newest_order", "newest_line")
        )
        lines = batch.where(~F.col("_is_order")).select(*catalog.columns("order_details"))
        if batch_id > 0:
            lines = lines.unionByName(self._waiting_after(batch_id - 1))
        completed = self._completed(lines, self._orders(batch_id, before["newest_line"]), newest_order)
        completed.write.mode("overwrite").partitionBy("_waiting").parquet(f"{self.path}/lines/_batch={batch_id}")
        progress = self.spark.createDataFrame([(newest_order, newest_line)], "newest_order bigint, newest_line bigint")
        progress.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_commits/_batch={batch_id}")

    def _keep_orders(self, batch: DataFrame, batch_id: int) -> dict:
        """Store the orders of a batch; returns the newest time of either stream, noted on the way."""
        time, is_order = F.unix_micros("extracted_at"), F.col("_is_order")
        newest = Observation()
        noted = batch.observe(
            newest,
            F.max(F.when(is_order, time)).alias("newest_order"),
            F.max(F.when(~is_order, time)).alias("newest_line"),
        )
        orders = noted.where(is_order).select("orderID", *ORDER_COLUMNS, "extracted_at")
        orders = orders.dropDuplicates(["orderID", "extracted_at"])
        orders = orders.withColumn("_period", self._period_of(time)).withColumn("_batch", F.lit(batch_id))
        target = orders.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_period", "_batch")
        target.parquet(f"{self.path}/orders")
        return newest.get

    def _period_of(self, time: Column) -> Column:
        return F.floor(time / F.lit(self.period)).cast("int")

    def _orders(self, batch_id: int, newest_line: int | None) -> DataFrame:
        """Orders of this batch, and earlier ones that lines yet to come may belong to.

        Lines that wait need no earlier order: they would have found it already.
        """
        orders = self.spark.read.schema(f"{ORDER_SCHEMA}, _period int, _batch bigint").parquet(f"{self.path}/orders")
        wanted = F.col("_batch") <= batch_id
        if newest_line is not None:
            limit = newest_line - self.remember
            remembered = (F.col("_period") >= limit // self.period) & (F.unix_micros("extracted_at") >= limit)
            wanted = (F.col("_batch") == batch_id) | ((F.col("_batch") < batch_id) & remembered)
        return orders.where(wanted).drop("_period", "_batch")

    def _waiting_after(self, batch_id: int) -> DataFrame:
        lines = self.spark.read.schema(f"{self.line_schema}, _waiting boolean").parquet(f"{self.path}/lines/_batch={batch_id}")
        return lines.where("_waiting").select(*catalog.columns("order_details"))

    def _completed(self, lines: DataFrame, orders: DataFrame, newest_order: int | None) -> DataFrame:
        """Lines with their order, and whether they still wait for one.

        Each delivered row of an order serves the lines of one span of time, which starts after the span
        of the row before it.  So a line meets one row at most, copies meet none, and an order with very
        many lines is an ordinary skewed join.
        """
        time = F.unix_micros("extracted_at")
        previous = F.lag(time).over(Window.partitionBy("orderID").orderBy("extracted_at"))
        spans = orders.select(
            F.col("orderID").alias("_order"),
            *ORDER_COLUMNS,
            F.col("extracted_at").alias("_delivered"),
            F.greatest(time - self.wait, previous + self.remember + 1).alias("_from"),
            (time + self.remember).alias("_to"),
        )
        joined = lines.join(spans, (F.col("orderID") == F.col("_order")) & time.between(F.col("_from"), F.col("_to")), "left")
        may_come = F.lit(True) if newest_order is None else time + self.wait >= newest_order
        waits = F.col("_order").isNull() & F.col("orderID").isNotNull() & may_come
        completed_at = F.when(F.col("_order").isNotNull(), F.greatest("extracted_at", "_delivered"))
        return joined.select(
            *lines.columns, *ORDER_COLUMNS, completed_at.alias("completed_at"), F.coalesce(waits, F.lit(False)).alias("_waiting")
        )
