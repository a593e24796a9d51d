"""Loading both order feeds row by row, with faulty and early rows set aside.

Other than the batch loads of ``plans.staging``, a fault never holds back the rest of its extract:

* a header that names an unknown customer, employee or shipper is kept aside, and a later
  sound delivery of the same order takes its place;
* a line that names an unknown product is kept aside;
* a line whose order is not stored yet waits, and is stored with its order.

Whether a row is stored does not depend on the other rows of its extract, so all pending
extract dates are loaded in one distributed pass with the result of one load per date.

Layout: ``<root>/<table>/load_id=<id>/outcome=stored|faulty|waiting``.  Every load writes
each table once, and counts only when the log, written last as a single file, names it.  Stored and
faulty rows add up over all loads; the waiting lines are those of the latest load, which
takes over what still waits.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.catalog import LINE_KEY
from nightjar.functions import utc_date
from nightjar.operators.feeds import flag_missing
from nightjar.operators.loading import drop_stored, read_store
from nightjar.operators.versions import expand_copies, first_delivered_lines, whole_versions
from nightjar.session import COMPACT
from nightjar.sources.tables import conform

LOG_SCHEMA = "number int, load_id string, table_name string, extract_date date"
_KEPT = "load_id string, outcome string, stored_on date, reasons array<string>"
SCHEMAS = {
    "order_headers": f"{catalog.ddl('order_headers')}, {_KEPT}",
    "order_details": f"{catalog.ddl('order_details')}, copies bigint, {_KEPT}",
}
HEADER_FAULTS = ("unknown_customer", "unknown_employee", "unknown_shipper")
LINE_FAULTS = ("unknown_product",)


def _reasons(flags: tuple[str, ...]) -> Column:
    return F.array_compact(F.array(*(F.when(F.col(flag), F.lit(flag)) for flag in flags)))


class QuarantineStore:
    """The stored orders and lines of a folder, and the rows kept aside."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        log = read_store(self.spark, f"{self.root}/_log")
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def rows(self, table: str, outcome: str) -> DataFrame:
        """The rows with one outcome, identical lines as one row with ``copies``."""
        kept = read_store(self.spark, f"{self.root}/{table}")
        if kept is None:
            return self.spark.createDataFrame([], SCHEMAS[table])
        loads = self._log().select("number", "load_id").distinct()  # one row per load
        if outcome == "waiting":
            loads = loads.orderBy(F.desc("number")).limit(1)
        return kept.where(F.col("outcome") == outcome).join(F.broadcast(loads.select("load_id")), "load_id", "left_semi")

    def orders(self) -> DataFrame:
        """The stored orders with the date they were stored on."""
        return self.rows("order_headers", "stored").select(*catalog.columns("order_headers"), "stored_on")

    def lines(self) -> DataFrame:
        """The stored lines with the date they were stored on."""
        return expand_copies(self.rows("order_details", "stored").select(*catalog.columns("order_details"), "stored_on", "copies"))

    def _pending(self, feed: DataFrame, table: str) -> DataFrame:
        """The rows of the extract dates that no load has taken yet."""
        done = self._log().where(F.col("table_name") == table).select("extract_date").distinct()  # one row per day
        return conform(feed, table).join(F.broadcast(done), utc_date("extracted_at") == F.col("extract_date"), "left_anti")

    def _write(self, rows: DataFrame, table: str, load_id: str) -> None:
        path = f"{self.root}/{table}/load_id={load_id}"
        # Three outcomes at most: each task writes few files, so the rows need not be brought together.
        rows.write.mode("errorifexists").partitionBy("outcome").parquet(path, **COMPACT)

    def _commit(self, load_id: str, pending: dict[str, DataFrame]) -> None:
        number = 1 + (self._log().agg(F.max("number")).first()[0] or 0)
        dates = [
            feed.select(utc_date("extracted_at").alias("extract_date")).distinct().select(
                F.lit(number).alias("number"), F.lit(load_id).alias("load_id"), F.lit(table).alias("table_name"), "extract_date"
            )
            for table, feed in pending.items()
        ]
        reduce(DataFrame.unionByName, dates).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def load(
        self,
        headers: DataFrame,
        details: DataFrame,
        customers: DataFrame,
        employees: DataFrame,
        shippers: DataFrame,
        products: DataFrame,
    ) -> None:
        """Load every extract date of both feeds that was not loaded yet; the feeds may hold loaded ones too."""
        pending = {"order_headers": self._pending(headers, "order_headers"), "order_details": self._pending(details, "order_details")}
        if all(feed.isEmpty() for feed in pending.values()):
            return
        load_id = f"load-{uuid.uuid4().hex}"
        orders = self._judged_headers(pending["order_headers"], customers, employees, shippers)
        self._write(orders, "order_headers", load_id)
        new_orders = self._of_load("order_headers", load_id).where("outcome = 'stored'")
        known = self.orders().select("orderID", "stored_on").unionByName(new_orders.select("orderID", "stored_on"))
        self._write(self._settled_lines(pending["order_details"], known, products), "order_details", load_id)
        self._commit(load_id, pending)

    def _of_load(self, table: str, load_id: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(f"{self.root}/{table}").where(F.col("load_id") == load_id)

    def _judged_headers(self, feed: DataFrame, customers: DataFrame, employees: DataFrame, shippers: DataFrame) -> DataFrame:
        """New orders, each by its first sound delivery, and all faulty deliveries."""
        rows = flag_missing(feed, "customerID", customers, "customerID", "unknown_customer", feed)
        rows = flag_missing(rows, "employeeID", employees, "employeeID", "unknown_employee", feed)
        rows = flag_missing(rows, "shipVia", shippers, "shipperID", "unknown_shipper", feed)
        rows = rows.withColumn("reasons", _reasons(HEADER_FAULTS)).drop(*HEADER_FAULTS)
        faulty = rows.where(F.size("reasons") > 0).withColumn("stored_on", F.lit(None).cast("date"))
        sound = drop_stored(rows.where(F.size("reasons") == 0), self.orders(), ["orderID"])
        new = whole_versions(sound, latest=False).withColumn("stored_on", utc_date("extracted_at"))
        return new.withColumn("outcome", F.lit("stored")).unionByName(faulty.withColumn("outcome", F.lit("faulty")))

    def _settled_lines(self, feed: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
        """What becomes of the new lines and of those that have waited so far.

        A line equal to one of an earlier date is dropped, whatever became of that one; all
        earlier lines are among the stored, faulty and waiting ones.
        """
        waiting = self.rows("order_details", "waiting")
        earlier = [self.rows("order_details", outcome) for outcome in ("stored", "faulty")]
        seen = reduce(DataFrame.unionByName, (rows.select(*LINE_KEY) for rows in [*earlier, waiting]))
        lines = drop_stored(first_delivered_lines(feed), seen, LINE_KEY)
        lines = flag_missing(lines, "productID", products, "productID", "unknown_product", feed)
        lines = lines.withColumn("reasons", _reasons(LINE_FAULTS)).drop(*LINE_FAULTS)
        lines = lines.unionByName(waiting.select(*lines.columns))
        date, faulty = utc_date("extracted_at"), F.size("reasons") > 0
        order_date = F.col("_order_stored_on")
        joined = lines.join(orders.withColumnRenamed("stored_on", "_order_stored_on"), "orderID", "left")
        ready = F.col("orderID").isNull() | order_date.isNotNull()
        outcome = F.when(faulty, "faulty").when(ready, "stored").otherwise("waiting")
        stored_on = F.when(~faulty & ready, F.greatest(date, order_date))
        return joined.withColumn("outcome", outcome).withColumn("stored_on", stored_on).drop("_order_stored_on")
