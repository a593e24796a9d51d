"""Order and delivery reports: shipping, backlogs, extract lateness and versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.catalog import LINE_KEY, ORDER_VALUE_COLUMNS, REVENUE
from nightjar.functions import month_label, utc_date
from nightjar.operators.versions import latest_versions, whole_versions
from nightjar.plans.sales import revenue_per_order


def late_shipments(headers: DataFrame) -> DataFrame:
    """Current orders shipped after their required date, with the delay in days."""
    current = latest_versions(headers)
    late = current.where(
        F.col("shippedDate").isNotNull() & F.col("requiredDate").isNotNull() & (F.col("shippedDate") > F.col("requiredDate"))
    )
    return late.select(
        "orderID",
        "customerID",
        "employeeID",
        "shipVia",
        "requiredDate",
        "shippedDate",
        F.datediff("shippedDate", "requiredDate").cast("int").alias("days_late"),
    )


def unshipped_backlog(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Open (unshipped) current orders per employee: count, oldest date and value."""
    open_orders = latest_versions(headers).where(F.col("shippedDate").isNull()).select("orderID", "employeeID", "orderDate")
    with_value = open_orders.join(revenue_per_order(details).select("orderID", "gross_revenue"), "orderID", "left")
    return with_value.groupBy("employeeID").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.min("orderDate").alias("oldest_order_date"),
        F.sum("gross_revenue").cast(REVENUE).alias("open_revenue"),
    )


def shipper_monthly_performance(headers: DataFrame) -> DataFrame:
    """Shipped, late and unshipped current orders and average days to ship per shipper and month."""
    current = latest_versions(headers)
    shipped = F.col("shippedDate").isNotNull()
    out = current.groupBy("shipVia", month_label("orderDate").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(shipped, 1)).alias("shipped"),
        F.avg(F.datediff("shippedDate", "orderDate").cast("double")).alias("avg_days_to_ship"),
        F.count(F.when(shipped & F.col("requiredDate").isNotNull() & (F.col("shippedDate") > F.col("requiredDate")), 1)).alias(
            "late"
        ),
    )
    return out.withColumn("unshipped", F.col("orders") - F.col("shipped"))


def late_arrival_report(headers: DataFrame, late_days: int = 7) -> DataFrame:
    """Per UTC extract date: header rows, new orders, late rows and the largest lag."""
    rows = headers.select("orderID", "orderDate", utc_date("extracted_at").alias("extract_date"))
    lag = F.datediff("extract_date", "orderDate")
    per_date = rows.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("orderDate").isNotNull() & (lag > late_days), 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    first_seen = rows.where(F.col("orderID").isNotNull()).groupBy("orderID").agg(F.min("extract_date").alias("extract_date"))
    new_orders = first_seen.groupBy("extract_date").agg(F.count(F.lit(1)).alias("new_orders"))
    out = per_date.join(new_orders, "extract_date", "left")
    return out.select(
        "extract_date", "rows", F.coalesce("new_orders", F.lit(0)).cast("bigint").alias("new_orders"), "late_rows", "max_lag_days"
    )


def order_version_history(headers: DataFrame) -> DataFrame:
    """One row per distinct consecutive version of each order with its validity interval.

    Identical copies of a delivery are collapsed first, so the per-order window
    holds one row per delivery (bounded by the number of extracts).
    """
    deliveries = headers.dropDuplicates(["orderID", "extracted_at"])
    w = Window.partitionBy("orderID").orderBy("extracted_at")
    same_as_previous = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in ORDER_VALUE_COLUMNS if c != "orderID"]
    )
    starts = deliveries.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same_as_previous)
    versions = starts.where(F.col("_first") | ~F.col("_same")).drop("_first", "_same")
    vw = Window.partitionBy("orderID").orderBy("extracted_at")
    return versions.select(
        *ORDER_VALUE_COLUMNS,
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(vw).alias("valid_to"),
        F.lead("extracted_at").over(vw).isNull().alias("is_current"),
    )


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current`` by orderID; the larger extracted_at wins."""
    rows = batch if current is None else current.unionByName(batch)
    return whole_versions(rows, latest=True)


def duplicate_line_report(details: DataFrame) -> DataFrame:
    """Lines delivered more than once: copies, extract dates and first delivery."""
    grouped = details.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(utc_date("extracted_at")).alias("extract_dates"),
        F.min("extracted_at").alias("first_extracted_at"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        *LINE_KEY,
        "copies",
        "extract_dates",
        (F.col("copies") - F.col("extract_dates")).alias("same_extract_copies"),
        "first_extracted_at",
    )


def line_quantity_corrections(details: DataFrame) -> DataFrame:
    """Lines whose quantity changed in a later extract: old and new quantity and when.

    Old quantities are first reduced to (line, quantity, first extract date),
    so a correction is matched against one row per earlier quantity, not
    against every earlier delivery.
    """
    base = ["orderID", "productID", "unitPrice", "discount"]
    rows = details.where(F.col("orderID").isNotNull() & F.col("productID").isNotNull() & F.col("quantity").isNotNull())
    rows = rows.withColumn("_d", utc_date("extracted_at"))
    olds = rows.groupBy(*base, F.col("quantity").alias("old_quantity")).agg(F.min("_d").alias("_old_d"))
    news = rows.select(*base, F.col("quantity").alias("new_quantity"), F.col("extracted_at").alias("corrected_at"), "_d").distinct()
    cond = reduce(lambda a, b: a & b, [news[c].eqNullSafe(olds[c]) for c in base])
    pairs = news.join(olds, cond, "inner").where(
        (F.col("old_quantity") != F.col("new_quantity")) & (F.col("_old_d") < F.col("_d"))
    )
    return pairs.select(
        *[news[c] for c in base], "old_quantity", "new_quantity", "corrected_at"
    ).distinct()


def stored_load_keys(details: DataFrame) -> DataFrame:
    """Distinct whole-line load keys of the stored order lines."""
    return details.select(*LINE_KEY).distinct()
