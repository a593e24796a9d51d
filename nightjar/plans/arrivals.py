"""Reports on when orders and their lines became known, and what that did to earlier figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.catalog import REVENUE
from nightjar.functions import line_revenue, month_label, month_start, utc_date, weighted
from nightjar.operators.versions import first_delivered_lines, first_versions

#: Order columns that a line shows as they stood when it arrived.
VERSION_COLUMNS = ["customerID", "employeeID", "orderDate", "shippedDate", "shipVia", "freight"]


def monthly_revenue_restatements(headers: DataFrame, details: DataFrame) -> DataFrame:
    """How the revenue of each order month grew with the months in which its lines became known.

    A line is known once both it and its order have been delivered.  Amounts are summed per
    (month, known month) before the running total, whose windows hold one row per calendar month.
    """
    orders = first_versions(headers).select("orderID", month_label("orderDate").alias("month"), F.col("extracted_at").alias("_ordered"))
    lines = first_delivered_lines(details.where(F.col("orderID").isNotNull()))
    known = month_start(utc_date(F.greatest("extracted_at", "_ordered"))).alias("known_month")
    revenue = weighted(line_revenue(), "copies").alias("revenue")
    joined = lines.join(orders, "orderID").select("month", known, "copies", revenue)
    added = joined.groupBy("month", "known_month").agg(
        F.sum("copies").alias("added_lines"), F.sum("revenue").cast(REVENUE).alias("added_revenue")
    )
    so_far = Window.partitionBy("month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("revenue_to_date", F.sum("added_revenue").over(so_far).cast(REVENUE))


def late_line_arrivals(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Lines delivered on a later date than their order first was, per extract date and lag in days.

    Lines are counted per order and date before the join, so an order with very many lines is a few rows there.
    """
    first = headers.groupBy("orderID").agg(F.min(utc_date("extracted_at")).alias("_first"))
    per_order = details.groupBy("orderID", utc_date("extracted_at").alias("extract_date")).agg(F.count(F.lit(1)).alias("_lines"))
    late = per_order.join(first, "orderID").where(F.col("extract_date") > F.col("_first"))
    return late.groupBy("extract_date", F.datediff("extract_date", "_first").alias("lag_days")).agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("orders")
    )


def supplier_mart_reconciliation(headers: DataFrame, details: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every line once, per month and by whether the supplier mart counts it or why it does not.

    ``no_order``, ``no_product``, ``no_supplier`` and ``no_revenue`` are tried in this order.  Lines are summed
    per (month, product) before products are joined.
    """
    orders = first_versions(headers).select("orderID", month_label("orderDate").alias("month"), F.lit(True).alias("_ordered"))
    revenue = weighted(line_revenue(), "copies").alias("revenue")
    lines = first_delivered_lines(details).select("orderID", "productID", "copies", revenue)
    sums = (
        lines.join(orders, "orderID", "left")
        .groupBy("month", "_ordered", "productID", F.col("revenue").isNull().alias("_unpriced"))
        .agg(F.sum("copies").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    sold = products.select("productID", "supplierID", F.lit(True).alias("_listed"))
    supplied = suppliers.select("supplierID", F.lit(True).alias("_supplied"))
    outcome = (
        F.when(F.col("_ordered").isNull(), "no_order")
        .when(F.col("_listed").isNull(), "no_product")
        .when(F.col("_supplied").isNull(), "no_supplier")
        .when(F.col("_unpriced"), "no_revenue")
        .otherwise("counted")
    )
    joined = sums.join(sold, "productID", "left").join(supplied, "supplierID", "left")
    return joined.groupBy("month", outcome.alias("outcome")).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(REVENUE).alias("revenue")
    )


def lines_with_order_version(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Every delivered line with its order as last delivered by then.

    The version in force is found once per order and delivery time, in one ordered pass over
    versions and times; the lines then join it by equality.  Lines without such a version keep NULLs.
    """
    version = F.struct(F.col("extracted_at").alias("version_at"), *VERSION_COLUMNS)
    versions = headers.select("orderID", "extracted_at", version.alias("version")).dropDuplicates(["orderID", "extracted_at"])
    times = details.where(F.col("orderID").isNotNull()).select("orderID", "extracted_at").distinct()
    events = versions.unionByName(times, allowMissingColumns=True)
    # a version delivered at the very time of the line counts, so it comes first
    by_time = Window.partitionBy("orderID").orderBy("extracted_at", F.col("version").isNull())
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = events.withColumn("_in_force", F.last("version", ignorenulls=True).over(so_far))
    in_force = in_force.where(F.col("version").isNull()).select("orderID", "extracted_at", "_in_force")
    joined = details.join(in_force, ["orderID", "extracted_at"], "left")
    return joined.select(*details.columns, "_in_force.version_at", *(f"_in_force.{c}" for c in VERSION_COLUMNS))
