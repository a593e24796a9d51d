"""Sales reports over orders and their lines.

Unless a report says otherwise, orders are first versions and lines are
first-delivered lines with a ``copies`` weight (see ``operators.versions``).
Reports aggregate lines per order or per (group, product) first, so the big
joins carry pre-aggregated rows and hot products or customers are summed on
the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.catalog import REVENUE
from nightjar.functions import employee_name, line_revenue, list_amount, month_label, weighted
from nightjar.operators.prefix import prefix_sum
from nightjar.operators.ranking import with_rank
from nightjar.operators.versions import (
    expand_copies,
    first_delivered_lines,
    first_versions,
    latest_versions,
    order_lines,
)


def order_line_revenue(details: DataFrame) -> DataFrame:
    """Every delivered line as given (repeats included) with its net revenue."""
    return details.select(
        "orderID", "productID", "unitPrice", "quantity", "discount", line_revenue().alias("gross_revenue")
    )


def revenue_per_order(details: DataFrame) -> DataFrame:
    """orderID -> (line count with copies, revenue; NULL if no non-NULL line)."""
    return (
        first_delivered_lines(details)
        .where(F.col("orderID").isNotNull())
        .groupBy("orderID")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(weighted(line_revenue(), "copies")).alias("gross_revenue"),
        )
    )


def order_revenue_totals(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per current order: lines, net revenue, freight and order total."""
    current = latest_versions(headers).select("orderID", "customerID", "orderDate", "freight")
    out = current.join(revenue_per_order(details), "orderID", "left")
    return out.select(
        "orderID",
        "customerID",
        "orderDate",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.col("gross_revenue").cast(REVENUE).alias("gross_revenue"),
        "freight",
        (F.col("gross_revenue") + F.col("freight")).cast(REVENUE).alias("order_total"),
    )


def monthly_kpis(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders, lines, distinct customers, revenue and average order value per month."""
    orders = first_versions(headers).select("orderID", "customerID", month_label("orderDate").alias("month"))
    per_order = orders.join(revenue_per_order(details), "orderID", "left")
    out = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("lines"),
        F.countDistinct("customerID").alias("customers"),
        F.sum("gross_revenue").cast(REVENUE).alias("gross_revenue"),
    )
    return out.withColumn("avg_order_value", F.col("gross_revenue").cast("double") / F.col("orders"))


def _month_lines(headers: DataFrame, details: DataFrame, order_columns: list[str]) -> DataFrame:
    lines = first_delivered_lines(details, of_orders=True)
    joined = order_lines(first_versions(headers), lines, ["orderDate", *order_columns])
    return joined.withColumn("revenue", weighted(line_revenue(), "copies"))


def monthly_running_revenue(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Revenue per month with the running total within its calendar year."""
    months = (
        _month_lines(headers, details, [])
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("revenue").alias("month_revenue"))
    )
    w = (
        Window.partitionBy(F.substring("month", 1, 4))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.select("month", "month_revenue", F.sum("month_revenue").over(w).cast(REVENUE).alias("year_to_date"))


def _product_group_revenue(headers, details, group_cols: list[str]) -> DataFrame:
    """Revenue and line count per (group columns of the order, productID)."""
    return (
        _month_lines(headers, details, [c for c in group_cols if c not in ("orderDate", "month", "order_year")])
        .withColumn("order_year", F.year("orderDate"))
        .groupBy(*group_cols, "productID")
        .agg(F.sum("revenue").alias("revenue"), F.sum("copies").alias("lines"))
    )


def category_yearly_growth(headers, details, products) -> DataFrame:
    """Revenue per category and order year, with the previous year and growth."""
    per_product = _product_group_revenue(headers, details, ["order_year"]).where(F.col("order_year").isNotNull())
    years = (
        per_product.join(products.select("productID", "categoryID"), "productID", "inner")
        .groupBy("categoryID", "order_year")
        .agg(F.sum("revenue").cast(REVENUE).alias("gross_revenue"))
    )
    prev = years.select(
        F.col("categoryID").alias("_cat"), (F.col("order_year") + 1).alias("_year"), F.col("gross_revenue").alias("prev_revenue")
    )
    joined = years.join(
        prev, years["categoryID"].eqNullSafe(prev["_cat"]) & (years["order_year"] == prev["_year"]), "left"
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0) & F.col("gross_revenue").isNotNull(),
        F.col("gross_revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0,
    )
    return joined.select(
        "categoryID", F.col("order_year").cast("int").alias("order_year"), "gross_revenue", "prev_revenue", growth.alias("growth")
    )


def revenue_rollup_country_category(headers, details, products) -> DataFrame:
    """Revenue by ship country and category with country subtotals and a grand total."""
    per_product = _product_group_revenue(headers, details, ["shipCountry"])
    lines = per_product.join(products.select("productID", "categoryID"), "productID", "inner")
    rolled = lines.rollup("shipCountry", "categoryID").agg(
        F.grouping_id().alias("_gid"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(REVENUE).alias("gross_revenue"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "shipCountry", "categoryID", "lines", "gross_revenue")


def product_revenue(headers, details) -> DataFrame:
    """productID -> revenue of its counted lines (NULL if none is non-NULL)."""
    return _product_group_revenue(headers, details, []).select("productID", "revenue")


def abc_product_classes(headers, details, products) -> DataFrame:
    """Class A/B/C by each product's place in the cumulative revenue ranking."""
    revenue = product_revenue(headers, details).withColumnRenamed("revenue", "_r")
    per_product = products.select("productID").join(revenue, "productID", "left").select(
        "productID", F.coalesce("_r", F.lit(0)).cast(REVENUE).alias("revenue")
    )
    ranked = prefix_sum(
        per_product, [F.col("revenue").desc(), F.col("productID").asc()], "revenue", "cumulative_before", "_total"
    )
    before, total = (F.col(c).cast("decimal(32,6)") for c in ("cumulative_before", "_total"))
    cls = (
        F.when((total <= 0) | (F.col("revenue") <= 0), "C")
        .when(before * 100 < total * 80, "A")
        .when(before * 100 < total * 95, "B")
        .otherwise("C")
    )
    return ranked.select("productID", "revenue", before.cast(REVENUE).alias("cumulative_before"), cls.alias("abc_class"))


def top_products_per_category(headers, details, products, categories, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue in each known category, ties kept."""
    revenue = product_revenue(headers, details).where(F.col("revenue").isNotNull())
    labelled = revenue.join(products.select("productID", "productName", "categoryID"), "productID", "inner").join(
        categories.select("categoryID"), "categoryID", "left_semi"
    )
    ranked = with_rank(labelled.withColumnRenamed("revenue", "total_gross_revenue"), ["categoryID"], "total_gross_revenue")
    return ranked.where(F.col("revenue_rank") <= k).select(
        "categoryID", "productID", "productName", F.col("total_gross_revenue").cast(REVENUE).alias("total_gross_revenue"), "revenue_rank"
    )


def supplier_country_yearly_revenue(headers, details, products, suppliers) -> DataFrame:
    """Revenue and selling suppliers per supplier country and order year."""
    per_product = _product_group_revenue(headers, details, ["order_year"])
    with_supplier = per_product.join(products.select("productID", "supplierID"), "productID", "inner").join(
        suppliers.select("supplierID", "country"), "supplierID", "inner"
    )
    return with_supplier.groupBy("country", F.col("order_year").cast("int").alias("order_year")).agg(
        F.countDistinct("supplierID").alias("suppliers"),
        F.sum("revenue").cast(REVENUE).alias("gross_revenue"),
    )


def discount_impact_by_product(details: DataFrame) -> DataFrame:
    """List-price revenue, net revenue, discount given and discounted lines per product."""
    lines = first_delivered_lines(details)
    rev = line_revenue()
    listed = list_amount()
    return lines.groupBy("productID").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(F.col("discount") > 0, F.col("copies")).otherwise(0)).cast("bigint").alias("discounted_lines"),
        F.sum(weighted(listed, "copies")).cast(REVENUE).alias("list_revenue"),
        F.sum(weighted(rev, "copies")).cast(REVENUE).alias("net_revenue"),
        F.sum(F.when(rev.isNotNull(), weighted(listed - rev, "copies"))).cast(REVENUE).alias("discount_given"),
    )


def price_deviation_lines(details: DataFrame, products: DataFrame, threshold: str = "0.25") -> DataFrame:
    """Lines charged more than ``threshold`` above or below the catalogue price.

    One output row per line copy.  The join to products is left to Spark's
    size-checked strategy; at scale a sort-merge join whose skewed product
    partitions AQE splits.
    """
    lines = first_delivered_lines(details).where(F.col("unitPrice").isNotNull())
    catalog = products.select("productID", F.col("unitPrice").alias("catalogPrice")).where(F.col("catalogPrice") > 0)
    joined = lines.join(catalog, "productID", "inner")
    deviates = F.abs(F.col("unitPrice") - F.col("catalogPrice")) > F.col("catalogPrice") * F.lit(threshold).cast("decimal(4,2)")
    out = joined.where(deviates).select(
        "orderID",
        "productID",
        "unitPrice",
        "catalogPrice",
        (F.col("unitPrice").cast("double") / F.col("catalogPrice").cast("double")).alias("price_ratio"),
        "extracted_at",
        "copies",
    )
    return expand_copies(out)


def freight_share_by_country(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Freight, net goods revenue and their ratio per destination country (current orders)."""
    current = latest_versions(headers).select("orderID", "shipCountry", "freight")
    per_order = current.join(revenue_per_order(details), "orderID", "left")
    out = per_order.groupBy("shipCountry").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("freight").alias("freight"),
        F.sum("gross_revenue").cast(REVENUE).alias("gross_revenue"),
    )
    ratio = F.when(
        F.col("freight").isNotNull() & F.col("gross_revenue").isNotNull() & (F.col("gross_revenue") != 0),
        F.col("freight").cast("double") / F.col("gross_revenue").cast("double"),
    )
    return out.select("shipCountry", "orders", F.col("freight").cast("decimal(28,4)").alias("freight"), "gross_revenue", ratio.alias("freight_ratio"))


def sales_wide_fact(headers, details, products, categories, suppliers, employees, customers) -> DataFrame:
    """One row per line copy of first-version orders with all descriptive attributes.

    Order-side attributes (employee, customer) are joined onto the orders
    first and product-side attributes (category, supplier) onto the products,
    so the line table is shuffled once per side instead of once per attribute.
    """
    orders = (
        first_versions(headers)
        .select("orderID", "orderDate", "customerID", "employeeID")
        .join(customers.select("customerID", F.col("companyName").alias("customerName")), "customerID", "left")
        .join(employees.select("employeeID", employee_name().alias("employeeName")), "employeeID", "left")
    )
    product_dim = (
        products.select("productID", "productName", "categoryID", "supplierID")
        .join(categories.select("categoryID", "categoryName"), "categoryID", "left")
        .join(suppliers.select("supplierID", F.col("companyName").alias("supplierName")), "supplierID", "left")
    )
    lines = first_delivered_lines(details, of_orders=True).join(orders, "orderID", "inner").join(product_dim, "productID", "left")
    out = lines.select(
        "orderID",
        "orderDate",
        month_label("orderDate").alias("month"),
        "customerID",
        "customerName",
        "employeeID",
        "employeeName",
        "productID",
        "productName",
        "categoryID",
        "categoryName",
        "supplierID",
        "supplierName",
        "unitPrice",
        "quantity",
        "discount",
        line_revenue().alias("gross_revenue"),
        "copies",
    )
    return expand_copies(out)
