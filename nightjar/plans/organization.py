"""Reports on the catalogue, territories and the reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.catalog import REVENUE
from nightjar.operators.hierarchy import reporting_chain
from nightjar.operators.versions import first_versions
from nightjar.plans.sales import revenue_per_order


def inventory_value_by_supplier(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products, discontinued products and catalogue stock value per supplier."""
    stock = (F.col("unitPrice") * F.col("unitsInStock")).cast(REVENUE)
    per_supplier = products.groupBy("supplierID").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("discontinued") == 1, 1)).alias("discontinued"),
        F.sum(stock).cast(REVENUE).alias("stock_value"),
    )
    names = suppliers.select("supplierID", F.col("companyName").alias("supplierName"))
    return per_supplier.join(names, "supplierID", "left").select(
        "supplierID", "supplierName", "products", "discontinued", "stock_value"
    )


def reorder_alerts(products: DataFrame) -> DataFrame:
    """Active products whose stock plus units on order is at or below the reorder level."""
    available = F.col("unitsInStock") + F.col("unitsOnOrder")
    alerts = products.where(
        (F.col("discontinued") == 0)
        & F.col("unitsInStock").isNotNull()
        & F.col("unitsOnOrder").isNotNull()
        & F.col("reorderLevel").isNotNull()
        & (available <= F.col("reorderLevel"))
    )
    return alerts.select(
        "productID",
        "productName",
        "supplierID",
        "unitsInStock",
        "unitsOnOrder",
        "reorderLevel",
        (F.col("reorderLevel") - available).cast("int").alias("shortfall"),
    )


def products_never_sold(products: DataFrame, details: DataFrame) -> DataFrame:
    """Catalogue products named on no order line (distinct sold ids first, then an anti join)."""
    sold = details.select("productID").where(F.col("productID").isNotNull()).distinct()
    return products.join(sold, "productID", "left_anti").select("productID", "productName", "discontinued")


def territory_coverage_by_region(regions: DataFrame, territories: DataFrame, pairs: DataFrame) -> DataFrame:
    """Territories, assigned employees and uncovered territories per sales region."""
    assigned = pairs.select("employeeID", "territoryID").distinct()
    terr = territories.select("territoryID", "regionID")
    covered = assigned.groupBy("territoryID").agg(F.count(F.lit(1)).alias("_pairs"))
    per_territory = terr.join(covered, "territoryID", "left")
    counts = per_territory.groupBy("regionID").agg(
        F.count(F.lit(1)).alias("territories"),
        F.count(F.when(F.col("_pairs").isNull(), 1)).alias("uncovered"),
    )
    staff = (
        assigned.where(F.col("employeeID").isNotNull())
        .join(terr, "territoryID")
        .groupBy("regionID")
        .agg(F.countDistinct("employeeID").alias("employees"))
    )
    out = regions.select("regionID", "regionDescription").join(counts, "regionID", "left").join(staff, "regionID", "left")
    return out.select(
        "regionID",
        "regionDescription",
        F.coalesce("territories", F.lit(0)).cast("bigint").alias("territories"),
        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
        F.coalesce("uncovered", F.lit(0)).cast("bigint").alias("uncovered"),
    )


def employee_reporting_chain(employees: DataFrame) -> DataFrame:
    """Every direct and indirect manager of every employee with the number of steps."""
    return reporting_chain(employees)


def employee_team_revenue(employees: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Revenue of each employee's own orders and of everyone reporting to them."""
    orders = first_versions(headers).select("orderID", "employeeID").where(F.col("employeeID").isNotNull())
    own = (
        orders.join(revenue_per_order(details).select("orderID", "gross_revenue"), "orderID", "inner")
        .groupBy("employeeID")
        .agg(F.sum("gross_revenue").alias("_own"))
    )
    staff = employees.select("employeeID").join(own, "employeeID", "left").select(
        "employeeID", F.coalesce("_own", F.lit(0)).cast(REVENUE).alias("own_revenue")
    )
    chain = reporting_chain(employees).select(F.col("employeeID").alias("_member"), F.col("managerID").alias("employeeID"))
    members = chain.join(staff.select(F.col("employeeID").alias("_member"), F.col("own_revenue").alias("_rev")), "_member")
    team = members.groupBy("employeeID").agg(F.count(F.lit(1)).alias("_size"), F.sum("_rev").alias("_team_rev"))
    out = staff.join(team, "employeeID", "left")
    return out.select(
        "employeeID",
        "own_revenue",
        (F.coalesce("_size", F.lit(0)) + 1).cast("bigint").alias("team_size"),
        (F.col("own_revenue") + F.coalesce("_team_rev", F.lit(0))).cast(REVENUE).alias("team_revenue"),
    )
