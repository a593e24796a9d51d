"""Frequent product sets over order baskets.

A basket is the set of distinct non-NULL productIDs of one order.  Sets grow one
product at a time, up to the size a report asks for: only frequent sets of one size
are extended inside the baskets that hold them, and the results are counted with a
map-side aggregate.  Support thresholds are absolute basket counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.operators.versions import first_delivered_lines, first_versions
from nightjar.session import cut_lineage


def basket_items(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (orderID, productID) of every first-version order."""
    lines = first_delivered_lines(details, of_orders=True).where(F.col("productID").isNotNull())
    orders = first_versions(headers).select("orderID")
    return lines.select("orderID", "productID").distinct().join(orders, "orderID", "left_semi")


def frequent_sets(items: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Sets of 1 to ``max_size`` products held by at least ``min_count`` baskets, as (items, support).

    A set is kept as its ``prefix`` and its largest product, ``last``.
    """
    held = items.select("orderID", F.array().cast("array<bigint>").alias("prefix"), F.col("productID").alias("last"))
    found = []
    for size in range(1, max_size + 1):
        support = held.groupBy("prefix", "last").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_count)
        support = cut_lineage(support)
        found.append(support.select(F.concat("prefix", F.array("last")).alias("items"), "support"))
        if size < max_size:
            held = _extended(held.join(support.select("prefix", "last"), ["prefix", "last"], "left_semi"))
    return reduce(DataFrame.unionByName, found)


def _extended(held: DataFrame) -> DataFrame:
    """Every set joined, within its basket, with the larger products that follow the same prefix."""
    baskets = held.groupBy("orderID", "prefix").agg(F.array_sort(F.collect_list("last")).alias("lasts"))
    baskets = cut_lineage(baskets.where(F.size("lasts") > 1))
    each = baskets.select("orderID", "prefix", "lasts", F.posexplode("lasts").alias("place", "item"))
    larger = F.slice("lasts", F.col("place") + 2, F.size("lasts"))
    return each.select("orderID", F.concat("prefix", F.array("item")).alias("prefix"), F.explode(larger).alias("last"))
