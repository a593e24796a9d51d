"""Market-basket reports: product pairs with rule measures and frequent sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.operators.itemsets import basket_items, frequent_sets
from nightjar.session import cut_lineage

PAIR_MIN_BASKETS = 20


def basket_product_pairs(headers: DataFrame, details: DataFrame, min_baskets: int = PAIR_MIN_BASKETS) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` orders, with
    support counts, confidence in both directions and lift."""
    bought = cut_lineage(basket_items(headers, details))
    n = bought.select("orderID").distinct().count()
    sets = frequent_sets(bought, min_baskets, max_size=2)
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("_p"), F.col("support").alias("_with"))
    pairs = sets.where(F.size("items") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), F.col("support").alias("both")
    )
    with_a = singles.select(F.col("_p").alias("product_a"), F.col("_with").alias("with_a"))
    with_b = singles.select(F.col("_p").alias("product_b"), F.col("_with").alias("with_b"))
    out = pairs.join(with_a, "product_a").join(with_b, "product_b")
    return out.select(
        "product_a",
        "product_b",
        "both",
        "with_a",
        "with_b",
        (F.col("both") / F.col("with_a")).cast("double").alias("confidence_a_to_b"),
        (F.col("both") / F.col("with_b")).cast("double").alias("confidence_b_to_a"),
        (F.col("both").cast("double") * F.lit(float(n)) / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
    )


def frequent_product_sets(
    headers: DataFrame, details: DataFrame, min_baskets: int = 20, min_share: float = 0.001, max_size: int = 3
) -> DataFrame:
    """Sets of 1..max_size products contained in at least max(min_baskets, ceil(min_share * N)) baskets."""
    bought = cut_lineage(basket_items(headers, details))
    n = bought.select("orderID").distinct().count()
    threshold = max(min_baskets, math.ceil(min_share * n))
    sets = frequent_sets(bought, threshold, max_size)
    return sets.select(
        "items",
        F.size("items").cast("int").alias("set_size"),
        "support",
        (F.col("support") / F.lit(float(max(n, 1)))).cast("double").alias("support_share"),
    )
