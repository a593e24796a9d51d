"""Distributed prefix sums and global scalars.

A window with an ORDER BY but no PARTITION BY runs in a single task.  For a
running total over a whole table (ABC classes, "how many rows are worse than
this one") the rows are instead range-partitioned on the ordering, each
partition computes its local running sum, and the per-partition totals - one
row per partition, so their size is bounded by the partition count - are
turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.session import cut_lineage


def prefix_sum(
    df: DataFrame,
    order: list[Column],
    value: str,
    before: str = "cumulative_before",
    total: str = "grand_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``before`` (sum of ``value`` over all rows strictly earlier in ``order``)
    and ``total`` (sum over all rows).

    ``order`` must be a total order (end it with a unique key) so that "earlier"
    is well defined.  NULL values count as 0.
    """
    # Without an explicit count adaptive execution sizes the range partitions;
    # coalescing merges neighbouring ranges, so partition ids stay in order.
    # The ids are then materialized, so both uses below see the same assignment
    # even if a stage is recomputed.
    by_range = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = cut_lineage(by_range.withColumn("_part", F.spark_partition_id()))
    v = F.coalesce(F.col(value), F.lit(0))
    local_w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_before", F.coalesce(F.sum(v).over(local_w), F.lit(0)))
    part_totals = ranged.groupBy("_part").agg(F.sum(v).alias("_part_total"))
    offsets_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part",
        F.coalesce(F.sum("_part_total").over(offsets_w), F.lit(0)).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy()).alias(total),
    )
    out = local.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(before, F.col("_offset") + F.col("_local_before")).drop("_part", "_offset", "_local_before")


def count_strictly_below(
    df: DataFrame, measure: str, name: str, ascending: bool = True, few_values: bool = False
) -> DataFrame:
    """Add ``name`` = number of rows whose ``measure`` is strictly smaller
    (``ascending``) or strictly larger (not ``ascending``), plus ``_n`` = all rows
    with a non-NULL measure.

    Rows are first counted per distinct measure value (map-side combine).  With
    ``few_values`` the caller guarantees a small number of distinct values (a
    day count bounded by the calendar, an order count whose distinct values
    are at most sqrt(2 * orders)); their running total is then one small window
    instead of a distributed prefix sum.
    """
    counts = df.where(F.col(measure).isNotNull()).groupBy(measure).agg(F.count(F.lit(1)).alias("_k"))
    key = F.col(measure).asc() if ascending else F.col(measure).desc()
    if few_values:
        before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        summed = counts.select(
            measure,
            F.coalesce(F.sum("_k").over(before), F.lit(0)).alias(name),
            F.sum("_k").over(Window.partitionBy()).alias("_n"),
        )
        return df.join(F.broadcast(summed), measure, "left")
    summed = prefix_sum(counts, [key], "_k", before=name, total="_n").drop("_k")
    return df.join(summed, measure, "left")


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (one small job)."""
    row = df.first()
    return None if row is None else row[0]
