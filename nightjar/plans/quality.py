"""Data-quality checks over the source tables.

Spark file tables do not enforce keys, so key rules become queries.  Every
check aggregates before it compares: child key values are counted per value
(map-side combine) before the anti join with the parent, so a hot key (the
best-selling product, the largest customer) is one row per task, not a skewed
partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.functions import key_text, utc_date
from nightjar.operators.lookup import split_by_keys
from nightjar.session import cut_lineage

KEYED_TABLES = [
    "sales_regions",
    "territories",
    "shippers",
    "categories",
    "employees",
    "suppliers",
    "products",
    "customers",
    "order_headers",
]


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated first-column keys; order headers per UTC extract date."""
    parts = []
    for name in KEYED_TABLES:
        df = tables[name]
        key = df.columns[0]
        if name == "order_headers":
            grouped = df.groupBy(F.col(key).alias("_k"), utc_date("extracted_at").alias("extract_date"))
        else:
            grouped = df.groupBy(F.col(key).alias("_k"), F.lit(None).cast("date").alias("extract_date"))
        counted = grouped.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.where(F.col("_k").isNull() | (F.col("row_count") >= 2)).select(
                F.lit(name).alias("table_name"), "extract_date", key_text("_k").alias("key_value"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL child values without a parent, per declared relationship."""
    parts = []
    for fk in catalog.FOREIGN_KEYS:
        child = (
            tables[fk.child]
            .where(F.col(fk.column).isNotNull())
            .groupBy(F.col(fk.column).alias("_v"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = tables[fk.parent].select(F.col(fk.parent_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        orphans = child.join(parents, "_v", "left_anti")
        parts.append(
            orphans.select(F.lit(fk.name).alias("relationship"), key_text("_v").alias("child_value"), "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


PROFILED_TABLES = [
    "sales_regions",
    "territories",
    "shippers",
    "categories",
    "employees",
    "employee_territories",
    "suppliers",
    "products",
    "customers",
    "order_headers",
    "order_details",
]


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per (table, column).

    Each table is unpivoted to (column_name, value as text) - values of one
    column share a type, so equal text means equal value - and counted per
    value with map-side combine; a second aggregate folds the values per
    column.  All eleven tables run as one job.
    """
    parts = []
    for name in PROFILED_TABLES:
        df = tables[name]
        cols = df.columns
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
            ).alias("cell")
        ).select(F.lit(name).alias("table_name"), "cell.column_name", "cell.value")
        parts.append(long)
    cells = reduce(DataFrame.unionByName, parts)
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    # Every declared column gets a row, also for an empty table.  Every column
    # of a table counts all its rows, so the row count comes from the same
    # aggregate instead of another scan.
    spark = cells.sparkSession
    layout = spark.createDataFrame(
        [(name, c) for name in PROFILED_TABLES for c in tables[name].columns], "table_name string, column_name string"
    )
    return layout.join(counted, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def snapshot_diff(staged: DataFrame, source: DataFrame, key: str = "orderID", stamp: str = "extracted_at") -> DataFrame:
    """Source rows that ``staged`` lacks or holds with other values, and the names of the columns that differ.

    Both tables have one row per ``key``.  NULLs are equal to each other only, and ``stamp`` is not compared.
    Rows equal in ``key`` and ``stamp`` are copies of one delivery; only the others are compared in full.
    """
    delivery = [key, stamp]
    other = cut_lineage(source.select(*delivery).join(staged.select(*delivery), delivery, "left_anti").select(key))
    source, staged = (split_by_keys(rows, other, [key])[0] for rows in (source, staged))
    compared = sorted(c for c in source.columns if c not in (key, stamp))
    old = staged.select(key, F.struct(*compared).alias("old"), F.col(stamp).alias("staged_at"))
    new = source.select(key, F.struct(*compared).alias("new"), F.col(stamp).alias("source_at"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared)))
    missing = F.col("old").isNull()
    pairs = new.join(old, key, "left").select(
        key,
        F.when(missing, "missing").otherwise("changed").alias("difference"),
        F.when(missing, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        "staged_at",
        "source_at",
    )
    return pairs.where((F.col("difference") == "missing") | (F.size("changed_columns") > 0))
