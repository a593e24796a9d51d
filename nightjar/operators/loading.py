"""Insert-only loads with key and foreign-key checks.

A load compares an incoming batch with the keys already stored (never with
itself), drops rows whose key is stored, validates what remains and appends it
only if every check passes.  Validation runs before any write, so a rejected
batch stores nothing.  One writer per staging table is assumed.

Composite keys match NULL-safely, so reloading a row whose key contains a NULL
stores nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.sources.tables import conform


class LoadRejected(ValueError):
    """A batch broke a key or foreign-key rule; nothing was stored."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{rule}: {n}" for rule, n in sorted(violations.items()))
        super().__init__(f"load of {table} rejected ({detail})")


def null_safe_on(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    """Equality of all ``key`` columns, NULLs equal."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def drop_stored(batch: DataFrame, stored_keys: DataFrame | None, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not among ``stored_keys`` (NULL-safe)."""
    if stored_keys is None:
        return batch
    keys = stored_keys.select(*key).distinct()
    if len(key) == 1:
        keys = keys.where(F.col(key[0]).isNotNull())
        return batch.join(keys, key, "left_anti")
    return batch.join(keys, null_safe_on(batch, keys, key), "left_anti")


def key_violation_counts(df: DataFrame, key: list[str]) -> DataFrame:
    """One row (rule, violations) for NULL keys and keys that occur twice or more."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return groups.agg(
        F.sum(F.when(null_key, F.col("n")).otherwise(0)).alias("null_key"),
        F.count(F.when(~null_key & (F.col("n") > 1), 1)).alias("repeated_key"),
    ).select(F.expr("stack(2, 'null_key', null_key, 'repeated_key', repeated_key) AS (rule, violations)"))


def orphan_counts(df: DataFrame, column: str, parent: DataFrame, parent_column: str, rule: str) -> DataFrame:
    """One row (rule, violations): rows whose non-NULL ``column`` has no parent.

    Child rows are counted per value first (map-side combine), so the anti
    join compares distinct values and a hot key is one row, not a skewed
    partition.
    """
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = values.join(parents, column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations"
    )


def batch_violations(batch: DataFrame, table: str, parents: dict[str, DataFrame]) -> dict[str, int]:
    """Violated rules of a batch as {rule: count}, plus its row count under ``"rows"``; one Spark job."""
    spec = catalog.spec(table)
    parts = [batch.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("rows").alias("rule"), "violations")]
    if spec.primary_key:
        parts.append(key_violation_counts(batch, list(spec.load_key)))
    for fk in catalog.foreign_keys_of(table):
        if fk.parent not in parents:
            raise ValueError(f"{table}: parent table {fk.parent} is needed to check {fk.name}")
        parts.append(orphan_counts(batch, fk.column, parents[fk.parent], fk.parent_column, fk.name))
    summary = reduce(DataFrame.unionByName, parts)
    return {r["rule"]: int(r["violations"]) for r in summary.collect() if r["violations"] or r["rule"] == "rows"}


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None if nothing was stored yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a missing path is an empty store
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def load_table(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    store_path: str,
    parents: dict[str, DataFrame] | None = None,
) -> int:
    """Insert-only load of one batch into the staging table at ``store_path``.

    Steps: apply the declared types by column name; drop rows whose load key
    is already stored; check primary and foreign keys of the remaining rows;
    raise ``LoadRejected`` (storing nothing) or append them.  Returns the
    number of rows appended.  Rerunning with the same batch appends nothing.
    """
    spec = catalog.spec(table)
    key = list(spec.load_key)
    rows = conform(batch, table)
    stored = read_store(spark, store_path)
    new = drop_stored(rows, stored, key)
    violations = batch_violations(new, table, parents or {})
    count = violations.pop("rows")
    if violations:
        raise LoadRejected(table, violations)
    if count:
        new.write.mode("append").parquet(store_path)
    return count
