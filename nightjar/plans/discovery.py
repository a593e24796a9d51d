"""Keys and references that the data itself shows, declared or not.

``candidate_keys`` finds the smallest column sets that tell the rows of a table apart.  A few
rows are compared first, many column sets in one aggregate (grouping sets).  Every set that fails
names columns in which different rows agree, which rules out further sets untested.  For the sets
that remain, the whole table is narrowed column by column to the rows that agree with another one
in the columns taken so far.  Once these are few they join the compared rows, which then decide
every set that holds those columns.

``foreign_key_discovery`` counts every column's values once and joins the counts with the
values of the primary keys, so a frequent value is one row however often it occurs.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.plans.quality import KEYED_TABLES
from nightjar.session import cut_lineage, run_concurrently

SETS_PER_JOB = 48
COMPARED_ROWS = 10_000  # as many rows at once are compared in many column sets
COMPARING_TASKS = 16
KEYS = "table_name string, key_columns string, column_count int"


def _smallest(sets: set[frozenset]) -> set[frozenset]:
    """The sets that contain no other one."""
    kept: list[frozenset] = []
    for one in sorted(sets, key=len):
        if not any(other <= one for other in kept):
            kept.append(one)
    return set(kept)


def _separating(keys: set[frozenset], alike: frozenset, columns: list[str]) -> set[frozenset]:
    """The smallest extensions of ``keys`` that also tell apart rows which agree in the columns ``alike``."""
    others = [c for c in columns if c not in alike]
    fine = {key for key in keys if not key <= alike}
    return _smallest(fine | {key | {c} for key in keys - fine for c in others})


def _agreements(df: DataFrame, sets: list[list[str]]) -> set[frozenset]:
    """Column sets in which different rows agree: for every given set that is no key, at least one that holds it.

    Rows of a group agree in a column if the least and the greatest 64-bit hash of its values are equal.
    Of the agreements of one set, two are returned for each number of columns.
    """
    columns = df.columns
    named = df.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)))
    number = {c: f"c{i}" for i, c in enumerate(columns)}
    hashed = named.select("*", *(F.xxhash64(f"c{i}").alias(f"h{i}") for i in range(len(columns))))
    used = sorted({number[c] for one in sets for c in one})
    grouped = hashed.groupingSets([[F.col(number[c]) for c in one] for one in sets], *map(F.col, used))
    ranges = [f(f"h{i}").alias(f"{f.__name__}{i}") for i in range(len(columns)) for f in (F.min, F.max)]
    groups = grouped.agg(F.grouping_id().alias("tested"), *ranges)
    bits = [F.when(F.col(f"min{i}") == F.col(f"max{i}"), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i in range(len(columns))]
    masks = groups.select("tested", reduce(lambda a, b: a + b, bits).alias("mask")).where(F.col("mask") != (1 << len(columns)) - 1)
    found = masks.groupBy("tested", F.bit_count("mask")).agg(F.min("mask").alias("least"), F.max("mask").alias("greatest"))
    rows = found.select("least", "greatest").distinct().collect()
    return {frozenset(c for i, c in enumerate(columns) if mask >> i & 1) for row in rows for mask in row}


def _compared(rows: DataFrame, keys: set[frozenset]) -> set[frozenset]:
    """``keys``, extended until no two different rows of ``rows`` agree in all columns of one."""
    tested: set[frozenset] = set()
    while untested := sorted(sorted(key) for key in keys - tested)[:SETS_PER_JOB]:
        tested |= set(map(frozenset, untested))
        found = _agreements(rows, untested)
        for alike in sorted(found, key=len, reverse=True):
            keys = _separating(keys, alike, rows.columns)
    return keys


def _hash(columns: list[str]) -> Column:
    """64-bit hash of several values; the hash function skips NULLs, so it is told where they are."""
    return F.xxhash64(*(part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())))


def _agreeing(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df`` that agree in ``columns`` with a different row; two hashes per row are moved to find them."""
    groups = df.select(_hash(columns).alias("_key"), _hash(df.columns).alias("row")).groupBy("_key")
    ranges = groups.agg(F.min("row").alias("least"), F.max("row").alias("greatest"))
    shared = cut_lineage(ranges.where("least != greatest").select("_key"))
    return df.withColumn("_key", _hash(columns)).join(shared, "_key", "left_semi").drop("_key").distinct()


def _some_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Two different rows for each of some groups of rows that agree in ``columns``."""
    hashed = df.select(_hash(columns).alias("key"), _hash(df.columns).alias("row"))
    ranges = hashed.groupBy("key").agg(F.min("row").alias("least"), F.max("row").alias("greatest"))
    some = ranges.where("least != greatest").limit(COMPARED_ROWS // 4)
    ends = some.select(F.explode(F.array("least", "greatest")).alias("_row"))
    return df.withColumn("_row", _hash(df.columns)).join(F.broadcast(ends), "_row", "left_semi").drop("_row").distinct()


def smallest_keys(df: DataFrame) -> set[frozenset]:
    """All smallest column sets in which no two different rows of ``df`` agree; NULLs agree, copies count once."""
    compared = cut_lineage(df.limit(COMPARED_ROWS).repartition(COMPARING_TASKS))
    n_compared = compared.count()
    if n_compared == 0:
        return set()
    keys = _compared(compared, {frozenset([c]) for c in df.columns})
    if n_compared < COMPARED_ROWS:
        return keys
    narrowed = {frozenset(): df}
    settled: list[frozenset] = []  # all different rows that agree in these columns are compared
    while open_keys := [key for key in keys if not any(columns <= key for columns in settled)]:
        uses = Counter(c for key in open_keys for c in key)
        key = min((sorted(key, key=lambda c: (-uses[c], c)) for key in open_keys), key=lambda k: (-uses[k[0]], len(k), k))
        for n in range(1, len(key) + 1):
            columns = frozenset(key[:n])
            if columns not in narrowed:
                narrowed[columns] = cut_lineage(_agreeing(narrowed[frozenset(key[: n - 1])], key[:n]))
            rows = narrowed[columns]
            if rows.count() <= COMPARED_ROWS:
                settled.append(columns)
                break
        else:
            rows = _some_pairs(rows, key)
        compared = cut_lineage(compared.unionByName(rows).repartition(COMPARING_TASKS))
        keys = _compared(compared, keys)
    return keys


def candidate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and smallest key: the column names in order, and how many they are.

    Tables without rows have no key listed; in a table whose rows are all equal, each column is one.
    """
    found = run_concurrently({name: lambda df=df: smallest_keys(df) for name, df in tables.items()})
    rows = [(name, ",".join(sorted(key)), len(key)) for name, keys in found.items() for key in keys]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(sorted(rows), KEYS)


def _counted_values(tables: dict[str, DataFrame], kind: str, longest: int | None) -> DataFrame:
    """(child_table, child_column, value, n): how often each value of the columns of type ``kind`` occurs.

    Text longer than every key is counted as NULL, so notes and pictures are not moved about.
    """
    parts = []
    for name, df in tables.items():
        cells = []
        for column in (f.name for f in df.schema.fields if f.dataType.simpleString() == kind):
            value = F.col(f"`{column}`")
            short = value if longest is None else F.when(F.length(value) <= longest, value)
            cells.append(F.struct(F.lit(column).alias("child_column"), short.alias("value"), value.isNotNull().alias("filled")))
        if cells:
            parts.append(df.select(F.lit(name).alias("child_table"), F.inline(F.array(*cells))).where("filled").drop("filled"))
    cells = reduce(DataFrame.unionByName, parts)
    return cells.groupBy("child_table", "child_column", "value").agg(F.count(F.lit(1)).alias("n"))


def foreign_key_discovery(tables: dict[str, DataFrame], percent: int = 95) -> DataFrame:
    """Columns of which at least ``percent`` % of the filled rows hold a value of another table's primary key.

    One row per child column and key it refers to, with the rows that match, the keys
    in use, and whether the relationship is declared.  Both columns have the same type.
    """
    keys = {name: tables[name].columns[0] for name in KEYED_TABLES if name in tables}
    declared = [(fk.child, fk.column, fk.parent, fk.parent_column) for fk in catalog.FOREIGN_KEYS]
    pair = ["child_table", "child_column", "parent_table", "parent_column"]
    parts = []
    for kind in sorted({tables[name].schema[key].dataType.simpleString() for name, key in keys.items()}):
        own = {name: key for name, key in keys.items() if tables[name].schema[key].dataType.simpleString() == kind}
        longest = None
        if kind == "string":
            lengths = [tables[name].agg(F.max(F.length(f"`{key}`")).alias("length")) for name, key in own.items()]
            longest = reduce(DataFrame.unionByName, lengths).agg(F.max("length")).first()[0] or 0
        counted = cut_lineage(_counted_values(tables, kind, longest))
        is_key = reduce(lambda a, b: a | b, [(F.col("child_table") == n) & (F.col("child_column") == k) for n, k in own.items()])
        parents = counted.where(is_key & F.col("value").isNotNull()).select(
            F.col("child_table").alias("parent_table"), F.col("child_column").alias("parent_column"), "value"
        )
        matched = counted.join(parents, "value").groupBy(*pair).agg(F.sum("n").alias("matched_rows"), F.count(F.lit(1)).alias("used_keys"))
        filled = counted.groupBy("child_table", "child_column").agg(F.sum("n").alias("child_rows"))
        sizes = parents.groupBy("parent_table", "parent_column").agg(F.count(F.lit(1)).alias("parent_keys"))
        parts.append(matched.join(filled, pair[:2]).join(sizes, pair[2:]))
    known = F.struct(*pair).isin([F.struct(*map(F.lit, one)) for one in declared])
    itself = (F.col("child_table") == F.col("parent_table")) & (F.col("child_column") == F.col("parent_column"))
    enough = F.col("matched_rows") * 100 >= F.col("child_rows") * percent
    return reduce(DataFrame.unionByName, parts).where(enough & ~itself).select(
        *pair, "child_rows", "matched_rows", "parent_keys", "used_keys", known.alias("declared")
    )
