"""Reading the source tables.

A source directory holds one parquet dataset per table (``<dir>/<name>.parquet``).
Columns are bound by name and cast to the declared types, so a source whose
column order or physical types differ still yields the declared schema.  Only
the columns a plan uses are read: Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import catalog


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Under ANSI mode a value that does not fit its type raises instead of
    silently becoming NULL, which rejects the batch.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in catalog.SCHEMAS[table]:
        src = present.get(name.lower())
        if src is None:
            raise ValueError(f"{table}: missing column {name!r}")
        field = df.schema[src]
        if field.dataType.simpleString() == dtype.replace(" ", ""):
            cols.append(F.col(src).alias(name) if src != name else F.col(src))
        else:
            cols.append(F.col(src).cast(dtype).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    if name in catalog.SCHEMAS:
        return conform(df, name)
    return df


class Tables:
    """Lazy accessor for the tables of one source directory."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]
