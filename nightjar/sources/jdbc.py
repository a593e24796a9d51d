"""JDBC source and sink.

Reads are parallel range reads over a numeric column: Spark issues one query
per partition with ``WHERE col >= lo AND col < hi`` (the first and last
partitions are open-ended, and the first also takes NULLs), so every row is
read exactly once whatever the bounds.  Writes append with declared column
types and one transaction per partition; validate a batch before appending it
(``operators.loading``) because a JDBC append is not atomic across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightjar import catalog

JDBC_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR(32672)",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "decimal(18,4)": "DECIMAL(18,4)",
    "decimal(5,4)": "DECIMAL(5,4)",
}


def column_types(table: str) -> str:
    """``createTableColumnTypes`` for a declared table (text as VARCHAR, not CLOB)."""
    return ", ".join(f"{c} {JDBC_TYPES[t]}" for c, t in catalog.SCHEMAS[table])


def append_jdbc(df: DataFrame, url: str, dbtable: str, properties: dict, table: str | None = None, batchsize: int = 10_000) -> None:
    """Append rows to a relational table, creating it with declared types if needed."""
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", dbtable)
    writer = writer.option("batchsize", batchsize)
    if table:
        writer = writer.option("createTableColumnTypes", column_types(table))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    dbtable: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable).option("fetchsize", fetchsize)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc")
                .option("url", url)
                .option("query", f'SELECT MIN("{partition_column}") AS lo, MAX("{partition_column}") AS hi FROM {dbtable}')
                .options(**properties)
                .load()
                .first()
            )
            lower_bound, upper_bound = bounds[0] or 0, (bounds[1] or 0) + 1
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
