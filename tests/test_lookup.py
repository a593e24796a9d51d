"""Rows are told apart from a set of keys where they are read; only look-alikes are left for a join."""

from pyspark.sql import functions as F

from nightjar.operators.lookup import split_by_keys


def test_split_by_keys_loses_no_match_and_leaves_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    keys = rows.where("a IS NULL OR a % 40 = 0")
    near, apart = split_by_keys(rows, keys, ["a", "b"])
    assert near.where("a IS NULL OR a % 40 = 0").count() == keys.count() == 500
    assert near.count() + apart.count() == 20_000
    assert near.count() < 500 + 0.2 * 20_000


def test_split_by_no_keys_leaves_nothing_to_join(spark):
    rows = spark.range(100)
    near, apart = split_by_keys(rows, rows.where("id < 0"), ["id"])
    assert (near.count(), apart.count()) == (0, 100)
