"""All-pairs work inside groups of rows, dealt out as pairs of small tiles.

Rows are sorted by group and a number, and cut into tiles of bounded weight.
Two tiles meet only if they hold rows of one group whose numbers are close
enough; each such pair of tiles is one task's worth of work.  A group of any size
is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.operators.prefix import prefix_sum
from nightjar.session import cut_lineage


def deal_tiles(rows: DataFrame, weight: str, limit: int) -> DataFrame:
    """Add ``tile`` to ``rows`` (group, number, id and more columns).

    A tile holds neighbours in the order of (group, number, id) that weigh about
    ``limit`` together, or one row that alone weighs more.
    """
    summed = prefix_sum(rows, [F.col("group"), F.col("number"), F.col("id")], weight, before="_before", total="_all")
    tile = F.floor(F.col("_before") / limit).cast("long")
    return cut_lineage(summed.withColumn("tile", tile).drop("_before", "_all"))


def tile_pairs(rows: DataFrame, close) -> DataFrame:
    """Return (tile, pair, side): which tiles have to meet.

    ``close(low_end, high_start)`` tells from the largest number of one tile and
    the smallest of a later one, within a group, whether any rows of theirs can
    match.  A tile meets itself as a pair with side 0 only.
    """
    ends = rows.groupBy("tile", "group").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    left = ends.select("group", F.col("tile").alias("a"), F.col("last").alias("_last"))
    right = ends.select("group", F.col("tile").alias("b"), F.col("first").alias("_first"))
    met = left.join(right, "group").where((F.col("a") < F.col("b")) & close(F.col("_last"), F.col("_first")))
    met = met.select("a", "b").distinct()
    own = ends.select(F.col("tile").alias("a"), F.col("tile").alias("b")).distinct()
    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("tile"), F.lit(0).alias("side"))))
    sides = sides.otherwise(
        F.array(
            F.struct(F.col("a").alias("tile"), F.lit(0).alias("side")),
            F.struct(F.col("b").alias("tile"), F.lit(1).alias("side")),
        )
    )
    pairs = own.unionAll(met).select(F.struct("a", "b").alias("pair"), F.inline(sides))
    return pairs.select("tile", F.col("pair.a").alias("pair_a"), F.col("pair.b").alias("pair_b"), "side")
