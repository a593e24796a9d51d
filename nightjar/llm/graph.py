"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id in a two-column table of links.

    ``component`` is the smallest id reachable.  Links with a NULL end are
    ignored.  The method alternates the large-star and small-star steps of Kiveris
    et al.: each step hangs neighbours under the smallest id around, and the
    number of steps grows with the logarithm of the longest path.  A step groups
    with map-side minima, so a centre with very many links is no bottleneck.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    stars = links.toDF("a", "b").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("_differ"))
    stars = cut_lineage(stars.where("_differ").select("high", "low").distinct())
    before = _state(stars)
    while True:
        both = stars.select(F.col("high").alias("id"), F.col("low").alias("near")).unionAll(
            stars.select(F.col("low").alias("id"), F.col("high").alias("near"))
        )
        least = both.groupBy("id").agg(F.min("near").alias("least"))
        least = least.select("id", F.least("id", "least").alias("least"))
        large = both.where("near > id").join(least, "id").select(F.col("near").alias("high"), F.col("least").alias("low"))
        large = large.where("high != low").distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        moved = large.join(roots, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        stars = cut_lineage(roots.select("high", F.col("root").alias("low")).unionAll(moved).distinct())
        after = _state(stars)
        if after == before:
            break
        before = after
    tips = stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return tips.unionAll(stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())


class LocalGroups:
    """Components among the few rows that one task compares.

    ``join`` unites one row with the rows it is linked to; ``roots`` then names a
    member of each row's component, so that one link per row stands for them all.
    """

    def __init__(self, size: int):
        self.labels = np.arange(size)

    def join(self, row: int, linked: np.ndarray) -> None:
        met = np.unique(np.append(self.labels[linked], self.labels[row]))
        if len(met) > 1:
            self.labels[np.isin(self.labels, met)] = met[0]

    def roots(self) -> np.ndarray:
        return self.labels
