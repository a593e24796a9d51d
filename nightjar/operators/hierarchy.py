"""Walking the reporting hierarchy (employee -> reportsTo).

The walk advances every employee's chain by one step per round with an
equi-join against the (employee, manager) edges.  Each employee has at most
one manager, so every walk is a simple path; it stops at a NULL manager, at a
manager absent from the table (still reported), or at an id already on the
path (a cycle).  Rounds stop when no walk moved, so their number is the
longest chain.  Each round's frontier is checkpointed to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.session import cut_lineage


def reporting_chain(employees: DataFrame) -> DataFrame:
    """(employeeID, managerID, depth, top_managerID) for every direct or indirect manager."""
    edges = employees.select(F.col("employeeID").alias("_at"), F.col("reportsTo").alias("_next"))
    # who reports to themself is on the path from the start, like any other cycle
    frontier = employees.where(F.col("reportsTo") != F.col("employeeID")).select(
        "employeeID",
        F.col("reportsTo").alias("managerID"),
        F.lit(1).alias("depth"),
        F.array("employeeID", "reportsTo").alias("_path"),
    )
    frontier = cut_lineage(frontier)
    reached = [frontier]
    while True:
        step = (
            frontier.join(edges, frontier["managerID"] == edges["_at"], "inner")
            .where(F.col("_next").isNotNull() & ~F.array_contains(F.col("_path"), F.col("_next")))
            .select(
                "employeeID",
                F.col("_next").alias("managerID"),
                (F.col("depth") + 1).alias("depth"),
                F.concat(F.col("_path"), F.array(F.col("_next"))).alias("_path"),
            )
        )
        step = cut_lineage(step)
        if step.isEmpty():
            break
        reached.append(step)
        frontier = step
    pairs = reached[0]
    for more in reached[1:]:
        pairs = pairs.unionByName(more)
    pairs = pairs.drop("_path")
    tops = pairs.groupBy("employeeID").agg(F.max_by("managerID", "depth").alias("top_managerID"))
    return pairs.join(tops, "employeeID").select("employeeID", "managerID", F.col("depth").cast("int"), "top_managerID")
