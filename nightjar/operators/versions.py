"""Versions of re-delivered records.

Order headers may be delivered several times (a later extract carries a new
version); order lines may be delivered again, either identically or with a
corrected quantity.  These operators pick the version a query is defined on.

Scale notes
-----------
* ``first_versions`` / ``latest_versions`` use ``row_number() = 1``, which
  Spark plans as a partial ``WindowGroupLimit`` before the shuffle: re-deliveries
  of one order are cut down on the map side, so a hot order never moves its
  whole history through one task.
* ``first_delivered_lines`` first collapses identical copies with a hash
  aggregate (map-side combine), so a group of copies, however large, becomes
  one row with a ``copies`` count before anything is shuffled.  Plans then sum
  ``amount * copies`` instead of repeating rows; ``expand_copies`` restores the
  rows where a query must list them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.catalog import LINE_KEY
from nightjar.functions import month_label, utc_date
from nightjar.operators.lookup import split_by_keys
from nightjar.session import cut_lineage


def _nth_version(headers: DataFrame, latest: bool) -> DataFrame:
    order = F.col("extracted_at").desc() if latest else F.col("extracted_at").asc()
    w = Window.partitionBy("orderID").orderBy(order)
    return headers.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def first_versions(headers: DataFrame) -> DataFrame:
    """Per orderID, its earliest-extracted header row.

    Rows equal in (orderID, extracted_at) are identical copies, so the choice
    among them does not change the result.
    """
    return _nth_version(headers, latest=False)


def latest_versions(headers: DataFrame) -> DataFrame:
    """Per orderID, its latest-extracted header row (the current order)."""
    return _nth_version(headers, latest=True)


def whole_versions(headers: DataFrame, latest: bool) -> DataFrame:
    """The first or latest versions, for tables that are kept with all their columns.

    Orders delivered several times are found by their ids alone, so the rows of all others
    stay where they are read.
    """
    several = headers.groupBy("orderID").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("orderID")
    near, apart = split_by_keys(headers, cut_lineage(several), ["orderID"])
    return apart.unionByName(_nth_version(near, latest))


def line_copies(details: DataFrame) -> DataFrame:
    """Identical line rows collapsed to one row with a ``copies`` count."""
    return details.groupBy(*LINE_KEY, "extracted_at").agg(F.count(F.lit(1)).alias("copies"))


def first_delivered_lines(details: DataFrame, of_orders: bool = False) -> DataFrame:
    """Order lines except those repeating a line delivered on an earlier UTC date.

    Two lines are the same when they are equal in all five value columns, NULLs
    equal.  Every copy delivered on the first date stays (as ``copies``); a
    line re-delivered on a later date is dropped; a corrected quantity is a new
    line.  Output: the five value columns, ``extracted_at`` and ``copies``.

    With ``of_orders``, lines without an orderID are left out and the collapsed
    rows are dealt by orderID, which serves both the search for first deliveries
    and a following join with the orders.  Such lines are summed up, not listed, so
    they come without ``extracted_at``: copies of one date are one row, and no
    timestamps are moved.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("_extract_date"))
    dated = utc_date("extracted_at").alias("_extract_date")
    if of_orders:
        lines = details.where(F.col("orderID").isNotNull()).groupBy(*LINE_KEY, dated)
        lines = lines.agg(F.count(F.lit(1)).alias("copies")).repartition("orderID")
    else:
        lines = line_copies(details).select("*", dated)
    return (
        lines.withColumn("_first", F.rank().over(w))
        .where(F.col("_first") == 1)
        .drop("_extract_date", "_first")
    )


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times and drop the count (a narrow operation)."""
    reps = F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))
    others = [c for c in df.columns if c != copies]
    return df.select(*others, reps.alias("_copy")).drop("_copy")


def order_lines(orders: DataFrame, lines: DataFrame, order_columns: list[str]) -> DataFrame:
    """Lines whose orderID is among ``orders``, with the listed order columns.

    ``lines`` is the output of ``first_delivered_lines``.  A ``month`` label is
    added when ``orderDate`` is requested.  The join is an equi-join on orderID;
    Spark broadcasts the order side only when its measured size is below the
    broadcast threshold and otherwise sort-merges, splitting skewed orders.
    """
    want = list(dict.fromkeys(["orderID", *order_columns]))
    o = orders.select(*want)
    if "orderDate" in want:
        o = o.withColumn("month", month_label("orderDate"))
    return lines.join(o, "orderID", "inner")
