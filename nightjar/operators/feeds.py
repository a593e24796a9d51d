"""Nightly feed loads: one insert-only batch per UTC extract date, in date order.

Order headers
    In the batch of date d, rows whose orderID is already stored are dropped.
    The batch is rejected (stores nothing) if the remaining rows have a NULL or
    repeated orderID, or a non-NULL customerID / employeeID / shipVia without a
    parent.  Otherwise every remaining row is stored.

Order lines
    A line is dropped when all five value columns equal a stored line's (NULLs
    equal).  The batch is rejected if a remaining line names a non-NULL orderID
    not stored through date d, or a non-NULL productID not in products.
    Repeats within a batch are all stored.

Running the batches one after another would take one Spark job per date.
Instead the whole run is computed at once, with the same result:

* Whether a header batch is rejected depends on earlier batches only through
  "is this orderID already stored", and rejecting an earlier batch can only
  make later batches fail, never pass.  So the rejected set is the least fixed
  point of a monotone step, reached by iterating from "nothing rejected"; each
  round is one distributed job (a window per order over per-(orderID, date)
  summaries, the rejected dates passed as a literal set), and the
  number of rounds is the longest chain of batches that depend on each other
  (a handful in practice).  The rejected dates are a set of calendar days, so
  their size is bounded by the length of the feed, not by its volume.
* A line batch is rejected exactly when it contains a line with a bad
  reference: such a line can never have been stored before (its order was not
  stored then either), so it is never dropped.  No iteration is needed.

Whole rows stay where they are read.  Lines are summed up per order first; only
those of orders that come on several dates, or too early, are looked at further,
by a hash of the line.  Of both feeds, only rows that look like one to drop are
moved and compared with those (see ``operators.lookup``).  All summaries are combined
on the map side, so a large group of copies does not land whole on one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.catalog import LINE_KEY
from nightjar.functions import utc_date
from nightjar.operators.loading import null_safe_on
from nightjar.operators.lookup import split_by_keys
from nightjar.session import cut_lineage

HEADER_RULES = ["null_key", "repeated_key", "unknown_customer", "unknown_employee", "unknown_shipper"]
LINE_RULES = ["unknown_order", "unknown_product"]
STORED_BEFORE = -(2**31)  # stands for the day of lines stored by earlier runs


@dataclass
class FeedLoadPlan:
    stored: DataFrame  # rows to append, with extract_date (and copies for lines)
    report: DataFrame  # extract_date, rows, reasons of rejected batches
    rejected_rows: DataFrame  # remaining rows of rejected batches, for inspection
    stored_counts: DataFrame  # extract_date, rows stored from that date


def flag_missing(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str, values_from: DataFrame
) -> DataFrame:
    """Add boolean ``flag``: non-NULL ``column`` without a parent row.

    The distinct child values (map-side combined) are compared with the
    parents first; only the orphan values - usually a handful from damaged
    extracts - are then joined back to the rows.  That set is written first, so
    Spark knows its size and broadcasts it when that allows: the rows are not
    shuffled by a skewed key (the largest customer, the best-selling product)
    just to be flagged.
    The candidate values are read from ``values_from`` (the raw feed, a cheap
    scan): whether a value is an orphan does not depend on which rows hold it.
    """
    marker = f"_{flag}_hit"
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    values = values_from.select(column).where(F.col(column).isNotNull()).distinct()
    orphans = cut_lineage(values.join(parents, column, "left_anti")).withColumn(marker, F.lit(True))
    joined = rows.join(orphans, column, "left")
    return joined.withColumn(flag, F.coalesce(F.col(marker), F.lit(False))).drop(marker)


def _reasons(rows: DataFrame, rules: list[str]) -> DataFrame:
    """extract_date -> sorted distinct failed rules (at most len(rules) values)."""
    exploded = rows.select(
        "extract_date",
        F.explode(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules])).alias("reason"),
    ).where(F.col("reason").isNotNull())
    return exploded.groupBy("extract_date").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


def plan_header_feed(
    headers: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    shippers: DataFrame,
    stored_ids: DataFrame | None = None,
) -> FeedLoadPlan:
    """Plan the load of every extract date in ``headers`` at once.

    ``stored_ids`` holds orderIDs stored by earlier runs (empty store if None).
    """
    rows = headers.withColumn("extract_date", utc_date("extracted_at"))
    # The parent lookups only feed the per-(order, date) summary; the rows
    # themselves are taken again from the feed once their batch is decided.
    flagged = flag_missing(rows, "customerID", customers, "customerID", "unknown_customer", headers)
    flagged = flag_missing(flagged, "employeeID", employees, "employeeID", "unknown_employee", headers)
    flagged = flag_missing(flagged, "shipVia", shippers, "shipperID", "unknown_shipper", headers)

    per_order_date = (
        flagged.groupBy("orderID", "extract_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("unknown_customer").alias("unknown_customer"),
            F.max("unknown_employee").alias("unknown_employee"),
            F.max("unknown_shipper").alias("unknown_shipper"),
        )
        .withColumn("null_key", F.col("orderID").isNull())
        .withColumn("repeated_key", F.col("orderID").isNotNull() & (F.col("n") > 1))
        .withColumn("bad", reduce(lambda a, b: a | b, [F.col(r) for r in HEADER_RULES]))
    )
    if stored_ids is not None:
        # Orders of earlier runs that may come again take part as summaries of no rows.
        unflagged = [F.lit(False).alias(c) for c in [*HEADER_RULES, "bad"]]
        known, _ = split_by_keys(stored_ids.where(F.col("orderID").isNotNull()), headers.select("orderID"), ["orderID"])
        earlier = known.select("orderID", F.lit(0).cast("bigint").alias("n"), *unflagged)
        per_order_date = per_order_date.unionByName(earlier, allowMissingColumns=True)
    by_order = Window.partitionBy("orderID")
    # Most orders come once and sound.  Only the others need to be judged together, round after round.
    per_order_date = cut_lineage(
        per_order_date.withColumn("summaries", F.count(F.lit(1)).over(by_order)).withColumn("faulty", F.max("bad").over(by_order))
    )

    def judged_given(rejected_dates: list, summaries: DataFrame) -> DataFrame:
        """The summaries of whole orders, and which remain in their batch, if exactly ``rejected_dates`` are rejected.

        An order is stored on its first accepted date; on later dates its rows
        are dropped.  One window over the orders per round.
        """
        rejected = F.col("extract_date").isin(rejected_dates) if rejected_dates else F.lit(False)
        stored_on = F.min(F.when(~rejected & F.col("orderID").isNotNull(), F.col("extract_date"))).over(by_order)
        judged = summaries.withColumn("stored_on", stored_on).withColumn("new", F.min("n").over(by_order) > 0)
        first = F.col("stored_on").isNull() | (F.col("stored_on") >= F.col("extract_date"))
        return judged.where("n > 0").withColumn("rejected", rejected).withColumn("remains", F.col("new") & first)

    rejected_dates: list = []
    while True:
        found = judged_given(rejected_dates, per_order_date.where("faulty")).where("remains AND bad")
        dates = sorted(r[0] for r in found.select("extract_date").distinct().collect())
        if len(dates) == len(rejected_dates):
            break
        rejected_dates = dates

    in_rejected = F.col("extract_date").isin(rejected_dates) if rejected_dates else F.lit(False)
    judged = cut_lineage(judged_given(rejected_dates, per_order_date.where("summaries > 1")))
    single = per_order_date.where("summaries = 1 AND n > 0").withColumn("rejected", in_rejected)
    remaining = judged.where("remains").select(*single.columns).unionByName(single)
    # An accepted batch holds each of its orders exactly once.
    stored_counts = remaining.where("NOT rejected").groupBy("extract_date").agg(F.sum("n").alias("rows"))
    # Only rows that look like a dropped delivery are moved to be compared, and never sorted.
    delivery = ["orderID", "extract_date"]
    dropped = judged.where("NOT rejected AND NOT remains").select(*delivery)
    near, apart = split_by_keys(rows.where(~in_rejected), dropped, delivery)
    stored = apart.unionByName(near.join(dropped.hint("shuffle_hash"), delivery, "left_anti"))
    bad_batches = remaining.where("rejected")
    report = (
        bad_batches.groupBy("extract_date")
        .agg(F.sum("n").alias("rows"))
        .join(_reasons(bad_batches.where("bad"), HEADER_RULES), "extract_date", "left")
    )
    of_rejected = rows.where(in_rejected)
    rejected_rows = of_rejected.join(bad_batches.select("orderID", "extract_date"), ["orderID", "extract_date"], "left_semi")
    # NULL orderIDs never match an equi-join; keep them in the inspection output.
    if rejected_dates:
        rejected_rows = rejected_rows.unionByName(of_rejected.where(F.col("orderID").isNull()))
    return FeedLoadPlan(stored=stored, report=report, rejected_rows=rejected_rows, stored_counts=stored_counts)


def plan_line_feed(
    details: DataFrame,
    order_stored_on: DataFrame,
    products: DataFrame,
    stored_lines: DataFrame | None = None,
) -> FeedLoadPlan:
    """Plan the load of every extract date in ``details`` at once.

    ``order_stored_on`` maps orderID to the extract date its header was stored
    on (by the header load of the same run or earlier runs).  ``stored_lines``
    are lines stored by earlier runs.
    """
    rows = details.withColumn("extract_date", utc_date("extracted_at"))
    if stored_lines is not None:
        # Most of what earlier runs stored has nothing to do with these lines and stays where it is read.
        delivered = rows.select("orderID")
        order_stored_on, _ = split_by_keys(order_stored_on, delivered, ["orderID"])
        stored_lines, _ = split_by_keys(stored_lines, delivered, ["orderID"])
    watched = _watched_orders(rows, order_stored_on, stored_lines)
    lines, _ = split_by_keys(rows, watched, ["orderID"])
    repeats = _repeated_lines(lines, stored_lines)
    dates = cut_lineage(_line_batches(rows, lines, repeats, watched, products))

    rejected_dates = sorted(r[0] for r in dates.where(" OR ".join(LINE_RULES)).select("extract_date").collect())
    is_rejected = F.col("extract_date").isin(rejected_dates) if rejected_dates else F.lit(False)
    first_accepted = F.min(F.when(~is_rejected, F.col("extract_date"))).over(Window.partitionBy(*LINE_KEY))
    dropped = cut_lineage(
        repeats.withColumn("first_accepted", first_accepted).where("stored_before OR first_accepted < extract_date")
    )
    again = dropped.where("NOT stored_before").groupBy("extract_date").agg(F.sum("copies").alias("again"))
    counts = dates.join(again, "extract_date", "left").withColumn("rows", F.col("rows") - F.coalesce("again", F.lit(0)))
    failed = F.array_compact(F.array(*(F.when(F.col(rule), F.lit(rule)) for rule in LINE_RULES)))

    near, apart = split_by_keys(rows, dropped, [*LINE_KEY, "extract_date"])
    new = near.join(dropped, null_safe_on(near, dropped, [*LINE_KEY, "extract_date"]), "left_anti")
    remaining = apart.unionByName(new).withColumn("copies", F.lit(1).cast("bigint"))
    return FeedLoadPlan(
        stored=remaining.where(~is_rejected),
        report=counts.where(is_rejected).select("extract_date", "rows", failed.alias("reasons")),
        rejected_rows=remaining.where(is_rejected),
        stored_counts=counts.where(~is_rejected & (F.col("rows") > 0)).select("extract_date", "rows"),
    )


def _watched_orders(rows: DataFrame, order_stored_on: DataFrame, stored_lines: DataFrame | None) -> DataFrame:
    """The orders whose lines come on several dates or before the order is stored, and when it is stored.

    Lines of other orders can neither repeat an earlier line nor lack their order, so only these are looked
    at further.  Lines without an orderID count as those of one order.  Days are numbers since 1970.
    """
    day = F.unix_date("extract_date")
    seen = rows.select("orderID", day.alias("first"), day.alias("last"))
    if stored_lines is not None:
        before = F.lit(STORED_BEFORE)
        seen = seen.unionByName(stored_lines.select("orderID", before.alias("first"), before.alias("last")))
    orders = order_stored_on.where(F.col("orderID").isNotNull()).select("orderID", F.unix_date("stored_on").alias("stored_on"))
    summed = (
        seen.unionByName(orders, allowMissingColumns=True)
        .groupBy("orderID")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("stored_on").alias("stored_on"))
    )
    late = F.col("stored_on").isNull() | (F.col("stored_on") > F.col("first"))
    return cut_lineage(summed.where((F.col("last") > STORED_BEFORE) & ((F.col("first") != F.col("last")) | late)))


def _repeated_lines(rows: DataFrame, stored_lines: DataFrame | None) -> DataFrame:
    """The lines delivered on several dates or stored by earlier runs: one row per line and extract date.

    They are looked for by a hash of the line and its date alone, so the lines themselves
    are not moved; only those whose hash comes again are then compared in full.
    """
    line = F.xxhash64(*LINE_KEY)
    seen = rows.select(line.alias("_line"), F.unix_date("extract_date").alias("_day"))
    if stored_lines is not None:
        seen = seen.unionByName(stored_lines.select(line.alias("_line"), F.lit(STORED_BEFORE).alias("_day")))
    days = seen.groupBy("_line").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    several = cut_lineage(days.where("_first != _last").select("_line"))

    def candidates(lines: DataFrame) -> DataFrame:
        return lines.withColumn("_line", line).join(several, "_line", "left_semi")

    repeats = candidates(rows).groupBy(*LINE_KEY, "extract_date").agg(F.count(F.lit(1)).alias("copies"))
    if stored_lines is None:
        return cut_lineage(repeats.withColumn("stored_before", F.lit(False)))
    stored = candidates(stored_lines).select(*LINE_KEY).distinct().withColumn("_stored", F.lit(True))
    marked = repeats.join(stored, null_safe_on(repeats, stored, LINE_KEY), "left").withColumn("stored_before", F.col("_stored").isNotNull())
    return cut_lineage(marked.select(*(repeats[c] for c in repeats.columns), "stored_before"))


def _line_batches(rows: DataFrame, lines: DataFrame, repeats: DataFrame, watched: DataFrame, products: DataFrame) -> DataFrame:
    """Per extract date: its lines not stored by earlier runs, and whether any of them breaks a rule.

    Lines stored before are subtracted again.  ``lines`` are those that ``watched`` orders may have.
    """
    columns = ["orderID", "productID", "extract_date"]
    one, known = F.lit(1).cast("bigint"), repeats.where("stored_before").select(*columns, (-F.col("copies")).alias("n"))
    delivered = rows.select(*columns, one.alias("n")).unionByName(known)
    delivered = flag_missing(delivered, "productID", products, "productID", "unknown_product", rows)
    dates = delivered.groupBy("extract_date").agg(
        F.sum("n").alias("rows"), (F.sum(F.when(F.col("unknown_product"), F.col("n")).otherwise(0)) > 0).alias("unknown_product")
    )
    late = F.col("stored_on").isNull() | (F.col("stored_on") > F.unix_date("extract_date"))
    early = lines.select(*columns, one.alias("n")).unionByName(known).join(watched, "orderID").where(late)
    early = early.groupBy("extract_date").agg((F.sum("n") > 0).alias("unknown_order"))
    return (
        dates.where("rows > 0")
        .join(early, "extract_date", "left")
        .withColumn("unknown_order", F.coalesce("unknown_order", F.lit(False)))
    )
