"""A manifest that proves every record of a dataset: a tree of hashes over all rows.

The records of each group (a source, say) are the leaves of a tree in which every ``FANOUT``
neighbours are hashed into one node; the tops of these trees, in the order of the groups,
are the leaves of a last tree, whose top is the root.  Whoever knows the root can check
a single record from the hashes beside its way up.

The levels are stored as rows that name their parent.  A recursive query then climbs from
the records to the root.  Records of one run share everything above it, so they climb as
one row; the hash that each of them would give the root is folded on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.session import cut_lineage

#: Neighbours that are hashed into one node.
FANOUT = 16
#: Number of the tree over the tops of all groups.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb (run, folded, siblings, subroot, digest, parent, place) AS (
    SELECT run, folded, CAST('' AS BINARY), CAST(NULL AS BINARY), digest, parent, place FROM {runs}
    UNION ALL
    SELECT c.run,
           transform(c.folded, f -> unhex(sha2(lower(hex(concat(
               substring(n.children, 1, 32 * c.place), f, substring(n.children, 32 * c.place + 33)))), 256))),
           concat(c.siblings, substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33)),
           CASE WHEN n.tree = -1 THEN coalesce(c.subroot, c.digest) END,
           n.digest, n.parent, n.place
    FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT run, folded, siblings, coalesce(subroot, digest) AS subroot, digest AS root FROM climb WHERE parent IS NULL
"""


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for NULL, else the length in UTF-8 bytes, a colon and the value."""
    texts = (v.cast("string") for v in values)
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hashed(children: Column) -> Column:
    """SHA-256 of digests laid end to end, read as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def numbered(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Add ``number``, the place of each row in its group (from 0), and ``size``, the rows of the group.

    Rows are range-partitioned by group and order.  Each partition numbers its own rows;
    what earlier partitions hold of a group is one row per partition and group.  So a
    group of any size is spread over many tasks.
    """
    ranged = rows.repartitionByRange(*(F.col(g) for g in group), *order) if group else rows.repartitionByRange(*order)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    parts = parts.withColumn("size", F.sum("_rows").over(whole)).drop("_rows")
    keys = [F.col("a._part") == F.col("b._part"), *(F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}")) for g in group)]
    own = F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order)) - 1
    joined = ranged.withColumn("_own", own).alias("a").join(parts.alias("b"), keys)
    return joined.select(*(f"a.{c}" for c in rows.columns), (F.col("_own") + F.col("_before")).alias("number"), "size")


def _named(tree: Column, level: int | Column, number: Column) -> Column:
    return F.concat_ws(".", tree.cast("string"), F.lit(level) if isinstance(level, int) else level, number.cast("string"))


def _levels(nodes: DataFrame, level: int = 0) -> Iterator[DataFrame]:
    """The levels above ``nodes`` (tree, number, size, digest), each stored before the next is built.

    Trees that have come down to one node are left out of further levels.
    """
    while True:
        rising = nodes.where("size > 1")
        level += 1
        runs = rising.groupBy("tree", F.floor(F.col("number") / FANOUT).cast("long").alias("number"))
        runs = runs.agg(
            F.array_sort(F.collect_list(F.struct("number", "digest"))).alias("children"),
            F.ceil(F.first("size") / FANOUT).cast("long").alias("size"),
        )
        children = F.aggregate("children", F.lit(b""), lambda all_, child: F.concat(all_, child["digest"]))
        runs = runs.withColumn("children", children).withColumn("digest", _hashed(F.col("children")))
        nodes = cut_lineage(runs.withColumn("level", F.lit(level)))
        if nodes.isEmpty():
            return
        yield nodes


def _beside(digests: Column, place: Column) -> tuple[Column, Column]:
    """The digests laid end to end before and after the one at ``place``."""
    before = F.substring(digests, F.lit(1), 32 * place)
    return before, F.substring(digests, 32 * place + 33, F.lit(32 * FANOUT))


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """Lift Spark's limit of a million rows from recursive queries; they end at the root anyway."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def prove_records(
    rows: DataFrame, digest: Column, found: Column, id_column: str = "doc_id", group_column: str = "source"
) -> DataFrame:
    """Build the manifest of ``rows`` and check each row as it was found later.

    ``digest`` is a record's hash when the manifest was made (see ``record_digest``), and ``found`` the
    hash of the same record now.  Returns one row per input row: its id; ``leaf``; ``subroot``, the
    top of its group; ``root``; ``proof``, the hashes beside its way to the root, laid end to end;
    and ``folded_root``, the root that follows from ``found`` and the proof.  All are binary.
    A record is as it was if ``folded_root`` equals ``root``.

    Records are ordered by id within a group (NULL first; equal ids by digest), groups by name
    (NULL first).  A group of one record has that record's digest as its top, and one
    group alone is the whole manifest.  An empty table gives no rows.  Further columns
    count only as far as ``digest`` reads them.
    """
    spark = rows.sparkSession
    leaves = rows.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{group_column}`").alias("group"), digest.alias("digest"), found.alias("found")
    )
    leaves = cut_lineage(leaves)
    groups = numbered(leaves.select("group").distinct(), [], [F.col("group").asc_nulls_first()])
    groups = cut_lineage(groups.select("group", F.col("number").alias("tree"), F.col("size").alias("trees")))
    placed = numbered(leaves, ["group"], [F.col("id").asc_nulls_first(), F.col("digest"), F.col("found")])
    placed = placed.alias("l").join(groups.alias("g"), F.col("l.group").eqNullSafe(F.col("g.group")))
    records = cut_lineage(placed.select("id", "tree", "number", "size", "digest", "found"))

    levels = list(_levels(records.drop("id", "found")))
    single = records.where("size = 1").select("tree", "digest")
    tops = _union([single, *(n.where("size = 1").select("tree", "digest") for n in levels)])
    tops = tops.join(groups, "tree").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("number"), F.col("trees").alias("size"), "digest")
    above = list(_levels(cut_lineage(tops)))

    # a node's parent is its run on the next level, or for the top of a group its run in the last tree
    tree, number, size = F.col("tree"), F.col("number"), F.col("size")
    upwards = F.when(size > 1, _named(tree, F.col("level") + 1, F.floor(number / FANOUT)))
    place = F.when(size > 1, number % FANOUT)
    if above:
        upwards = upwards.when(tree != TOP, _named(F.lit(TOP), 1, F.floor(tree / FANOUT)))
        place = place.when(tree != TOP, tree % FANOUT)
    links = [upwards.alias("parent"), place.cast("int").alias("place")]

    def linked(nodes: DataFrame) -> DataFrame:
        return nodes.select(_named(tree, F.col("level"), number).alias("node"), "tree", "children", "digest", *links)

    upper = [linked(n) for n in [*levels[1:], *above]]
    no_nodes = spark.createDataFrame([], "node string, tree long, children binary, digest binary, parent string, place int")
    nodes = cut_lineage(_union(upper)) if upper else no_nodes

    # rows that climb are shuffled again on every level, so they only carry what changes on the way
    record = F.struct((number % FANOUT).alias("place"), "id", "digest", "found")
    runs = records.groupBy("tree", F.floor(number / FANOUT).cast("long").alias("number"))
    runs = runs.agg(F.array_sort(F.collect_list(record)).alias("records"), F.first("size").alias("rows"))
    leaves = F.aggregate("records", F.lit(b""), lambda all_, r: F.concat(all_, r["digest"]))
    runs = runs.withColumn("leaves", leaves).withColumn("size", F.ceil(F.col("rows") / FANOUT).cast("long"))
    alone = F.col("rows") == 1

    def folded(r: Column, place: Column) -> Column:
        before, after = _beside(F.col("leaves"), place)
        return F.when(alone, r["found"]).otherwise(_hashed(F.concat(before, r["found"], after)))

    top = F.when(alone, F.col("leaves")).otherwise(_hashed(F.col("leaves")))
    runs = runs.withColumn("level", F.lit(1)).select(
        _named(tree, 1, number).alias("run"), F.col("records.id").alias("ids"), "leaves", F.transform("records", folded).alias("folded"), top.alias("digest"), *links
    )
    runs = cut_lineage(runs)

    with _unlimited_recursion(spark):
        climbed = cut_lineage(spark.sql(CLIMB, runs=runs, nodes=nodes))
    one = F.posexplode(F.arrays_zip("ids", "folded")).alias("at", "record")
    each = climbed.join(runs.select("run", "ids", "leaves"), "run").select(one, "leaves", "siblings", "subroot", "root")
    return each.select(
        F.col("record.ids").alias(id_column),
        F.substring("leaves", 32 * F.col("at") + 1, F.lit(32)).alias("leaf"),
        "subroot",
        "root",
        F.concat(*_beside(F.col("leaves"), F.col("at")), "siblings").alias("proof"),
        F.col("record.folded").alias("folded_root"),
    )
