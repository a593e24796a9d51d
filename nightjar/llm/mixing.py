"""Mixing the sources of a corpus to target weights.

Each source has a weight and may be repeated a limited number of times.  Shares of
the mix are filled like connected basins: sources whose share exceeds what their
repetitions can give are held at that limit, and the excess goes to the others in
proportion to their weights, until no source is above its limit.

A source's target is then met by whole repetitions of all its documents and one
partial repetition.  The latter takes documents in a seeded order until the
target is reached; the last one gives only as many of its first words as are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: The seeded order is cut into this many bins per source; only one bin is sorted.
BINS = 1 << 16


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A text that is never NULL and differs for NULL and every source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """Weights that repeat ``cycle`` over the distinct sources by code point, NULL last."""
    sources = docs.select(F.col(f"`{source_column}`").alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), place % len(cycle) + 1))


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``weight`` and ``source_size``.

    Each round is one aggregate over the sources; the set of sources held at their
    limit only grows, so the rounds end.  If all limits together stay below
    ``total``, every source is at its limit.
    """
    limit, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight").cast("double")
    held, level = None, 0.0
    while True:
        above = limit < weight * level if held is not None else F.lit(False)
        row = sources.agg(
            F.sum(F.when(above, limit).otherwise(0.0)).alias("held"),
            F.sum(F.when(above, 0.0).otherwise(weight)).alias("free"),
            F.count(F.when(above, 1)).alias("count"),
        ).first()
        if row["count"] == held or not row["free"]:
            level = level if row["free"] else float("inf")
            break
        held, level = row["count"], max(level, (total - row["held"]) / row["free"])
    share = F.when(weight > 0, weight * level).otherwise(0.0)
    return sources.withColumn("target", F.least(limit, share))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``weights`` has columns ``source`` and ``weight``; a source without a weight gets
    none of the mix.  The mix holds ``share`` times the words of all documents, and a
    source at most ``max_epochs`` times its own.

    Returns one row per input row: ``document`` (a struct of all its columns),
    ``size`` (its words; 0 for NULL), ``source_size``, ``target`` (its source's) and
    ``taken``.  The order depends on id, size and ``seed`` only, so reruns agree.
    NULL is a source of its own.  Equal rows are separate documents.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    doc_id, text, source = (F.col(f"`{c}`") for c in (id_column, text_column, source_column))
    order = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 40))
    rows = docs.select(whole, doc_id.alias("id"), count_words(text).alias("size"), _source_key(source).alias("key"), order.alias("order"))
    rows = rows.withColumn("bin", F.floor(F.col("order") / ((1 << 40) // BINS)).cast("int"))

    bins = cut_lineage(rows.groupBy("key", "bin").agg(F.sum("size").alias("bin_size")))
    sources = bins.groupBy("key").agg(F.sum("bin_size").alias("source_size"))
    weighed = weights.select(_source_key(F.col("source")).alias("key"), "weight")
    sources = cut_lineage(sources.join(weighed, "key", "left").fillna(0, ["weight"]))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = fill_targets(sources, share * total, max_epochs)
    wanted = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("epochs", epochs).withColumn("rest", wanted - epochs * F.col("source_size"))

    before = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    edge = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(before), F.lit(0))).join(sources, "key")
    edge = edge.where("before <= rest AND rest < before + bin_size")
    edge = edge.select("key", F.col("bin").alias("edge"), (F.col("rest") - F.col("before")).alias("missing"))
    plan = cut_lineage(sources.join(edge, "key", "left").drop("weight", "rest"))

    dealt = rows.join(plan, "key")
    inside = Window.partitionBy("key").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    partly = dealt.where("bin = edge").withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("missing") - F.col("before")))
    partly = partly.withColumn("part", part).drop("before")
    fully = dealt.where("edge IS NULL OR bin <> edge")
    fully = fully.withColumn("part", F.when(F.col("bin") < F.col("edge"), F.col("size")).otherwise(0))
    taken = (F.col("size") * F.col("epochs") + F.col("part")).alias("taken")
    return fully.unionByName(partly).select("document", "size", "source_size", "target", taken)


def mixed_documents(mixed: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """The documents of the mix, each repeated as often as ``mix_sources`` decided.

    A document that is taken in part comes with its first words only.  A document without
    words has nothing to take, and is left out.  ``length_column``, if present, is
    brought up to date where a text is cut.
    """
    size, taken = F.col("size"), F.col("taken")
    times = F.ceil(taken / F.when(size > 0, size)).cast("int")
    copies = mixed.where("taken > 0").select("document", "size", "taken", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
    words = F.least(size, taken - (F.col("copy") - 1) * size)
    text = F.col(f"document.`{text_column}`")
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    start = F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")
    cut = F.when(words < size, start).otherwise(text)
    fields = [f.name for f in mixed.schema["document"].dataType.fields]
    new = {text_column: cut}
    if length_column in fields:
        new[length_column] = F.when(words < size, F.length(cut)).otherwise(F.col(f"document.`{length_column}`"))
    return copies.select(*((new.get(c, F.col(f"document.`{c}`"))).alias(c) for c in fields))
