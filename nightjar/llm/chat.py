"""Chat transcripts from logs that hold a conversation again after every turn.

Such a log has each conversation many times: a snapshot after turn two, after turn
four, and so on.  A running hash of the turns identifies every prefix of every
conversation; a conversation that is itself a prefix of a longer one is dropped by
an anti-join before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.session import cut_lineage

#: Turns in one row of rendered text; longer conversations go on in further rows.
PART_TURNS = 1024
_SUMS = ("x", "y", "z")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of conversations that are no prefix of another.

    Adds ``position``, from 1, and ``n_turns``.  Of equal conversations the one with the
    smallest id stays.  Turns are ordered by ``turn``; a turn that is logged twice with
    equal role and text counts once.  Rows without a ``conv_id`` form one conversation.
    Further columns are ignored.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    this = F.struct("turn", "role", "text")
    turns = turns.withColumn("_again", this.eqNullSafe(F.lag(this).over(order))).where("NOT _again").drop("_again")
    turns = turns.withColumn("position", F.row_number().over(order).cast("long"))
    # Sums of 40-bit hashes that include the place of a turn: equal for equal
    # prefixes, and exact for millions of turns.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    for seed, name in enumerate(_SUMS):
        one = F.shiftrightunsigned(F.xxhash64("position", role, text, F.lit(seed)), 24)
        turns = turns.withColumn(name, F.sum(one).over(so_far))
    turns = cut_lineage(turns.withColumn("_last", F.lead("position").over(order).isNull()))

    key = ["position", *_SUMS]
    longer = turns.where("NOT _last").select(*key).distinct()
    whole = turns.where("_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(longer, key, "left_anti").select(F.col("conv_id").alias("_id"), F.col("position").alias("n_turns"))
    return turns.drop("_last", *_SUMS).join(kept, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")


def chat_transcripts(turns: DataFrame, template: tuple[str, str, str] = ("<|", "|>\n", "<|end|>\n")) -> DataFrame:
    """Render each maximal conversation: (conv_id, part, n_turns, text).

    A turn reads: the template's first string, the role, its second, the text, its third.
    ``part`` is 0 but for conversations beyond ``PART_TURNS`` turns, which go on in
    parts 1, 2 and so on.  NULL roles and texts are rendered as empty.
    """
    a, b, c = map(F.lit, template)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    part = F.floor((F.col("position") - 1) / PART_TURNS).cast("int")
    said = maximal_conversations(turns).select("conv_id", part.alias("part"), "n_turns", F.struct("position", F.concat(a, role, b, text, c).alias("said")).alias("said"))
    grouped = said.groupBy("conv_id", "part", "n_turns").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return grouped.select("conv_id", "part", "n_turns", F.array_join("said.said", "").alias("text"))
