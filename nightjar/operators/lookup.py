"""Finding the rows of a large table that meet a set of keys, without moving the table.

Every key sets one bit, found by its hash.  The bits are far smaller than the keys, so every task
gets all of them and can tell where its rows are read which of them can't match.  The others, the
matches and about one row in ten besides, are left for an exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.session import cut_lineage

BITS_PER_KEY = 8
BITS_PER_WORD = 64
# Beyond this many words (some 100 MB in memory) the bits fill up, and more rows are left for the join.
MOST_WORDS = 2_000_000


def split_by_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may equal one of ``keys`` in ``columns``, NULLs equal, and the rows that surely don't.

    The columns must have the same types in both tables.  ``keys`` is read twice at once.
    """
    words = min(MOST_WORDS, keys.count() * BITS_PER_KEY // BITS_PER_WORD + 1)
    place = F.pmod(F.xxhash64(*columns), F.lit(words * BITS_PER_WORD))
    word, bit = F.floor(place / BITS_PER_WORD), (place % BITS_PER_WORD).cast("int")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(set_bit).alias("_bits"))
    marks = F.broadcast(cut_lineage(marks))
    may_match = (word == marks["_word"]) & (F.getbit(marks["_bits"], bit) == 1)
    return rows.join(marks, may_match, "left_semi"), rows.join(marks, may_match, "left_anti")
