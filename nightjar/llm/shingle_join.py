"""Similarity join of texts by the Jaccard index of their word shingles.

The join solves a T-occurrence problem: two sets that are similar enough share at
least T shingles.

1. Each text goes into short inverted lists only, those of its rarest shingles.
   A set of n shingles can miss at most n - T of them in a partner, so partners
   share k of their n - T + k rarest.  Texts that meet less often are done.
2. The others are dealt out as tiles of likely partners.  Within a pair of tiles, DivideSkip finds
   the partners of each text: it merges the short inverted lists, keeps the texts
   that occur often enough, and looks these up in the long lists by binary search.

Texts with equal sets are joined as one.  No pair of copies is ever written out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.graph import LocalGroups, connected_components
from nightjar.llm.tiles import deal_tiles
from nightjar.llm.totals import HashFilter, word_counts
from nightjar.llm.words import mix, shingle_sets, slices, word_hashes
from nightjar.session import cut_lineage

#: Shingles in a tile; two tiles are held in memory at once.
TILE_SHINGLES = 1 << 19
#: The constant of DivideSkip: larger values treat fewer lists as long.
LONG_LIST_FACTOR = 0.01


def _shared_at_least(size: int, percent: int) -> int:
    """The fewest shingles that a set of ``size`` shares with any partner."""
    return -(-size * percent // 100)


def _occurrences(size):
    """How many rare shingles two sets share if the smaller one has ``size`` shingles.

    Asking for more than one costs slightly longer lists and leaves out most chance meetings.
    """
    return 1 + size // 100


def _index(frequency: np.ndarray, words: int, percent: int):
    """Per text: the size and a 128-bit digest of its set, and its rarest shingles."""
    shift = np.uint64(64 - (len(frequency).bit_length() - 1))

    def index(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = word_hashes(part.column("text"))
                usual = frequency[(hashes >> shift).astype(np.int64)]
                rarest_word = usual.copy()  # a shingle is no more frequent than that
                for k in range(1, words):
                    rarest_word[:-k] = np.minimum(rarest_word[:-k], usual[k:])
                sizes, x, y, rare = [], [], [], []
                for i, shingles, first in shingle_sets(part.column("text"), words, (hashes, offsets)):
                    sizes.append(len(shingles))
                    x.append(int(shingles.sum().astype(np.int64)))
                    y.append(int(mix(shingles).sum().astype(np.int64)))
                    missed = len(shingles) - _shared_at_least(len(shingles), percent)
                    prefix = missed + _occurrences(len(shingles))
                    rarest = np.lexsort((shingles, rarest_word[first]))[:prefix]
                    rare.append(shingles[rarest].view(np.int64))
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "size": pa.array(sizes, pa.int64()),
                        "x": pa.array(x, pa.int64()),
                        "y": pa.array(y, pa.int64()),
                        "rare": pa.array(rare, pa.list_(pa.int64())),
                    }
                )

    return index


def divide_skip(shingles: list[np.ndarray], queries: range, partners: np.ndarray, percent: int):
    """Yield (row, rows of its partners) for the sets that reach ``percent`` with another set.

    ``partners`` marks the rows that are indexed.  A row is reported with later
    rows only if it is itself indexed, else with all.
    """
    sizes = np.array([len(s) for s in shingles])
    indexed = np.flatnonzero(partners)
    keys = np.concatenate([shingles[i] for i in indexed])
    owners = np.repeat(indexed, sizes[indexed])
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]  # each list holds its rows in ascending order
    tokens, starts, lengths = np.unique(keys, return_index=True, return_counts=True)
    place = np.repeat(np.arange(len(tokens)), lengths) * np.int64(len(shingles)) + owners
    for row in queries:
        own = shingles[row]
        at = np.searchsorted(tokens, own)
        at = at[(at < len(tokens)) & (tokens[np.minimum(at, len(tokens) - 1)] == own)]
        at = at[lengths[at] > 1] if partners[row] else at
        least = _shared_at_least(len(own), percent)
        if len(at) < least:
            continue
        at = at[np.argsort(lengths[at], kind="stable")]
        long = min(int(least / (LONG_LIST_FACTOR * math.log2(lengths[at[-1]] + 1) + 1)), least - 1)
        short, probed = at[: len(at) - long], at[len(at) - long :]
        spans = lengths[short]
        inside = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        seen = np.bincount(owners[np.repeat(starts[short], spans) + inside], minlength=len(shingles))
        near = np.flatnonzero(seen >= least - long)
        near = near[(near > row) | (not partners[row])]
        near = near[np.minimum(sizes[near], len(own)) * 100 >= percent * np.maximum(sizes[near], len(own))]
        if not len(near):
            continue
        shared = seen[near]
        for some in range(0, len(probed), 1024):
            wanted = probed[some : some + 1024, None] * np.int64(len(shingles)) + near
            found = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
            shared = shared + (place[found] == wanted).sum(axis=0)
        near = near[shared * 100 >= percent * (sizes[near] + len(own) - shared)]
        if len(near):
            yield row, near


def _meetings(lists: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Return (id, pair_a, pair_b, side): the pairs of tiles in which each text is compared.

    A text meets all of its own tile, and goes to another tile only if a text of similar
    size there may share enough of its rare shingles.
    """
    entries = lists.join(tiles, "id").select("shingle", "id", "size", "needed", "tile")
    spans = entries.groupBy("shingle", "tile").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    other = entries.join(spans.withColumnRenamed("tile", "other"), "shingle").where(F.col("tile") != F.col("other"))
    similar = (F.col("most") * 100 >= percent * F.col("size")) & (F.col("size") * 100 >= percent * F.col("least"))
    pair = F.least("tile", "other").alias("pair_a"), F.greatest("tile", "other").alias("pair_b")
    side = (F.col("tile") > F.col("other")).cast("int").alias("side")
    away = other.where(similar).groupBy("id", *pair, side).agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed"))
    away = away.where("n >= needed").drop("n", "needed")
    own = tiles.select("id", F.col("tile").alias("pair_a"), F.col("tile").alias("pair_b"), F.lit(0).alias("side"))
    return own.unionByName(away)


def near_texts(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Components of texts whose shingle sets have a Jaccard index of ``percent`` or more.

    Returns one row per input row: the id; ``n_shingles``, the number of its
    distinct ``words``-word shingles, lower-cased in A-Z; ``component_id``, the smallest id
    reachable over links, its own included.

    A text with fewer words has its word sequence as its one shingle.  A NULL text
    or one without words links with nothing, and so does a row without an id.  Rows that
    share an id must have the same text; number the rows first if they may differ.
    Further columns of the input are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    usual = (4 * np.log2(1 + word_counts(texts.select("text")))).astype(np.uint8)  # only their order counts
    index = cut_lineage(
        texts.mapInArrow(_index(usual, words, percent), "id long, size long, x long, y long, rare array<long>")
    )
    usable = index.where("id IS NOT NULL AND size > 0")
    classes = cut_lineage(usable.groupBy("size", "x", "y").agg(F.min("id").alias("class")))

    heads = usable.join(classes.select("size", "x", "y", F.col("class").alias("id")), ["size", "x", "y", "id"], "left_semi")
    lists = heads.select("id", "size", F.explode("rare").alias("shingle"))
    order = Window.partitionBy("shingle").orderBy("size", "id")
    last, following = F.lag(F.struct("id", "size")).over(order), F.lead("size").over(order)
    lists = lists.select("shingle", "id", "size", last.alias("last"), following.alias("following"))
    joins_last = F.coalesce(F.col("last.size") * 100 >= percent * F.col("size"), F.lit(False))
    joined = joins_last | F.coalesce(F.col("size") * 100 >= percent * F.col("following"), F.lit(False))
    last = F.when(joins_last, F.col("last.id")).alias("last")
    needed = (1 + F.floor(F.ceil(F.col("size") * percent / 100) / 100)).alias("needed")
    lists = cut_lineage(lists.where(joined).select("shingle", "id", "size", needed, last))
    enough = lists.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed")).where("n >= needed")
    lists = cut_lineage(lists.join(enough.select("id"), "id", "left_semi"))

    # likely partners share a tile; this only saves work
    likely = lists.groupBy("id", "last").agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed"))
    clusters = connected_components(likely.where("n >= needed").select("id", "last"))
    sizes = lists.select("id", F.col("size").alias("number")).distinct().join(clusters, "id", "left")
    tiles = sizes.select(F.coalesce("component", "id").alias("group"), "number", "id")
    tiles = deal_tiles(tiles, "number", TILE_SHINGLES)
    meetings = cut_lineage(_meetings(lists, tiles.select("id", "tile"), percent))
    wanted = HashFilter(tiles.select("id"))

    def sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch.column("id").to_numpy())))
            for part in slices(batch, "text"):
                found = [s.tobytes() for _, s, _ in shingle_sets(part.column("text"), words)]
                yield pa.record_batch({"id": part.column("id"), "shingles": pa.array(found, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("id", "ascending")])
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        shingles = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        near, own = LocalGroups(len(ids)), not side.any()
        first = int((side == 0).sum())
        queries = range(len(ids)) if own else range(first, len(ids))
        for row, linked in divide_skip(shingles, queries, side == 0, percent) if first else ():
            near.join(row, linked)
        roots = near.roots()
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"id": ids[linked], "root": ids[roots[linked]]})

    known = texts.where("id IS NOT NULL").mapInArrow(sets, "id long, shingles binary")
    links = known.join(meetings, "id").groupBy("pair_a", "pair_b").applyInArrow(compare, "id long, root long")
    reached = connected_components(links).withColumnRenamed("id", "class")
    of_class = classes.join(reached, "class", "left").withColumn("component", F.coalesce("component", "class"))
    out = index.select("id", "size", "x", "y").join(of_class, ["size", "x", "y"], "left")
    return out.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
