"""Exact top-k search by inner product, with blocks of vectors that are skipped whole.

Vectors are dealt out in tiles, and a tile is cut into blocks of similar vectors.  Per
block and dimension the index keeps the largest and smallest component.  They bound the
score of any vector of the block, so each query visits the blocks by falling
bound and stops at the first that cannot reach its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.session import cut_lineage

#: Rows of the index, and queries, that meet in one task at a time.
TILE_ROWS, TILE_QUERIES = 16384, 1024
BLOCK_ROWS = 128
#: Doubles hold all integers up to here; larger products are computed as Python integers.
EXACT = 2.0**53
_LONG = 2**63


def _scaled(scale: int):
    """Vectors as bytes of whole doubles, ``floor(scale * x)``; those that can't take part are left out."""

    def scaled(batches):
        for batch in batches:
            ids, vectors = [], []
            for i, vector in zip(batch.column(0), batch.column(1)):
                if not i.is_valid or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if np.isfinite(values).all():
                    ids.append(i.as_py())
                    vectors.append(values.tobytes())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "vector": pa.array(vectors, pa.binary())})

    return scaled


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if not queries.size or np.abs(queries).max() * np.abs(rows).max() * rows.shape[1] < EXACT:
        return queries @ rows.T
    exact = np.array([[int(x) for x in q] for q in queries], object) @ np.array([[int(x) for x in r] for r in rows], object).T
    return np.clip(exact, -_LONG, _LONG - 1)


def search_blocks(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int):
    """Return (query number, id, score) of the ``k`` best rows for each query, other than its own id."""
    spread = np.argsort(-rows.var(axis=0), kind="stable")[:12]
    order = np.lexsort((ids, (rows[:, spread] > np.median(rows[:, spread], axis=0)) @ (1 << np.arange(len(spread)))[::-1]))
    blocks = [order[i : i + BLOCK_ROWS] for i in range(0, len(order), BLOCK_ROWS)]
    highs = np.array([rows[b].max(axis=0) for b in blocks])
    lows = np.array([rows[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf, object if bounds.size and np.abs(bounds).max() >= EXACT else float)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        next_block = visits[active, turn]
        slack = 1e-9 * np.abs(bounds[active, next_block])  # bounds beyond EXACT are rounded
        open_ = (bounds[active, next_block] + slack >= scores[active, -1]).astype(bool)
        active, next_block = active[open_], next_block[open_]
        if not len(active):
            break
        by_block = np.argsort(next_block, kind="stable")
        for some in np.split(by_block, np.flatnonzero(np.diff(next_block[by_block])) + 1):
            asked, block = active[some], blocks[next_block[some[0]]]
            new = _products(queries[asked], rows[block]).astype(scores.dtype)
            new[own[asked][:, None] == ids[block][None, :]] = -np.inf
            better = (new.max(axis=1) >= scores[asked, -1]).astype(bool)
            asked, new = asked[better], new[better]
            if not len(asked):
                continue
            all_scores = np.hstack([scores[asked], new])
            all_ids = np.hstack([found[asked], np.broadcast_to(ids[block], new.shape)])
            for at in (np.argsort(all_ids, axis=1, kind="stable"), None):
                at = np.argsort(-all_scores, axis=1, kind="stable") if at is None else at
                all_scores, all_ids = np.take_along_axis(all_scores, at, 1), np.take_along_axis(all_ids, at, 1)
            scores[asked], found[asked] = all_scores[:, :k], all_ids[:, :k]
    query, place = np.nonzero((scores > -np.inf).astype(bool))
    return query, found[query, place], scores[query, place]


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` selects.

    Components are first turned into ``floor(scale * x)``, so scores are whole numbers; beyond
    the range of a long they stop at its ends.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller id.  A query is never its own result; rows that share
    its id do not count either.  Vectors that are NULL or hold NULL or non-finite
    components take no part, and vectors only meet those of their own length.
    Further columns are ignored.
    """
    marked = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False)))
    chosen = marked.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{vector_column}`"))
    asked = marked.where("_query").select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{vector_column}`"))
    schema = "id long, vector binary"
    rows, queries = (
        cut_lineage(df.mapInArrow(_scaled(scale), schema).withColumn("row", F.monotonically_increasing_id()))
        for df in (chosen, asked)
    )
    row_tiles, query_tiles = -(-rows.count() // TILE_ROWS) or 1, -(-queries.count() // TILE_QUERIES) or 1

    def dealt(df: DataFrame, side: int, own: str, tiles: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        mine = F.pmod(F.xxhash64("row"), F.lit(tiles)).cast("int").alias(own)
        return df.select("id", "vector", F.lit(side).alias("side"), mine, every)

    met = dealt(rows, 0, "rows", row_tiles, "queries", query_tiles).unionByName(
        dealt(queries, 1, "queries", query_tiles, "rows", row_tiles)
    )

    def search(table: pa.Table) -> pa.Table:
        side, ids = table["side"].to_numpy(), table["id"].to_numpy()
        vectors = [np.frombuffer(v, np.float64) for v in table["vector"].to_pylist()]
        lengths = np.array([len(v) for v in vectors])
        out = {"query_id": [], "vec_id": [], "score": []}
        for length in np.unique(lengths[side == 1]):
            a, b = np.flatnonzero((side == 0) & (lengths == length)), np.flatnonzero((side == 1) & (lengths == length))
            if len(a) and length:
                matrix = [np.array([vectors[i] for i in part]) for part in (a, b)]
                query, found, score = search_blocks(matrix[0], ids[a], matrix[1], ids[b], k)
                for name, values in zip(out, (ids[b][query], found, [int(s) for s in score])):
                    out[name].extend(values)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    best = met.groupBy("rows", "queries").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
