"""Near-duplicate vectors: every pair of one label whose cosine reaches a threshold.

Vectors are turned into the corpus's principal axes, which puts most of a product
into the leading dimensions.  Tiles of vectors are compared by adding up those
dimensions first.  What the remaining ones can still add is at most the product of
the two remaining norms, so pairs, rows and whole tiles drop out as soon as they
cannot reach the threshold.  Pairs that are left are decided on the original
vectors in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.graph import LocalGroups, connected_components
from nightjar.llm.tiles import deal_tiles, tile_pairs
from nightjar.llm.totals import array_total
from nightjar.session import cut_lineage

#: Vectors in a tile; two tiles and their products are held in memory at once.
TILE_ROWS = 1024
#: Dimensions added between two looks at the bound.
STEP = 8
#: Allowance for rounding in the rotated vectors; only the exact check decides.
SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array([np.frombuffer(v, np.float64) for v in column.to_pylist()])


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _packed(batches):
    """Vectors as bytes of doubles; NULL for those that can't be compared."""
    for batch in batches:
        values = []
        for vector in batch.column(1):
            ok = vector.is_valid and len(vector) and vector.values.null_count == 0
            packed = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if ok else None
            values.append(packed.tobytes() if ok and np.isfinite(packed).all() and packed.any() else None)
        yield pa.record_batch(
            {"id": batch.column(0), "label": batch.column(2), "vector": pa.array(values, pa.binary())}
        )


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Orthonormal axes (columns) by falling share of the squared length of all vectors."""

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = _unit(_matrix(batch.column(0)))
        total += (matrix.T @ matrix).ravel()

    same = vectors.where(F.length("vector") == 8 * dimensions).select("vector")
    gram = array_total(same, dimensions * dimensions, "float64", add).reshape(dimensions, dimensions)
    return np.ascontiguousarray(np.linalg.eigh(gram)[1][:, ::-1])


def _suffix_norms(matrix: np.ndarray) -> np.ndarray:
    squares = np.cumsum((matrix**2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def matches(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, allowed: np.ndarray) -> np.ndarray:
    """Which pairs of unit vectors (rows of ``a`` and ``b``) are allowed and reach the cosine."""
    found = np.zeros((len(a), len(b)), bool)
    rows, columns, alive = np.arange(len(a)), np.arange(len(b)), allowed
    turned_a, turned_b = a @ axes, b @ axes
    rest_a, rest_b = _suffix_norms(turned_a), _suffix_norms(turned_b)
    summed = np.zeros(alive.shape)
    for low in range(0, a.shape[1], STEP):
        keep_r, keep_c = alive.any(axis=1), alive.any(axis=0)
        if not keep_r.any():
            return found
        if keep_r.mean() < 0.9 or keep_c.mean() < 0.9:
            rows, columns = rows[keep_r], columns[keep_c]
            alive, summed = alive[keep_r][:, keep_c], summed[keep_r][:, keep_c]
        high = min(low + STEP, a.shape[1])
        summed += turned_a[rows, low:high] @ turned_b[columns, low:high].T
        alive = alive & (summed + np.outer(rest_a[rows, high], rest_b[columns, high]) >= threshold - SLACK)
    found[np.ix_(rows, columns)] = alive & (a[rows] @ b[columns].T >= threshold)
    return found


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Links and components of near-duplicate vectors within each label.

    Returns one row per input row: the id; ``n_links``, the other vectors of its
    label at a cosine of ``threshold`` or more; ``component_id``, the smallest id
    reachable over links; ``kept``, whether that is its own id.

    Equal vectors are compared as one and counted as many.  A vector that is NULL,
    empty or zero, or that holds a NULL or non-finite component, links with
    nothing; so does a row without a label or id.  Vectors of different lengths
    are never compared.  Further columns of the input are ignored.
    """
    columns = (F.col(f"`{c}`") for c in (id_column, vector_column, label_column))
    chosen = vectors.select(*(c.alias(n) for c, n in zip(columns, ("id", "vector", "label"))))
    chosen = chosen.select(F.col("id").cast("long"), "vector", F.col("label").cast("string"))
    packed = chosen.mapInArrow(_packed, "id long, label string, vector binary")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    digest = [F.xxhash64("group", "vector"), F.xxhash64("vector", "group", F.lit(1))]
    rows = packed.withColumn("group", F.when(usable, F.concat_ws("/", F.length("vector"), "label")))
    rows = cut_lineage(rows.select("id", "group", "vector", *(d.alias(n) for d, n in zip(digest, "xy"))))

    same = rows.where("group IS NOT NULL").groupBy("group", "x", "y")
    classes = same.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    classes = cut_lineage(classes)
    lengths = classes.groupBy(F.length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = lengths["n"] // 8 if lengths else 1
    axes = principal_axes(classes, dimensions)

    def leading(batches):
        for batch in batches:
            first = [
                float(v @ axes[:, 0]) / math.sqrt(v @ v) if len(v) == dimensions else 0.0
                for v in (np.frombuffer(b, np.float64) for b in batch.column("vector").to_pylist())
            ]
            yield batch.append_column("number", pa.array(np.nan_to_num(first), pa.float64()))

    keys = "group string, x long, y long, id long, copies long, vector binary"
    tiles = deal_tiles(
        classes.mapInArrow(leading, keys + ", number double").withColumn("weight", F.lit(1)), "weight", TILE_ROWS
    )
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6  # the farthest apart two linked unit vectors can lie
    pairs = tile_pairs(tiles, lambda last, first: first - last <= reach)

    def compare(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        group = np.unique(table["group"].to_numpy(), return_inverse=True)[1]
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        links, near = np.zeros(len(ids), np.int64), LocalGroups(len(ids))
        own = not side.any()
        lengths = pc.binary_length(table["vector"]).to_numpy()
        for length in np.unique(lengths):
            a = np.flatnonzero((side == 0) & (lengths == length))
            b = a if own else np.flatnonzero((side == 1) & (lengths == length))
            if not len(a) or not len(b):
                continue
            unit = {k: _unit(_matrix(table["vector"].take(pa.array(k_rows)))) for k, k_rows in (("a", a), ("b", b))}
            allowed = group[a][:, None] == group[b][None, :]
            if own:
                allowed &= ~np.eye(len(a), dtype=bool)
            turn = axes if length == 8 * dimensions else np.eye(length // 8)
            linked = matches(unit["a"], unit["b"], turn, threshold, allowed)
            links[a] += linked @ copies[b]
            if not own:
                links[b] += copies[a] @ linked
            for i in np.flatnonzero(linked.any(axis=1)):
                near.join(a[i], b[linked[i]])
        hit = links > 0
        return pa.table({"id": ids[hit], "links": links[hit], "root": ids[near.roots()[hit]]})

    met = tiles.select("tile", "group", "id", "copies", "vector").join(pairs, "tile")
    found = met.groupBy("pair_a", "pair_b").applyInArrow(compare, "id long, links long, root long")
    found = cut_lineage(found)
    reached = connected_components(found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.select("group", "x", "y", F.col("id").alias("class"), "copies")
    of_class = of_class.join(counts.withColumnRenamed("id", "class"), "class", "left")
    of_class = of_class.join(reached.withColumnRenamed("id", "class"), "class", "left")
    out = rows.select("id", "group", "x", "y").join(of_class, ["group", "x", "y"], "left")
    component = F.coalesce("component", "class", "id")
    return out.select(
        F.col("id").alias(id_column),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
