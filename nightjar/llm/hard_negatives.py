"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

For an anchor, the best rows of its own label are positives.  A negative is hard if its score
lies in a window just below that of a positive.  Both are found by joins with a threshold on
the inner product.  The index of a join holds, per dimension, the rows that count there;
it leaves out the last dimensions of a row where even their norm cannot lift a score to the
threshold.  Scores are added up dimension by dimension, and a pair is given up once what is
left of both norms cannot make up for what is missing.  Thresholds start high and are
lowered until every window is full or searched to its end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.session import cut_lineage

#: Rows and anchors that meet in one task, and at a time within it.
TILE_ROWS, TILE_ANCHORS = 16384, 2048
BLOCK_ROWS, BLOCK_ANCHORS = 2048, 512
#: Dimensions added up between two looks at the thresholds.
STEP = 8
#: How far into a window each round searches.
DEPTHS = (0.1, 0.4, 1.0)
#: Doubles hold all integers up to here; larger products need the longer floating-point numbers.
EXACT = 2.0**53
LARGEST = np.longdouble(2**63 - 1)
_SLACK = 1 + 1e-9


def _left(vectors: np.ndarray) -> np.ndarray:
    """The norm of what a vector has left from each dimension on; the last column is 0."""
    squares = np.cumsum(np.square(vectors)[:, ::-1], axis=1)[:, ::-1]
    return np.hstack([np.sqrt(squares), np.zeros((len(vectors), 1))]) * _SLACK


def threshold_join(rows: np.ndarray, anchors: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, inner product) of all pairs that reach the anchor's floor."""
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, rows.dtype)
    if not len(rows) or not len(anchors):
        return empty
    order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
    rows, anchors = rows[:, order], anchors[:, order]
    x, q, x_left, q_left = rows, anchors, _left(rows), _left(anchors)
    # the index: how many of its dimensions each row is listed under
    listed = (x_left * q_left[:, 0].max() >= floors.min()).sum(axis=1).clip(max=x.shape[1])
    row_at, anchor_at = np.flatnonzero(listed), np.arange(len(q))
    x, x_left, listed = x[row_at], x_left[row_at], listed[row_at]
    score = np.zeros((len(x), len(q)), rows.dtype)
    found = [empty]
    for start in range(0, rows.shape[1], STEP):
        end = min(start + STEP, rows.shape[1])
        score += x[:, start:end] @ q[:, start:end].T
        open_ = score + np.outer(x_left[:, end], q_left[:, end]) >= floors
        done = listed <= end
        r, a = np.nonzero(open_ & done[:, None])
        for low in range(0, len(r), 1 << 16):  # add the dimensions that the index leaves out
            i, j = r[low : low + (1 << 16)], a[low : low + (1 << 16)]
            whole = score[i, j]
            if end < rows.shape[1]:
                whole = whole + np.einsum("ij,ij->i", x[i, end:], q[j, end:])
            good = whole >= floors[j]
            found.append((row_at[i[good]], anchor_at[j[good]], whole[good]))
        stay = ~done & open_.any(axis=1)
        wanted = open_[stay].any(axis=0)
        if not wanted.any():
            break
        score = score[stay][:, wanted]
        x, x_left, listed, row_at = x[stay], x_left[stay], listed[stay], row_at[stay]
        q, q_left, floors, anchor_at = q[wanted], q_left[wanted], floors[wanted], anchor_at[wanted]
    return tuple(np.concatenate(part) for part in zip(*found))


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    own = group[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < k]


class Windows:
    """Ranges of scores, each of one anchor, that are to be filled with their ``k`` best rows."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.anchor, self.low, self.high, self.k = anchor, low, high, k
        self.window, self.row = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.score = np.zeros(0, low.dtype)

    def search(self, rows: np.ndarray, row_at: np.ndarray, ids: np.ndarray, anchors: np.ndarray, allowed) -> None:
        """Take in a block of rows; ``allowed(row, anchor)`` says which pairs count.

        ``row_at`` numbers the block's rows, and ``ids`` holds the ids of all rows.
        """
        reach = np.linalg.norm(anchors, axis=1) * np.linalg.norm(rows, axis=1).max() * _SLACK
        top, low = np.minimum(self.high, reach[self.anchor]), np.maximum(self.low, -reach[self.anchor])
        open_ = np.flatnonzero(top >= low)
        full = np.bincount(self.window, minlength=len(self.low)) >= self.k
        for depth in DEPTHS:
            if not len(open_):
                return
            floor = np.where(full, low, top - (top - low) * depth)[open_]
            floor = np.maximum(floor, low[open_]) if depth < 1 else low[open_]
            asked, at = np.unique(self.anchor[open_], return_inverse=True)
            floors = np.full(len(asked), np.inf, rows.dtype)
            np.minimum.at(floors, at, floor)
            r, a, score = threshold_join(rows, anchors[asked], floors)
            good = allowed(row_at[r], asked[a])
            r, a, score = r[good], a[good], score[good]
            # each pair meets all open windows of its anchor
            by_anchor = np.argsort(at, kind="stable")
            first, count = np.searchsorted(at[by_anchor], a), np.bincount(at, minlength=len(asked))[a]
            pair = np.repeat(np.arange(len(a)), count)
            turn = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            place = by_anchor[first[pair] + turn]
            inside = (score[pair] >= floor[place]) & (score[pair] <= self.high[open_][place])
            pair, place = pair[inside], place[inside]
            done = np.bincount(place, minlength=len(open_)) >= self.k
            done |= full[open_] | (depth == 1)
            take = done[place]
            self._take(open_[place[take]], row_at[r[pair[take]]], score[pair[take]], ids)
            open_ = open_[~done]

    def _take(self, window: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        window, row = np.concatenate([self.window, window]), np.concatenate([self.row, row])
        score = np.concatenate([self.score, score])
        best = _first(window, score, ids[row], self.k)
        self.window, self.row, self.score = window[best], row[best], score[best]
        last = np.searchsorted(self.window, np.arange(len(self.low)), "right") - 1
        full = np.bincount(self.window, minlength=len(self.low)) >= self.k
        self.low[full] = np.maximum(self.low[full], self.score[last[full]])


def _whole(scale: int):
    """Rows that take part, with the components as bytes of whole doubles, ``floor(scale * x)``."""

    def whole(batches):
        for batch in batches:
            keep, vectors = [], []
            for row, vector in enumerate(batch.column("vector")):
                if not batch.column("label")[row].is_valid or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if np.isfinite(values).all():
                    keep.append(row)
                    vectors.append(values.tobytes())
            own = batch.select(["id", "label", "anchor"]).take(pa.array(keep, pa.int64()))
            yield pa.record_batch({**dict(zip(own.schema.names, own.columns)), "vector": pa.array(vectors, pa.binary())})

    return whole


def _met(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Deal rows and anchors out in tiles, so that every tile of one meets every tile of the other."""
    row_tiles, anchor_tiles = -(-rows.count() // TILE_ROWS) or 1, -(-anchors.count() // TILE_ANCHORS) or 1

    def dealt(df: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("row"), F.lit(tiles)).cast("int").alias(own)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    plain = rows.select("row", "id", "label", "vector")
    both = dealt(plain, "row_tile", row_tiles, "anchor_tile", anchor_tiles).unionByName(
        dealt(anchors, "anchor_tile", anchor_tiles, "row_tile", row_tiles), allowMissingColumns=True
    )
    return both.groupBy("row_tile", "anchor_tile")


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` hundredths of whole scores, rounded down."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + rest * percent // 100


_FOUND = "anchor long, anchor_id long, positive long, positive_id long, positive_score long, row long, id long, score long"


def _filled(k: int, percent: tuple[int, int] | None):
    """Fill the windows of a tile's anchors: best rows of their label, or hard negatives if ``percent`` is given."""

    def fill(table: pa.Table) -> pa.Table:
        row, ids, label = (table[n].to_numpy() for n in ("row", "id", "label"))
        windows = table["windows"].to_pylist()
        vectors = [np.frombuffer(v, np.float64) for v in table["vector"].to_pylist()]
        kind = np.array([w is not None for w in windows])
        length = np.array([len(v) for v in vectors])
        number = np.float64 if max((v @ v for v in vectors), default=0) < EXACT else np.longdouble
        out = [np.zeros((0, 8), np.int64)]
        groups = [length] if percent else [length, label]  # positives are sought label by label
        _, group = np.unique(np.stack(groups), axis=1, return_inverse=True)
        group = group.ravel()
        for g in np.unique(group[kind]):
            others = np.flatnonzero(~kind & (group == g))
            asked = np.flatnonzero(kind & (group == g))
            for start in range(0, len(asked) if len(others) else 0, BLOCK_ANCHORS):
                own = asked[start : start + BLOCK_ANCHORS]
                places = [(n, w) for n, i in enumerate(own) for w in windows[i]]
                anchor = np.array([n for n, _ in places], np.int64)
                wanted = np.array([[w["row"], w["id"], w["score"]] for _, w in places], np.int64).reshape(-1, 3)
                low, high = np.full(len(places), -np.inf), np.full(len(places), np.inf)
                if percent:
                    low, high = -_percent(-wanted[:, 2], percent[0]), _percent(wanted[:, 2], percent[1])
                found = Windows(anchor, low.astype(number), high.astype(number), k)
                matrix = np.array([vectors[i] for i in own], number)

                def allowed(r: np.ndarray, a: np.ndarray) -> np.ndarray:
                    return label[r] != label[own[a]] if percent else row[r] != row[own[a]]

                for at in range(0, len(others), BLOCK_ROWS):
                    block = others[at : at + BLOCK_ROWS]
                    found.search(np.array([vectors[i] for i in block], number), block, ids, matrix, allowed)
                of = own[anchor[found.window]]
                columns = row[of], ids[of], *wanted[found.window].T, row[found.row], ids[found.row], np.clip(found.score, -LARGEST - 1, LARGEST).astype(np.int64)
                out.append(np.stack(columns, axis=1))
        names = [c.split(" ")[0] for c in _FOUND.split(", ")]
        return pa.table(dict(zip(names, (pa.array(c, pa.int64()) for c in np.concatenate(out).T))))

    return fill


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives in a window below the positive.

    A score is the inner product with the anchor, after each component x became ``floor(scale * x)``.
    An anchor's ``positives`` are the best other rows of its label.  Of the rows with another label,
    those count whose score is between ``percent[0]`` and ``percent[1]`` hundredths of the positive's.
    Higher scores come first, then smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a NULL id or label, or with a vector that is NULL or holds a NULL or non-finite
    component, take no part.  Scores stop at the ends of the range of a long.  Vectors only meet those of their own length.  Rows that share an
    id are rows of their own.  Further columns are ignored.
    """
    marked = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), label.cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(f"`{vector_column}`").alias("vector"),
    ).where("id IS NOT NULL")
    rows = marked.mapInArrow(_whole(scale), "id long, label long, anchor boolean, vector binary")
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    anchors = rows.where("anchor").select("row", "id", "label", "vector")

    none = F.expr("array(struct(-1L AS row, -1L AS id, 0L AS score))")
    best = _met(rows, anchors.withColumn("windows", none)).applyInArrow(_filled(positives, None), _FOUND)
    best = _best(best, positives).groupBy("anchor").agg(F.collect_list(F.struct("row", "id", "score")).alias("windows"))
    asked = cut_lineage(anchors.join(best, F.col("row") == F.col("anchor")).drop("anchor"))

    found = _best(_met(rows, asked).applyInArrow(_filled(negatives, percent), _FOUND), negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
