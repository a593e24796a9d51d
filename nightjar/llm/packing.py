"""Packing documents into training sequences of fixed length with little padding.

Only the histogram of piece lengths decides how pieces go together, so the plan is made
on at most ``length`` counts, whatever the size of the corpus:

1. Patterns of a few binned lengths that fill a sequence are enumerated, and non-negative
   least squares finds how often each should be used to match the histogram.
2. The counts are rounded down and filled with actual lengths, the last by best fit.
3. What is left is packed by best fit, longest first.

Each step of the plan says how often a combination of lengths repeats.  Pieces of one
length are interchangeable, so a piece finds its place from its rank among them.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.tokens import SLICE_BYTES, WordEncoder
from nightjar.llm.words import slices
from nightjar.session import cut_lineage

#: Length bins and the most pieces of an enumerated pattern.
BINS, PATTERN_PIECES = 64, 4


def patterns(total: int, pieces: int, most: int | None = None) -> list[tuple[int, ...]]:
    """All falling sequences of at most ``pieces`` positive numbers with the sum ``total``."""
    most = min(total, most or total)
    if total == 0:
        return [()]
    if pieces == 0:
        return []
    return [(n, *rest) for n in range(most, 0, -1) for rest in patterns(total - n, pieces - 1, n)]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = 1e-9 * max(1.0, np.abs(b).max())
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= scale:
            break
        active[np.argmax(gain)] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            bad = active & (trial <= 0)
            if not bad.any():
                break
            step = np.min(x[bad] / np.maximum(x[bad] - trial[bad], 1e-300))
            x += step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
        x = trial
    return x


class PackingPlan:
    """Combinations of piece lengths that use up a histogram (``counts[n]`` pieces of n tokens)."""

    def __init__(self, counts: np.ndarray):
        self.left, self.length = counts.astype(np.int64), len(counts) - 1
        self.sequences, self.used = 0, np.zeros(len(counts), np.int64)
        self.slots: list[tuple[int, int, int, int, int]] = []
        self._fit_patterns()
        while self.left.any():
            self._repeat([int(np.flatnonzero(self.left)[-1])])
        slots = np.array(sorted(self.slots), np.int64).reshape(-1, 5)
        self.key = (slots[:, 0] << 44) + slots[:, 1]
        self.repeats, self.offsets, self.first = slots[:, 2], slots[:, 3], slots[:, 4]

    def _fit_patterns(self) -> None:
        bins = min(BINS, self.length)
        tops = np.arange(bins + 1) * self.length // bins
        known = patterns(bins, PATTERN_PIECES)
        matrix = np.zeros((bins, len(known)))
        for i, pattern in enumerate(known):
            np.add.at(matrix[:, i], np.array(pattern) - 1, 1)
        histogram = np.array([self.left[a + 1 : b + 1].sum() for a, b in zip(tops[:-1], tops[1:])], float)
        uses = nonnegative_least_squares(matrix, histogram)
        for i in range(len(known)):  # those with the longest pieces first
            left = int(uses[i])
            while left > 0:
                chosen: list[int] = []
                for b in known[i][:-1]:
                    own = self.left[tops[b - 1] + 1 : tops[b] + 1].copy()
                    for n in chosen:
                        if tops[b - 1] < n <= tops[b]:
                            own[n - tops[b - 1] - 1] -= 1
                    if not (own > 0).any():
                        break
                    chosen.append(int(tops[b - 1] + 1 + np.flatnonzero(own > 0)[-1]))
                if len(chosen) < len(known[i]) - 1:
                    break
                done = self._repeat(chosen, left)
                if not done:
                    break
                left -= done

    def _repeat(self, chosen: list[int], most: int | None = None) -> int:
        """Use the chosen lengths, and what fits best beside them, as often as pieces last."""
        uses: dict[int, int] = {}
        for n in chosen:
            uses[n] = uses.get(n, 0) + 1
        space = self.length - sum(chosen)
        free = self.left.copy()
        for n, times in uses.items():
            free[n] -= times
        while space > 0:
            fitting = np.flatnonzero(free[: space + 1] > 0)
            if not len(fitting):
                break
            n = int(fitting[-1])
            times = int(min(space // n, free[n]))
            uses[n] = uses.get(n, 0) + times
            free[n] -= times
            space -= n * times
        if not uses:
            return 0
        repeats = int(min(self.left[n] // times for n, times in uses.items()))
        repeats = min(repeats, most) if most else repeats
        offset = 0
        for n, times in sorted(uses.items(), reverse=True):
            self.slots.append((n, int(self.used[n]), repeats, offset, self.sequences))
            self.used[n] += times * repeats
            self.left[n] -= times * repeats
            offset += n * times
        self.sequences += repeats
        return repeats

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks among those of their length."""
        at = np.searchsorted(self.key, (lengths << 44) + ranks, "right") - 1
        beyond = (lengths << 44) + ranks - self.key[at]
        times, which = np.divmod(beyond, self.repeats[at])
        return self.first[at] + which, self.offsets[at] + times * lengths


def _pieces(length: int, end_id: int, folder: str | None, payload: str, batches):
    encoder, task = WordEncoder(folder), TaskContext.get().partitionId()
    seen = [0] * (length + 1)
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            out = {n: [] for n in ("row", "piece", "start", "length", payload, "place")}
            for row, ids in enumerate(encoder.encode(part.column("text"))):
                raw = np.append(ids, end_id).astype("<u4").tobytes()
                size, start = len(raw) // 4, 0
                end = size % length or length if size > length else size
                for piece in range(-(-size // length)):
                    own = raw[4 * start : 4 * end]
                    values = row, piece, start, end - start, own if payload == "ids" else zlib.crc32(own), seen[end - start]
                    for name, value in zip(out, values):
                        out[name].append(value)
                    seen[end - start] += 1
                    start, end = end, end + length
            id_ = part.column("id").take(pa.array(out.pop("row"), pa.int64()))
            columns = {n: pa.array(v, pa.binary() if n == "ids" else pa.int64()) for n, v in out.items()}
            yield pa.record_batch({"id": id_, **columns, "task": pa.array([task] * len(id_), pa.int64())})


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    end_id: int = 0,
    payload: str = "ids",
    tokenizer_folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    Returns one row per piece: the document's id; ``piece``, from 0; ``start``, the number of
    its document's ids before it; ``length``; ``sequence_id``; ``offset``, its place in the
    sequence, gapless from 0; and the ``payload``, either ``ids`` (little-endian unsigned
    32-bit integers) or ``ids_crc32`` (their CRC-32).

    ``end_id`` is added to every document.  Only documents longer than ``length`` are cut; their
    first piece is the short one.  A NULL text counts as empty, and is packed as its end
    id.  Every input row is a document of its own.  Further columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = "binary" if payload == "ids" else "long"
    schema = f"id long, piece long, start long, length long, {payload} {kind}, place long, task long"
    pieces = cut_lineage(texts.mapInArrow(partial(_pieces, length, end_id, tokenizer_folder, payload), schema))
    counts = cut_lineage(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")))
    histogram = np.zeros(length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row["length"]] = row["n"]
    plan = PackingPlan(histogram)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(base, ["task", "length"]).withColumn("rank", F.col("place") + F.col("base"))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(map(pa.array, plan.place(lengths.to_numpy(), ranks.to_numpy())), ["sequence_id", "offset"])

    placed = ranked.withColumn("at", place("length", "rank"))  # the ids stay out of Python
    return placed.select(F.col("id").alias(id_column), F.col("piece").cast("int"), "start", "length", payload, "at.sequence_id", "at.offset")
