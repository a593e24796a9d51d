"""Fixed-size arrays summed or united over all rows of a table.

Every task reduces its rows to one array; the arrays are combined in a tree, so
the driver receives a few arrays whose size is set by a parameter, never by the
number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightjar.llm.words import slices, word_hashes

TREE_DEPTH = 3


def array_total(
    df: DataFrame,
    cells: int,
    dtype: str,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Combine one array of ``cells`` zeros per task, to which ``add`` has added its batches.

    An empty table gives zeros.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype)
        for batch in batches:
            add(total, batch)
        yield pa.record_batch({"cells": pa.array([total.tobytes()], pa.binary())})

    arrays = df.mapInArrow(partial, "cells binary").rdd.map(lambda row: np.frombuffer(row[0], dtype))
    return arrays.treeAggregate(np.zeros(cells, dtype), combine, combine, depth=TREE_DEPTH)


def word_counts(texts: DataFrame, bits: int = 18) -> np.ndarray:
    """How many words of a one-column table of texts fall in each of ``2 ** bits`` hash buckets.

    The count of a word's bucket (the top bits of its hash) is never below the
    word's own count.
    """
    shift = np.uint64(64 - bits)

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in slices(batch, batch.schema.names[0]):
            hashes, _ = word_hashes(part.column(0))
            total += np.bincount((hashes >> shift).astype(np.int64), minlength=len(total))

    return array_total(texts, 1 << bits, "int64", add)


class HashFilter:
    """A bitmap of fixed size that holds every value of a column of 64-bit integers.

    It answers "perhaps" for every value of the column and for a share of the
    others that grows with the column, so an exact join must follow; it only
    spares that join most of the rows.
    """

    def __init__(self, keys: DataFrame, bits: int = 24):
        self.shift = np.uint64(64 - bits)
        place = self._place

        def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
            at = place(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
            np.bitwise_or.at(total, at >> 3, (1 << (at & 7)).astype(np.uint8))

        self.map = array_total(keys, 1 << (bits - 3), "uint8", add, np.bitwise_or)

    def _place(self, values: np.ndarray) -> np.ndarray:
        spread = values.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> self.shift).astype(np.int64)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        at = self._place(values)
        return (self.map[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
