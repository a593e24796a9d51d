"""Lines that many documents repeat: menus, licences, signatures.

Most lines of a corpus occur once, so they should not be shuffled to find that out.  One pass
fills two Bloom filters: every line of a document goes into the first, and what the
first already holds goes into the second.  Lines missing from the second occur in
one document only.  The digests of the others are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.llm.totals import array_total
from nightjar.llm.words import slices
from nightjar.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
#: Bits of a filter per line, and the places that a line takes.
BITS_PER_LINE, PLACES = 8, 2
#: A filter has 2 ** 16 to 2 ** 28 bits.  With more lines than fit, more of them are counted; the result is the same.
SMALLEST, LARGEST = 16, 28
#: A line with more than this share of all suspected lines is common; fewer than 1 / COMMON lines can be.
COMMON = 1e-3


def line_key(line: str) -> bytes:
    """What makes two lines the same: blanks at both ends and the case of A-Z don't count."""
    return line.strip(BLANKS).encode().lower()


def _digests(text: str | None, shortest: int) -> dict[bytes, int]:
    """The digest of each distinct line of a text with the number of the line where it first stands."""
    found: dict[bytes, int] = {}
    for n, line in enumerate((text or "").split("\n")):
        key = line_key(line)
        if len(key) >= shortest and len(key.decode()) >= shortest:
            found.setdefault(blake2b(key, digest_size=16).digest(), n)
    return found


class SeenTwice:
    """Tells which lines may stand in two documents or more; it never misses one that does."""

    def __init__(self, texts: DataFrame, shortest: int):
        """``texts`` has the column ``text``."""
        breaks = F.length("text") - F.length(F.replace("text", F.lit("\n")))
        lines = texts.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
        bits = min(max((BITS_PER_LINE * lines).bit_length(), SMALLEST), LARGEST)
        self.shift, size = np.uint32(32 - bits), 1 << (bits - 3)
        places = self._places

        def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
            once, twice = total[:size], total[size:]
            for part in slices(batch, "text"):
                digests = b"".join(d for t in part.column("text").to_pylist() for d in _digests(t, shortest))
                at, count = np.unique(places(digests), return_counts=True)
                bit = (1 << (at & 7)).astype(np.uint8)
                again = (count > 1) | (once[at >> 3] & bit > 0)
                np.bitwise_or.at(twice, at[again] >> 3, bit[again])
                np.bitwise_or.at(once, at >> 3, bit)

        def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            both = a | b
            both[size:] |= a[:size] & b[:size]
            return both

        self.bits = array_total(texts.select("text"), 2 * size, "uint8", add, combine)[size:].copy()

    def _places(self, digests: bytes) -> np.ndarray:
        numbers = np.frombuffer(digests, np.uint32).reshape(-1, 4)[:, :PLACES]
        return (numbers >> self.shift).astype(np.int64).ravel()

    def __call__(self, digests: list[bytes]) -> np.ndarray:
        at = self._places(b"".join(digests))
        held = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return held.reshape(-1, PLACES).all(axis=1)


def _suspects(twice: SeenTwice, shortest: int):
    """(document, id, line, key) of the lines that ``twice`` holds."""

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, lines, keys = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    found = _digests(text, shortest)
                    digests = list(found)
                    for i in np.flatnonzero(twice(digests)) if digests else ():
                        rows.append(row)
                        lines.append(found[digests[i]])
                        keys.append(digests[i])
                own = part.select(["document", "id"]).take(pa.array(rows, pa.int64()))
                columns = {"line": pa.array(lines, pa.int32()), "key": pa.array(keys, pa.binary())}
                yield pa.record_batch({"document": own.column(0), "id": own.column(1), **columns})

    return suspects


def without_lines(text: str | None, dropped: list[int], kept: list[int]) -> tuple[str, int, int]:
    """The text without all lines equal to those numbered ``dropped``; the lines numbered ``kept`` stay.

    Also the number of lines before, and of those dropped.
    """
    lines = (text or "").split("\n")
    keys, stay = {line_key(lines[n]) for n in dropped}, set(kept)
    left = [line for n, line in enumerate(lines) if n in stay or line_key(line) not in keys] if keys else lines
    return "\n".join(left), len(lines), len(lines) - len(left)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts, dropped, kept = (part.column(n).to_pylist() for n in ("text", "dropped", "kept"))
            rows = [without_lines(t, d or (), k or ()) for t, d, k in zip(texts, dropped, kept)]
            text, before, gone = zip(*rows)
            columns = {"text": pa.array(text, pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}
            yield pa.record_batch({"id": part.column("id"), **columns})


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    shortest: int = 1,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that stand in ``min_documents`` documents or more (two at least).

    Lines are the same if they differ only in blanks at their ends and in the case of A-Z.
    Those with fewer than ``shortest`` characters then left always stay.  With ``keep_first``, the
    document with the smallest id keeps such a line where it first stands; without, no
    document keeps it.

    Returns one row per input row: its id; ``text``, what is left of it; ``n_lines``, its lines before;
    and ``n_dropped``.  A NULL text counts as empty, which is one empty line.  Every row is a
    document of its own, but rows equal in id and text keep the same lines.  A NULL id is
    larger than any other.  Further columns are ignored.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    document: Column = F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("-")), "text")))
    texts = texts.withColumn("document", document)
    suspects = _suspects(SeenTwice(texts.select("text"), shortest), shortest)
    suspected = cut_lineage(texts.mapInArrow(suspects, "document binary, id long, line int, key binary"))

    first = F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("document"))).getField("document")
    repeated = suspected.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), first.alias("first"))
    repeated = cut_lineage(repeated.where(F.col("documents") >= min_documents))
    # The few lines of very many documents are broadcast, so none of them is gathered in one task.
    common = F.col("documents") > COMMON * suspected.count()
    often, seldom = (F.broadcast(repeated.where(common)), repeated.where(~common))
    found = suspected.join(often, "key").unionByName(suspected.join(often, "key", "left_anti").join(seldom, "key"))
    stays = F.when(F.lit(keep_first) & (F.col("first") == F.col("document")), F.col("line"))
    found = found.groupBy("document").agg(F.collect_set("line").alias("dropped"), F.collect_set(stays).alias("kept"))
    cleaned = texts.join(found, "document", "left").select("id", "text", "dropped", "kept")
    return cleaned.mapInArrow(_cleaned, "id long, text string, n_lines long, n_dropped long").withColumnRenamed("id", id_column)
