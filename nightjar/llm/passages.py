"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the words of a text.  A chunk begins where the hash is smaller than
at the neighbouring words, so that boundaries depend on the words around
them only: text inserted before a passage moves its chunks but does not change them.
Chunks are compared by digest; runs of repeated chunks make up the passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.totals import HashFilter
from nightjar.llm.words import mix, slices, utf8, word_starts
from nightjar.session import cut_lineage

#: Words on either side of a boundary with a larger hash: chunks have REACH + 1 words at least.
REACH = 3
#: Words that the rolling hash covers.
GEAR_WORDS = 4
#: Longest chunk in words, for texts (one word over and over) without any boundary.
LONGEST = 64
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _boundaries(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places where a chunk begins; ``first`` has those where a text with words begins."""
    gear = hashes.copy()
    for i in range(1, GEAR_WORDS):
        gear[i:] += hashes[:-i] << np.uint64(i)
    gear = mix(gear)
    cut = np.ones(len(hashes), bool)
    for i in range(1, REACH + 1):
        cut[i:] &= gear[i:] < gear[:-i]
        cut[:-i] &= gear[:-i] <= gear[i:]
    # what the hashes of a neighbouring text have decided does not count
    for i in range(GEAR_WORDS + REACH):
        cut[np.minimum(first + i, len(cut) - 1)] = False
    for i in range(1, REACH + 1):
        cut[np.maximum(first - i, 0)] = False
    cut[-REACH:] = False
    cut[first] = True
    places = np.flatnonzero(cut)
    spans = np.diff(places, append=len(hashes))
    extra = [np.arange(p + LONGEST, p + n, LONGEST) for p, n in zip(places[spans > LONGEST], spans[spans > LONGEST])]
    return np.sort(np.concatenate([places, *extra])) if extra else places


def _chunks(wanted: HashFilter | None):
    """Digests of the chunks of each text, and where they lie in words and characters."""

    def chunks(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                starts, hashes, offsets = word_starts(part.column("text"), fold_case=False)
                if not len(starts):
                    continue
                bounds = np.searchsorted(starts, offsets)
                first = np.unique(bounds[:-1][np.diff(bounds) > 0])
                places = _boundaries(hashes, first)
                lengths = np.diff(places, append=len(hashes))
                turn = np.power(_STEP, (np.arange(len(hashes)) - np.repeat(places, lengths) + 1).astype(np.uint64))
                x = mix(np.add.reduceat(hashes * turn, places) + lengths.astype(np.uint64)).view(np.int64)
                y = mix(np.add.reduceat(mix(hashes) * turn, places)).view(np.int64)
                keep = np.flatnonzero(wanted(x)) if wanted else np.arange(len(x))
                row = np.searchsorted(bounds, places[keep], "right") - 1
                columns = {
                    "x": x[keep],
                    "y": y[keep],
                    "id": part.column("id").take(pa.array(row)),
                    "word": places[keep] - bounds[row],
                }
                if wanted:
                    data, _ = utf8(part.column("text"))
                    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    begins = characters[starts] - characters[offsets[row_of_word(bounds, len(starts))]]
                    ends = np.append(begins[1:], 0)
                    last = bounds[1:][np.diff(bounds) > 0] - 1
                    ends[last] = (characters[offsets[1:]] - characters[offsets[:-1]])[np.diff(bounds) > 0]
                    columns |= {
                        "words": lengths[keep],
                        "start": begins[places[keep]],
                        "end": ends[places[keep] + lengths[keep] - 1],
                    }
                yield pa.record_batch(columns)

    return chunks


def row_of_word(bounds: np.ndarray, words: int) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:words]


def repeated_passages(
    docs: DataFrame, min_words: int = 16, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages that an earlier document (by id), or an earlier place of the same one, holds too.

    Returns one row per passage to remove: the document's id; ``start`` and ``end`` in
    characters (end exclusive); ``n_words``; ``first_doc_id``, the document that keeps the
    passage.  Passages are made up of whole chunks, so a few words at either end are not
    covered.  Shorter repetitions than ``min_words`` words are left alone.

    Blanks do not matter, upper and lower case do.  Documents without text or id have no
    passages.  Rows that share an id count as one document.  Further columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    texts = texts.where("id IS NOT NULL AND text IS NOT NULL")
    every = texts.mapInArrow(_chunks(None), "x long, y long, id long, word long")
    seen = every.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "word")).alias("first"))
    repeated = cut_lineage(seen.where("n > 1").select("x", "y", "first"))

    again = texts.mapInArrow(
        _chunks(HashFilter(repeated.select("x"))),
        "x long, y long, id long, word long, words long, start long, end long",
    )
    again = again.join(repeated, ["x", "y"]).where(F.struct("id", "word") != F.col("first"))
    order = Window.partitionBy("id").orderBy("word")
    new = F.coalesce(F.lag(F.col("word") + F.col("words")).over(order) != F.col("word"), F.lit(True))
    runs = again.withColumn("_new", new.cast("long")).withColumn("_run", F.sum("_new").over(order))
    found = runs.groupBy("id", "_run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("words").alias("n_words"),
        F.min("first.id").alias("first_doc_id"),
    )
    found = found.where(F.col("n_words") >= min_words)
    return found.select(F.col("id").alias(id_column), "start", "end", "n_words", "first_doc_id")

