"""Words and word shingles of whole texts as 64-bit hashes, computed in bulk.

A word is a maximal run of characters other than the ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return).  The functions take the
texts of one Arrow batch and work on its UTF-8 bytes with numpy, so that a word
costs tens of nanoseconds.  ``A``-``Z`` are folded to lower case unless stated
otherwise.  Equal words have equal hashes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Bytes hashed at a time; bounds the working memory, not the length of a text.
CHUNK_BYTES = 1 << 18

_U = np.uint64
_MULTIPLIER = _U(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    h = values + _MULTIPLIER
    h ^= h >> _U(30)
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _MULTIPLIER, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_values(fold_case: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=_U)) | _U(1)
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(BLANKS)] = 0
    return table


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_POWERS = _powers(256)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts (NULL: an empty text)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _byte_kinds() -> np.ndarray:
    """Blanks 0, letters 1 (every non-ASCII byte counts as one), digits 2, other characters 3."""
    kinds = np.full(256, 3, np.uint8)
    kinds[[b for b in range(256) if b > 127 or chr(b).isalpha()]] = 1
    kinds[ord("0") : ord("9") + 1] = 2
    kinds[list(BLANKS)] = 0
    return kinds


_KINDS = {True: _byte_kinds(), False: np.minimum(_byte_kinds(), 1)}


def _hash_stretch(
    data: np.ndarray, first: np.ndarray, fold_case: bool, by_kind: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in ``data``; ``first`` holds places where a text begins."""
    values = _VALUES[fold_case][data]
    kinds = _KINDS[by_kind][data]
    begins = kinds != 0
    begins[1:] &= kinds[1:] != kinds[:-1]
    begins[first] = kinds[first] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, _U)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    longest = int(spans.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    return starts, mix(np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0]))


def word_hashes(
    texts: pa.Array, fold_case: bool = True, by_kind: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and offsets: text i has ``hashes[offsets[i]:offsets[i + 1]]``.

    ``by_kind`` also ends a word where letters, digits and other characters meet.
    """
    starts, hashes, offsets = word_starts(texts, fold_case, by_kind)
    return hashes, np.searchsorted(starts, offsets)


def word_starts(
    texts: pa.Array, fold_case: bool = True, by_kind: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions and hashes of all words, and the byte offsets of the texts."""
    data, offsets = utf8(texts)
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        while high < len(data):  # to the next blank or the next text
            blank = np.flatnonzero(_VALUES[False][data[high : high + 4096]] == 0)
            text = offsets[np.searchsorted(offsets, high)]
            end = min(high + int(blank[0]) if len(blank) else len(data), int(text))
            if len(blank) or text <= high + 4096:
                high = end
                break
            high += 4096
        high = min(high, len(data))
        inner = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        s, h = _hash_stretch(data[low:high], inner, fold_case, by_kind)
        starts.append(s + low)
        hashes.append(h)
        low = high
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, _U), offsets
    return np.concatenate(starts), np.concatenate(hashes), offsets


def shingle_sets(
    texts: pa.Array, size: int, words: tuple[np.ndarray, np.ndarray] | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text: its number, the sorted distinct hashes of its ``size``-word
    shingles, and for each the place in the batch's words where it first starts.

    A text with fewer words has its whole word sequence as the one shingle; a
    text without words has none.  ``words`` may hold what ``word_hashes`` gave.
    """
    hashes, offsets = words or word_hashes(texts)
    powers = _powers(size + 1)
    joined = np.zeros(max(len(hashes) - size + 1, 0), _U)
    for i in range(size):
        joined += hashes[i : i + len(joined)] * powers[i + 1]
    joined = mix(joined)
    for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if high - low >= size:
            shingles, first = np.unique(joined[low : high - size + 1], return_index=True)
            yield row, shingles, first + low
        elif high > low:
            whole = (hashes[low:high] * powers[1 : high - low + 1]).sum() + _U(high - low)
            yield row, mix(np.array([whole], _U)), np.array([low])
        else:
            yield row, np.zeros(0, _U), np.zeros(0, np.int64)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each, one row at least."""
    _, offsets = utf8(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high
