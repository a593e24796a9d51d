"""Token ids of whole texts by a byte-level BPE vocabulary, with a cache of words.

Byte-level BPE never joins what stands before a blank with the blank, so a text whose
words are parted by single blanks is the sum of its words.  Their ids are looked
up by hash; only words not seen lately are encoded.  Other texts are encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nightjar.llm.words import mix, utf8, word_starts

#: How the vocabulary splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Texts with other blanks than single spaces and line feeds between words, or with the special token.
IRREGULAR = (
    r"[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|\A[ \n]|[ \n]\z|<\|endoftext\|>"
)
#: Words whose ids are remembered, and text encoded at a time; both bound a worker's memory.
CACHED_WORDS, SLICE_BYTES = 50_000, 1 << 20


def _signs() -> dict[str, int]:
    """How vocabulary files spell bytes: printable Latin-1 signs as themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class WordEncoder:
    """Encodes batches of texts with the vocabulary ``byte_bpe_50k.json`` in ``folder``."""

    def __init__(self, folder: str | None = None):
        import tiktoken

        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        signs = _signs()
        # ids rise in the order of the merges, so they serve as ranks
        ranks = {bytes(map(signs.__getitem__, t)): i for t, i in vocabulary.items() if t not in SPECIAL}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as 32-bit integers; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        for i in np.flatnonzero(whole):
            out[i] = np.array(self.encoding.encode(texts[i].as_py(), allowed_special="all"), np.uint32)
        regular = np.flatnonzero(~whole)
        if len(regular):
            for i, ids in zip(regular, self._by_word(texts.take(pa.array(regular)))):
                out[i] = ids
        return out

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        starts, hashes, offsets = word_starts(texts, fold_case=False)
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            return [np.zeros(0, np.uint32)] * len(texts)
        data, _ = utf8(texts)
        begins = starts - 1  # with the blank before the word
        first = bounds[:-1][np.diff(bounds) > 0]
        begins[first] += 1
        ends = np.append(starts[1:] - 1, len(data))
        ends[first[1:] - 1] += 1
        blank = np.where(begins < starts, data[np.maximum(begins, 0)], 0)
        codes, keys = pd.factorize(mix(hashes + blank.astype(np.uint64)))
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known, keys = self.known, keys.tolist()
        parts = [known.get(key) for key in keys]
        where = np.empty(len(keys), np.int64)
        where[codes] = np.arange(len(codes))
        new = np.flatnonzero([part is None for part in parts])
        raw, encode = data.tobytes(), self.encoding.encode_ordinary
        spans = zip(new.tolist(), begins[where[new]].tolist(), ends[where[new]].tolist())
        for i, begin, end in spans:
            parts[i] = known[keys[i]] = array("I", encode(raw[begin:end].decode())).tobytes()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        pool, at = np.frombuffer(b"".join(parts), np.uint32), np.cumsum(sizes) - sizes
        spans = sizes[codes]
        total = np.concatenate([[0], np.cumsum(spans)])
        ids = pool[np.arange(total[-1]) + np.repeat(at[codes] - total[:-1], spans)]
        edges = total[bounds]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
