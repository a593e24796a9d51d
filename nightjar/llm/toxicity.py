"""Toxicity of texts whose insults may be disguised.

``1d10t``, ``i d i o t`` and ``idiooot`` are the same word sent through a noisy channel.  Each
suspicious string spans a lattice of readings: a sign may stand for a letter, a blank between
single letters may be noise, a repeated letter may count once or twice.  A character model of
the corpus and the costs of the channel pick the best path (Viterbi).  Words that
labelled toxic documents hold more often than others then weigh in the score.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.quality import labelled_sample
from nightjar.llm.totals import array_total
from nightjar.llm.words import slices

#: Letters that a sign or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}
#: Signs that may only part the letters of a word.
PARTING = " .-_*~'’,/\\·"
#: Costs of the channel, in natural logarithms.
SUBSTITUTED, PARTED, KEPT_SIGN = 1.5, 0.7, 3.0
#: Letters a-z have their own symbols in the character model; other letters share the next 37.
SYMBOLS = 64
#: Readings of longer strings are not remembered; such strings rarely come again.
REMEMBERED = 40
#: Toxic documents that a word needs at least, and how many words each of them can speak for.
FEWEST, SPEAKS_FOR = 3, 3

_SPACED = re.compile(r"(?<!\w)\w(?:[ .\-_*]\w){2,}(?!\w)")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”„«»…–—¿¡"
_LETTERS = re.compile(r"[^\W\d_]+")


def _symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return 27 + ord(character) % 37 if character.isalpha() else 0


_TABLE = np.array([_symbol(chr(c)) if not 0xD800 <= c < 0xE000 else 0 for c in range(1 << 16)], np.int64)


class CharacterModel:
    """Log-probabilities of a letter after two others, from the texts of a corpus."""

    def __init__(self, texts: DataFrame):
        def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for part in slices(batch, "text", 1 << 21):
                text = "  ".join(t for t in part.column("text").to_pylist() if t).lower()
                s = _TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF)]
                if len(s) > 2:
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))

        counts = array_total(texts, SYMBOLS**3, "int64", add).reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        single = counts.sum(axis=(0, 1)) + 1
        double = counts.sum(axis=0) + 5 * single / single.sum()
        double /= double.sum(axis=1, keepdims=True)
        triple = counts + 5 * double
        self.logs = np.log(triple / triple.sum(axis=2, keepdims=True)).tolist()


def _readings(text: str) -> list[list[tuple[str, float]]]:
    """For each place of the lattice, its readings and their costs."""
    places, at = [], 0
    while at < len(text):
        c, run = text[at], 1
        while at + run < len(text) and text[at + run] == c:
            run += 1
        if c.isalpha():
            places += [[(c, 0.0)]] if run < 3 else [[(c, 0.0), (c + c, 0.0)]]
            run = run if run > 2 else 1
        elif c in LOOKALIKES:
            places.append([(letter, SUBSTITUTED) for letter in LOOKALIKES[c]] + [(" ", KEPT_SIGN), ("", KEPT_SIGN)])
            run = 1
        else:
            places.append([(" ", 0.0)] + [("", PARTED)] * (c in PARTING))
        at += run
    return places


def restore(text: str, logs: list) -> str:
    """The most likely original of a lower-case string: words parted by single blanks."""
    paths = {(0, 0): (0.0, None)}  # what a path said is a chain from its end, so long strings take linear time
    for options in [*_readings(text), [(" ", 0.0)]]:
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, said) in paths.items():
            for reading, cost in options:
                total, x, y = score - cost, a, b
                for character in reading:
                    symbol = _symbol(character)
                    if symbol or y:  # several blanks count as one
                        total += logs[x][y][symbol]
                        x, y = y, symbol
                if (x, y) not in following or total > following[x, y][0]:
                    following[x, y] = total, (said, reading)
        paths = following
    said, readings = max(paths.values(), key=lambda path: path[0])[1], []
    while said:
        said, reading = said
        readings.append(reading)
    return " ".join("".join(reversed(readings)).split())


class Reader:
    """The distinct words of a text, with disguised ones restored."""

    def __init__(self, logs: list):
        self.logs, self.known = logs, {}

    def _restored(self, string: str) -> list[str]:
        if len(string) > REMEMBERED:
            return restore(string, self.logs).split()
        words = self.known.get(string)
        if words is None:
            if len(self.known) > 50_000:
                self.known = {}
            words = self.known[string] = restore(string, self.logs).split()
        return words

    def __call__(self, text: str) -> set[str]:
        text = text.lower()
        strings = set(text.split())
        words = {s for s in strings if s.isalpha()}
        for string in strings - words:
            bare = string.strip(_EDGES)
            if bare.isalpha():
                words.add(bare)
            if not bare.isalpha() or string[0] in LOOKALIKES or string[-1] in LOOKALIKES:
                letters = _LETTERS.findall(string)
                words.update(letters)
                if letters:
                    words.update(self._restored(string))
        if _REPEATED.search(text):
            for word in [w for w in words if _REPEATED.search(w)]:
                words.update(self._restored(word))
        for spaced in _SPACED.finditer(text):
            words.update(self._restored(spaced[0]))
        return words


def _evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """How much more often, in logarithms, toxic documents hold a word, less two standard errors."""
    a, b = toxic + 0.5, clean + 0.5
    return float(np.log(a / (all_toxic + 1)) - np.log(b / (all_clean + 1)) - 2 * np.sqrt(1 / a + 1 / b))


def toxic_words(documents: list[tuple[int, list[str]]]) -> dict[str, float]:
    """The words that mark toxic documents, with their evidence, from (label, words) of labelled documents.

    The strongest word comes first.  A toxic document speaks for its first few words only,
    and a later word needs enough of the others.  Words that just happen to stand in the same
    documents as an insult, as those of near-copies do, are thus passed over.
    """
    holders, clean = defaultdict(list), Counter()
    for i, (label, words) in enumerate(documents):
        if label:
            for word in words:
                holders[word].append(i)
        else:
            clean.update(words)
    sizes = Counter(label for label, _ in documents)
    votes = [SPEAKS_FOR] * len(documents)

    def evidence(word: str) -> float:
        toxic = sum(votes[i] > 0 for i in holders[word])
        return _evidence(toxic, clean[word], sizes[1], sizes[0]) if toxic >= FEWEST else 0.0

    full = {word: evidence(word) for word in holders}
    waiting = [(-weight, word) for word, weight in full.items() if weight > 1]
    heapq.heapify(waiting)
    chosen = {}
    while waiting:
        _, word = heapq.heappop(waiting)
        left = evidence(word)
        if left <= 1:
            continue
        if waiting and (-left, word) > waiting[0]:
            heapq.heappush(waiting, (-left, word))
            continue
        chosen[word] = full[word]
        for i in holders[word]:
            votes[i] -= 1
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit with one input: Newton's method with a weak prior.

    Steps are halved until they lower the loss, so classes that are almost
    apart do not throw the fit off.
    """
    scale = max(float(x.std()), 1e-9)
    inputs, prior = np.stack([x / scale, np.ones_like(x)], axis=1), np.array([1.0, -2.0])

    def loss(w: np.ndarray) -> float:
        z = inputs @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + 0.5 * np.sum((w - prior) ** 2))

    w = prior
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(0.5 * (inputs @ w))
        slope = inputs.T @ (p - y) + (w - prior)
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + np.eye(2), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_labelled: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The probability, for every document, that it is toxic.

    ``labels`` has the id and a 0/1 label of some documents.  At most ``max_labelled`` of them teach
    which words are toxic and what they weigh; the character model covers all documents.  Returns one row per input row with its id
    and ``score``.  Only the text counts; NULL and empty texts have no toxic words.  Without
    labels of both kinds every score is the share of ones.  Further columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    known = labels.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").alias("label"))
    logs = CharacterModel(texts.select("text")).logs

    def words(batches):
        reader = Reader(logs)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [sorted(reader(t)) if t else [] for t in part.column("text").to_pylist()]
                found = pa.array(found, pa.list_(pa.string()))
                yield pa.record_batch({"id": part.column("id"), "label": part.column("label"), "words": found})

    sample = labelled_sample(texts, known, max_labelled).dropDuplicates(["id"])
    sample = sample.mapInArrow(words, "id long, label int, words array<string>").persist()
    sizes = Counter({row["label"]: row["count"] for row in sample.groupBy("label").count().collect()})
    toxic, clean = sizes[1], sizes[0]
    weights: dict[str, float] = {}
    slope, offset = 0.0, float(np.log((toxic + 0.5) / (clean + 0.5)))
    if toxic and clean:
        each = sample.select("label", F.explode("words").alias("word")).groupBy("word")
        counts = each.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).where(F.col("toxic") >= FEWEST)
        likely = [  # bounded by the sample, like all that follows
            r["word"] for r in counts.collect() if _evidence(r["toxic"], r["all"] - r["toxic"], toxic, clean) > 1
        ]
        listed = F.array(*(F.lit(w) for w in sorted(likely))) if likely else F.array().cast("array<string>")
        held = sample.select("label", F.array_intersect("words", listed).alias("words")).toPandas()
        weights = toxic_words(list(zip(held["label"], held["words"])))
        totals = np.array([sum(weights.get(w, 0) for w in ws) for ws in held["words"]], float)
        slope, offset = _logistic(totals, held["label"].to_numpy(float))
    sample.unpersist()
    listed_words = frozenset(weights)

    def score(batches):
        reader = Reader(logs)
        for batch in batches:
            for part in slices(batch, "text"):
                found = (reader(t) & listed_words if t else () for t in part.column("text").to_pylist())
                totals = np.array([sum(weights[w] for w in sorted(ws)) for ws in found], float)
                yield pa.record_batch({"id": part.column("id"), "score": 1 / (1 + np.exp(-(slope * totals + offset)))})

    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_column)
