"""Document quality from word vectors that the corpus itself provides.

Random indexing gives each word bucket a fixed sparse random vector and sums, over the whole
corpus, the vectors of the words found around it.  Words used alike get similar
sums.  A document is the mean of its words' vectors, and a small network, trained on
labelled documents, turns that into a probability, which a temperature calibrates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.totals import array_total
from nightjar.llm.words import mix, slices, word_hashes

#: Word buckets (a power of two), dimensions of their vectors, and neighbours looked at on each side.
BUCKET_BITS, DIMENSIONS, NEIGHBOURS = 15, 32, 2
HIDDEN = 32


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words; letters, digits and other characters make separate words."""
    hashes, offsets = word_hashes(texts, fold_case=False, by_kind=True)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), offsets


def context_vectors(texts: DataFrame) -> np.ndarray:
    """One vector of unit length per bucket, from the neighbours of its words in all texts."""
    random = mix(np.arange(1 << BUCKET_BITS, dtype=np.uint64))
    places = [(random >> np.uint64(s) & np.uint64(DIMENSIONS - 1)).astype(np.int64) for s in (8, 24)]
    signs = [1.0 - 2.0 * (random >> np.uint64(s) & np.uint64(1)).astype(float) for s in (40, 48)]

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in slices(batch, "text"):
            words, offsets = _buckets(part.column("text"))
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            for distance in range(1, NEIGHBOURS + 1):
                same = np.flatnonzero(rows[distance:] == rows[:-distance])
                a, b = words[same], words[same + distance]
                for word, other in ((a, b), (b, a)):
                    for place, sign in zip(places, signs):
                        total += np.bincount(word * DIMENSIONS + place[other], sign[other], minlength=len(total))

    sums = array_total(texts, DIMENSIONS << BUCKET_BITS, "float64", add).reshape(-1, DIMENSIONS)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1.0)
    return (vectors - vectors.mean(axis=0)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros for a text without words."""
    words, offsets = _buckets(texts)
    out = np.zeros((len(offsets) - 1, vectors.shape[1]), np.float32)
    for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        for some in range(low, high, 1 << 16):
            out[row] += vectors[words[some : min(some + (1 << 16), high)]].sum(axis=0)
    return out / np.maximum(np.diff(offsets), 1)[:, None].astype(np.float32)


class Network:
    """Two layers of weights with a tanh between them, and a temperature for the output."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 5, epochs: int = 60):
        random = np.random.default_rng(seed)
        self.centre, self.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.weights = [
            random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)),
            np.zeros(HIDDEN),
            random.normal(0, HIDDEN**-0.5, HIDDEN),
            np.zeros(1),
        ]
        self.temperature = 1.0
        held = random.random(len(labels)) < 0.2
        self._train(inputs[~held], labels[~held], random, epochs)
        self._calibrate(inputs[held], labels[held])

    def _output(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh((inputs - self.centre) / self.spread @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def _train(self, inputs: np.ndarray, labels: np.ndarray, random: np.random.Generator, epochs: int) -> None:
        """Adam on the cross-entropy, with weight decay."""
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for epoch in range(epochs):
            order = random.permutation(len(labels))
            for some in np.array_split(order, max(1, len(order) // 128)):
                hidden, output = self._output(inputs[some])
                error = (_sigmoid(output) - labels[some]) / max(len(some), 1)
                back = np.outer(error, self.weights[2]) * (1 - hidden**2)
                scaled = (inputs[some] - self.centre) / self.spread
                slopes = [scaled.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                step += 1
                for i, slope in enumerate(slopes):
                    slope = slope + 1e-4 * self.weights[i]
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    rate = 0.01 * (1 - epoch / epochs) / (1 - 0.9**step)
                    self.weights[i] = self.weights[i] - rate * first[i] / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def _calibrate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        if len(labels):
            output = self._output(inputs)[1]
            self.temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(output / t, labels))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self._output(inputs)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _loss(output: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, output) - labels * output))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Join at most ``rows`` labels (id, label), by a hash of their id, with the texts (id, text)."""
    known = labels.where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.join(F.broadcast(chosen), "id").select("id", "text", F.col("label").cast("int").alias("label"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_labelled: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The probability, for every document, that its label is 1.

    ``labels`` has the id and a 0/1 label of some documents.  At most ``max_labelled`` of them
    train the network; word vectors come from all documents.  Returns one row per input
    row with its id and ``score``.  Only the text counts.  Texts without words get the
    score of a mean vector of zeros.  Without any label, or with one kind only, every score is the
    share of ones (0.5 without labels).  Further columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    known = labels.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").alias("label"))
    vectors = context_vectors(texts.select("text"))

    def features(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = pa.array([v.tobytes() for v in pooled(part.column("text"), vectors)], pa.binary())
                yield pa.record_batch({"id": part.column("id"), "label": part.column("label"), "x": rows})

    sample = labelled_sample(texts, known, max_labelled).mapInArrow(features, "id long, label int, x binary")
    sample = sample.dropDuplicates(["id"]).orderBy("id").toPandas()
    truth = sample["label"].to_numpy(float)
    share = float(truth.mean()) if len(truth) else 0.5
    inputs = np.array([np.frombuffer(x, np.float32) for x in sample["x"]], float)
    network = Network(inputs, truth) if len(truth) and 0 < share < 1 else None

    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                scores = network(pooled(part.column("text"), vectors)) if network else np.full(part.num_rows, share)
                yield pa.record_batch({"id": part.column("id"), "score": scores.astype(float)})

    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_column)
