"""Text quality from random-indexing word vectors and a small calibrated network.

Every word has a random index vector of signs.  A frequent word's vector is
the sum of the index vectors found around it in all texts, labelled or not, so
words used alike point alike; rare words share one vector.  A text is described by
the mean vector of its words, their number, and how often its words and word
pairs repeat.  A network
with one hidden layer turns that into a probability, which is calibrated by a
temperature fitted on texts it wasn't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .texts import mixed, slices, tokens, with_results

DIMENSIONS = 64
VOCABULARY = 20_000
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 16_000  # with four neighbours each, sums stay below 2^16
PAIR = np.uint64(0x9E3779B97F4A7C15)


def _pooled(vectors: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of the vectors of each text's words, from counts of each word in a few texts at a time."""
    out = np.zeros((len(at) - 1, vectors.shape[1]), np.float32)
    for first in range(0, len(out), TEXTS_AT_ONCE):
        ends = at[first : first + TEXTS_AT_ONCE + 1]
        mine, texts = rows[ends[0] : ends[-1]], len(ends) - 1
        seen = np.flatnonzero(np.bincount(mine, minlength=1))
        place = np.zeros(len(vectors), np.int64)
        place[seen] = np.arange(len(seen))
        cells = np.repeat(np.arange(texts), np.diff(ends)) * len(seen) + place[mine]
        counts = np.bincount(cells, minlength=texts * len(seen)).reshape(texts, len(seen))
        out[first : first + texts] = counts.astype(np.float32) @ vectors[seen]
    return out


def _add_contexts(total: np.ndarray, words: np.ndarray, rows: np.ndarray, text: np.ndarray) -> None:
    """Add to each row of ``total`` the index vectors of the words up to two places from its words."""
    for lo in range(0, len(words), WORDS_AT_ONCE):
        hi = min(lo + WORDS_AT_ONCE, len(words))
        a, b = max(lo - 2, 0), min(hi + 2, len(words))
        # Signs are kept as bits and their sums in 16 bits each, so that four are added at once.
        bits = np.unpackbits(mixed(words[a:b]).view(np.uint8).reshape(-1, 8), axis=1)
        ones, near = np.zeros(bits.shape, np.uint16), np.zeros(b - a, np.int64)
        for step in (1, 2):
            same = text[a + step : b] == text[a : b - step]
            ones[step:] += bits[:-step] * same[:, None]
            ones[:-step] += bits[step:] * same[:, None]
            near[step:] += same
            near[:-step] += same
        order = np.argsort(rows[lo:hi], kind="stable")
        seen, first = np.unique(rows[lo:hi][order], return_index=True)
        order += lo - a
        sums = np.add.reduceat(ones[order].view(np.uint64), first, axis=0).view(np.uint16)
        total[seen] += 2 * sums.astype(np.int64) - np.add.reduceat(near[order], first)[:, None]


def _repetition(values: np.ndarray, text: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The log of how often, on average over a text's words, the same value occurs in it."""
    keys = np.sort(text.astype(np.uint64) << np.uint64(40) | values >> np.uint64(24))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(starts, len(keys))).astype(float)
    squares = np.bincount((keys[starts] >> np.uint64(40)).astype(np.int64), times**2, len(count))
    return np.log1p(squares / np.maximum(count, 1))


@dataclass(frozen=True)
class WordVectors:
    """Frequent words' hashes in order; vectors of the rare words (row 0) and of each of them."""

    words: np.ndarray
    vectors: np.ndarray

    def rows(self, found: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(found), np.int64)
        place = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[place] == found, place + 1, 0)

    def describe(self, column: pa.Array) -> np.ndarray:
        """The features of every text."""
        found, at = tokens(column)
        count = np.diff(at)
        text = np.repeat(np.arange(len(count)), count)
        pooled = _pooled(self.vectors, self.rows(found), at) / np.maximum(count, 1)[:, None]
        pairs = mixed(found[:-1] * PAIR + found[1:])
        more = [_repetition(found, text, count), _repetition(pairs, text[:-1], count), np.log1p(count)]
        return np.column_stack([pooled, *more]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the scaling of the features, both layers and the temperature."""

    vectors: WordVectors
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, column: pa.Array) -> np.ndarray:
        value = _forward((self.vectors.describe(column) - self.mean) / self.scale, self.layers)[1]
        return 1 / (1 + np.exp(-(value / self.temperature).clip(-30, 30)))


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, (hidden @ w2 + b2)[:, 0].astype(float)


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 600, rate: float = 0.01, decay: float = 1e-3) -> tuple:
    """Both layers by full-batch gradient descent on the log loss."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    means, squares = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        h, value = _forward(x, tuple(layers))
        slope = ((1 / (1 + np.exp(-value.clip(-30, 30))) - y) / len(y))[:, None]
        back = (slope @ layers[2].T) * (1 - h**2)
        gradients = [x.T @ back + decay * layers[0], back.sum(0), h.T @ slope + decay * layers[2], slope.sum(0)]
        for i, g in enumerate(gradients):
            means[i], squares[i] = 0.9 * means[i] + 0.1 * g, 0.999 * squares[i] + 0.001 * g**2
            layers[i] = layers[i] - rate * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(value: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output that makes its probabilities fit ``y`` best."""
    choices = np.geomspace(0.25, 8, 60)
    return float(min(choices, key=lambda t: np.logaddexp(0, np.where(y == 1, -value, value) / t).mean()))


def _least_count(frequent: DataFrame, most: int) -> float:
    """The count from which on there are at most ``most`` words, in steps of a sixteenth of a doubling."""
    steps = frequent.groupBy(F.floor(F.log2("n") * 16)).agg(F.min("n").alias("least"), F.count("*").alias("words")).collect()
    reached = float("inf")
    for step in sorted(steps, key=lambda r: -r["least"]):
        most -= step["words"]
        if most < 0:
            break
        reached = step["least"]
    return reached


def learn_word_vectors(texts: DataFrame, vocabulary: int = VOCABULARY) -> WordVectors:
    """Vectors of the most frequent words, up to ``vocabulary``, of all ``texts`` (column ``text``).

    Each task sums what it reads; only the words' totals reach the driver.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                word, n = np.unique(tokens(part.column(0).fill_null(""))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    texts = texts.select("text")
    frequent = materialize(texts.mapInArrow(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    top = frequent.where(F.col("n") >= _least_count(frequent, vocabulary)).collect()
    words = np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))
    known = WordVectors(words, np.zeros((len(words) + 1, DIMENSIONS), np.float32))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(words) + 1, DIMENSIONS), np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                found, at = tokens(part.column(0).fill_null(""))
                _add_contexts(total, found, known.rows(found), np.repeat(np.arange(len(at) - 1), np.diff(at)))
        seen = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x) for x in total[seen].T)], names=["row", *sums])

    sums = [f"v{i}" for i in range(DIMENSIONS)]
    parts = texts.mapInArrow(contexts, ", ".join(f"{c} long" for c in ["row", *sums]))
    total = np.zeros((len(words) + 1, DIMENSIONS))
    for row, *values in parts.groupBy("row").agg(*(F.sum(c) for c in sums)).collect():
        total[row] = values
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return WordVectors(words, (total / np.maximum(length, 1e-9)).astype(np.float32))


def learn_quality(sample: DataFrame, texts: DataFrame | None = None) -> QualityModel:
    """Learn from a bounded sample with ``doc_id``, ``text`` and ``label`` (1 good, 0 poor).

    The word vectors come from all ``texts``, which need no labels; by default from the sample.
    Every fourth text is kept for the temperature.  Without labelled texts
    every score is 0.5; null texts count as empty.
    """
    vectors = learn_word_vectors(sample if texts is None else texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = [x.tobytes() for x in vectors.describe(part.column(1).fill_null(""))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary()), part.column(2)], names=["doc_id", "x", "label"])

    ordered = sample.select("doc_id", "text", F.col("label").cast("int").alias("label"))
    rows = sorted(tuple(r) for r in ordered.mapInArrow(features, "doc_id long, x binary, label int").toLocalIterator())
    x = np.array([np.frombuffer(bytes(r[1]), np.float32) for r in rows], np.float32).reshape(len(rows), DIMENSIONS + 3)
    y = np.array([r[2] for r in rows], float)
    if not len(rows):
        layers = (np.zeros((DIMENSIONS + 3, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1))
        return QualityModel(vectors, np.zeros(DIMENSIONS + 3), np.ones(DIMENSIONS + 3), layers, 1.0)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x, kept = (x - mean) / scale, np.arange(len(y)) % 4 == 0
    layers = train_network(x[~kept], y[~kept]) if len(y) > 1 else train_network(x, y)
    return QualityModel(vectors, mean, scale, layers, fit_temperature(_forward(x[kept], layers)[1], y[kept]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 from 0.5).

    Null and empty texts are scored as texts without words.
    """

    def compute(column: pa.Array) -> list:
        score = model.score(column)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return with_results(docs, text, [("score", T.DoubleType()), ("predicted", T.IntegerType())], compute, keep)
