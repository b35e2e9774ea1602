"""Toxicity by positive-unlabelled learning.

Only some toxic texts are confirmed; everything else is unlabelled, toxic
texts among it.  With the share ``prior`` of toxic texts, the risk of a
classifier is ``prior * risk(confirmed as toxic)`` plus the risk of calling
texts clean, which is estimated as ``risk(unlabelled as clean) - prior *
risk(confirmed as clean)``.  That estimate can't truly be negative; when it
drops below 0 the classifier overfits, and the step goes the other way.
The classifier is linear in the words, and beginnings of words, that a text contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import letters_and_stems, slices, with_results

STEMS = (5, 7)


def _word_sets(column: pa.Array) -> list[np.ndarray]:
    found, at = letters_and_stems(column, STEMS)
    return [np.unique(found[a:b]) for a, b in zip(at, at[1:])]


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the words that count, in order, their weights and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of being toxic, for every text."""
        out = np.full(len(column), self.intercept)
        if len(self.words):
            found, at = letters_and_stems(column, STEMS)
            place = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            known = np.flatnonzero(self.words[place] == found)
            text = np.searchsorted(at, known, "right") - 1
            once = np.unique(text * len(self.words) + place[known])
            out += np.bincount(once // len(self.words), self.weights[once % len(self.words)], len(column))
        return 1 / (1 + np.exp(-out.clip(-30, 30)))


def train(sets: list[np.ndarray], confirmed: np.ndarray, prior: float, contrast: float = 5.0, steps: int = 400, rate: float = 0.05) -> ToxicityModel:
    """Fit the non-negative risk on word sets; ``confirmed`` marks the toxic ones.

    Only words count that are in confirmed texts more often than in unlabelled
    ones, by ``contrast`` standard errors.
    """
    words, which = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    of_confirmed = np.repeat(confirmed, [len(s) for s in sets])
    n_toxic, n_other = max(1, confirmed.sum()), max(1, (~confirmed).sum())
    among_toxic = np.bincount(which, of_confirmed, len(words)) / n_toxic
    among_other = np.bincount(which, ~of_confirmed, len(words)) / n_other
    usual = (among_toxic * n_toxic + among_other * n_other + 1) / (n_toxic + n_other + 2)
    keep = among_toxic - among_other > contrast * np.sqrt(usual * (1 - usual) * (1 / n_toxic + 1 / n_other))
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[keep[which]]
    column = (np.cumsum(keep) - 1)[which[keep[which]]]
    words, n = words[keep], int(keep.sum())
    positive, unlabelled = confirmed / max(1, confirmed.sum()), ~confirmed / max(1, (~confirmed).sum())
    weights, bias = np.zeros(n), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        value = bias + np.bincount(row, weights[column], len(sets))
        toxic = 1 / (1 + np.exp(-value.clip(-30, 30)))
        loss_clean = np.logaddexp(0, value)
        clean_risk = (unlabelled - prior * positive) @ loss_clean
        of_clean = (unlabelled - prior * positive) * toxic
        slope = prior * positive * (toxic - 1) + of_clean if clean_risk >= 0 else -of_clean
        gradient = np.append(np.bincount(column, slope[row], n), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel(words, weights, bias)


def learn_toxicity(confirmed: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> ToxicityModel:
    """Learn from two bounded samples of texts; both are read to the driver as word hashes.

    Without confirmed texts every text scores ``prior``.  Null and empty texts
    teach only the intercept.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = [x.tobytes() for x in _word_sets(part.column(0).fill_null(""))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column(1)], names=["words", "confirmed"])

    both = confirmed.select(F.col(text).alias("text"), F.lit(True).alias("confirmed")).unionByName(
        unlabelled.select(F.col(text).alias("text"), F.lit(False).alias("confirmed"))
    )
    rows = sorted((bytes(r[0]), r[1]) for r in both.mapInArrow(sets, "words binary, confirmed boolean").toLocalIterator())
    marks = np.array([r[1] for r in rows], bool)
    if not marks.any() or marks.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    return train([np.frombuffer(r[0], np.uint64) for r in rows], marks, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (probability of being toxic) and ``predicted`` (1 from 0.5).

    Null and empty texts get the score of a text without known words.
    """

    def compute(column: pa.Array) -> list:
        score = model.score(column)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return with_results(docs, text, [("score", T.DoubleType()), ("predicted", T.IntegerType())], compute, keep)
