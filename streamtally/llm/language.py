"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of signs.  Three letters in a row are bound
into one vector: the first rotated twice, the second once, multiplied
component by component.  A text's profile is the sum of its n-gram vectors, a
language's prototype the sum of its texts' profiles, and a text is given the
language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import mixed, slices, with_results

DIMENSIONS = 512
UNKNOWN = "und"
FLOOR_SHARE, FLOOR_TEXTS, FLOOR_MARGIN = 0.05, 40, 0.8
DENSE_CODES = 1 << 22
# Texts and distinct n-grams that are counted in one table, which bounds its memory.
TEXTS_AT_ONCE, GRAMS_AT_ONCE = 256, 8192


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def _sign_vectors(letters: np.ndarray) -> np.ndarray:
    seeds = letters[:, None].astype(np.uint64) * np.uint64(1 << 16) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    bits = np.unpackbits(mixed(mixed(seeds)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them."""
    if size > DENSE_CODES:
        return np.unique(values, return_inverse=True)
    present = np.flatnonzero(np.bincount(values, minlength=size))
    place = np.zeros(size, np.int64)
    place[present] = np.arange(len(present))
    return present, place[values]


def profiles(texts: list[str]) -> np.ndarray:
    """One profile of unit length per text; zeros for a text without letters."""
    parts = [_profile_sums(texts[i : i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    out = np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *parts])
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norm, out=np.zeros_like(out), where=norm > 0)


def _profile_sums(texts: list[str]) -> np.ndarray:
    """The sum of the n-gram vectors of each of a few texts."""
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    symbols = _lower_letters()[points]
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    kept[0] = True
    place = np.flatnonzero(kept)
    alphabet, codes = _numbered(symbols[place].astype(np.int64), 0x110000)
    inner = np.flatnonzero(symbols[place][1:-1] != 0)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    size = len(alphabet)
    grams, which = _numbered((codes[inner] * size + codes[inner + 1]) * size + codes[inner + 2], size**3)
    doc = np.searchsorted(borders, place[inner + 1], "right") - 1
    if len(grams) > GRAMS_AT_ONCE:
        order = np.argsort(which, kind="stable")
        doc, which = doc[order], which[order]
    signs = _sign_vectors(alphabet)
    for first in range(0, len(grams), GRAMS_AT_ONCE):
        some = grams[first : first + GRAMS_AT_ONCE]
        mine = slice(*np.searchsorted(which, [first, first + len(some)])) if len(grams) > GRAMS_AT_ONCE else slice(None)
        counts = np.bincount(doc[mine] * len(some) + which[mine] - first, minlength=len(texts) * len(some))
        bound = np.roll(signs, 2, 1)[some // size**2] * np.roll(signs, 1, 1)[some // size % size] * signs[some % size]
        out += counts.reshape(len(texts), len(some)).astype(np.float32) @ bound.astype(np.float32)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Language names in order and their prototypes, each of unit length."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's language and cosine; ``und`` and 0 for a text without letters."""
        found = profiles(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = found @ self.prototypes.T
        best = cosines.argmax(1)
        some = found.any(1)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, some)]
        return names, np.where(some, cosines[np.arange(len(best)), best].clip(0, 1), 0).astype(float)


def _labelled(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    known = docs.where(F.col("doc_id").isNotNull() & F.col(lang).isNotNull())
    return known.select(F.col(text).alias("text"), F.col(lang).alias("lang"))


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Prototypes from all texts of each value of ``lang``.

    Texts weigh the same whatever their length.  Rows without a language,
    text or ``doc_id`` teach nothing; without any labelled row the model knows
    no language and predicts ``und``.  Each task sums what it reads, so only one
    vector per task and language reaches the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 0):
                found = profiles(part.column(0).fill_null("").to_pylist())
                names, which = np.unique(part.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                for i, name in enumerate(names.tolist()):
                    totals[name] = totals.get(name, 0) + found[which == i].sum(0, dtype=float)
        if totals:
            columns = [pa.array(list(totals)), pa.array([t.tolist() for t in totals.values()])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "total"])

    totals: dict[str, np.ndarray] = {}
    for name, total in _labelled(docs, text, lang).mapInArrow(sums, "lang string, total array<double>").collect():
        totals[name] = totals.get(name, 0) + np.array(total)
    names = sorted(n for n, total in totals.items() if np.any(total))
    prototypes = np.array([totals[n] / np.linalg.norm(totals[n]) for n in names], np.float32)
    return LanguageModel(names, prototypes.reshape(len(names), DIMENSIONS))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine with the language's prototype, 0 to 1).

    Null texts, empty texts and texts without a letter get ``und`` and 0.
    """

    def compute(column: pa.Array) -> list:
        names, scores = model.predict(column.to_pylist())
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_results(docs, text, [("lang_pred", T.StringType()), ("score", T.DoubleType())], compute, keep)


def _length_band() -> Column:
    """The number of binary digits of the count of letters."""
    return F.length(F.bin(F.length(F.regexp_replace("text", r"\P{L}+", ""))))


def learn_floors(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The cosine that a text of each language (``lang_pred``) and length (``band``) has at least.

    Longer texts come closer to their language's prototype, so each doubling of
    the letters has its own floor: clearly below what all but one in twenty
    of all labelled texts reach.  A length with few labelled texts takes the floor of
    the next shorter one, and has none (0) without such a length.
    """
    scored = identify_language(_labelled(docs), model).where("lang = lang_pred").withColumn("band", _length_band())
    reached = scored.groupBy("lang_pred", "band").agg(F.percentile_approx("score", FLOOR_SHARE, 10000), F.count("*")).collect()
    known = {(name, band): FLOOR_MARGIN * score for name, band, score, n in reached if n >= FLOOR_TEXTS}
    rows = []
    for name in model.languages:
        floor = 0.0
        for band in range(1, 33):
            floor = known.get((name, band), floor)
            rows.append((name, band, floor))
    # An Arrow table, unlike a list, reaches the executors without Python workers of its own.
    schema = pa.schema([("lang_pred", pa.string()), ("band", pa.int32()), ("floor", pa.float64())])
    columns = zip(*rows) if rows else ((), (), ())
    return docs.sparkSession.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema))


def in_known_language(found: DataFrame, floors: DataFrame) -> DataFrame:
    """The rows of ``identify_language`` whose text fits the language it was given."""
    near = found.withColumn("band", _length_band()).join(F.broadcast(floors), ["lang_pred", "band"])
    return near.where("score >= floor").select(found.columns)
