"""Whole texts in Arrow batches: slicing, words and their hashes as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

# Word separators: space, and tab to carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_KIND = np.where(_IS_WORD, 2, 0).astype(np.uint8)  # 1: letters and digits, 2: other symbols
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def with_results(
    rows: DataFrame,
    column: str,
    fields: list[tuple[str, T.DataType]],
    compute: Callable[[pa.Array], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from one text column, a bounded slice of rows at a time.

    ``compute`` gets an Arrow string array without nulls (null texts are empty)
    and returns one array per new field.  As with ``withColumn``, a new column
    replaces an input column of the same name.  ``keep`` names the input
    columns to carry along; by default all.
    """
    new = {name.lower() for name, _ in fields}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in new]
    own = column in kept
    source = rows.select(*map(_quoted, kept), *([] if own else [rows[_quoted(column)].cast("string").alias("__text")]))
    at = kept.index(column) if own else len(kept)
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(n, t, True) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                results = [pa.array(x) for x in compute(part.column(at).fill_null(""))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *results], names=schema.names)

    return source.mapInArrow(run, schema)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer text."""
    if not batch.num_rows:
        return
    ends = _offsets(batch.column(column))[1:]
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def _offsets(column: pa.Array) -> np.ndarray:
    large = column.cast(pa.large_string())
    raw = np.frombuffer(large.buffers()[1], np.int64)[large.offset : large.offset + len(large) + 1]
    return raw - raw[0]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of the texts and the offsets that part them."""
    large = column.cast(pa.large_string())
    if not len(large) or large.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(large) + 1, np.int64)
    raw = np.frombuffer(large.buffers()[1], np.int64)[large.offset : large.offset + len(large) + 1]
    return np.frombuffer(large.buffers()[2], np.uint8)[raw[0] : raw[-1]], raw - raw[0]


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of one kind other than 0; no run crosses a text's border."""
    if not len(kind):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    border = np.ones(len(kind) + 1, bool)
    border[1:-1] = kind[1:] != kind[:-1]
    border[offsets] = True
    return np.flatnonzero(border[:-1] & (kind != 0)), np.flatnonzero(border[1:] & (kind != 0)) + 1


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, whatever its position."""
    up, down = _power_tables(len(values) + 1)
    total = np.empty(len(values) + 1, np.uint64)
    total[0] = 0
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base & _MASK, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common 64-bit hash)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in text order, and the offsets that part the texts' words."""
    data, offsets = utf8(column)
    starts, ends = runs(_IS_WORD[data], offsets)
    values = _BYTE_VALUES[_LOWER[data] if lower else data]
    return span_hashes(values, starts, ends), np.searchsorted(starts, offsets)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``words``, but runs of letters and digits part from runs of other symbols."""
    data, offsets = utf8(column)
    starts, ends = runs(_KIND[data], offsets)
    return span_hashes(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets)


def letters_and_stems(column: pa.Array, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased runs of letters and digits, each followed by those of its beginnings.

    ``stems`` are the beginnings' lengths in bytes; a shorter word repeats its own hash.
    """
    data, offsets = utf8(column)
    starts, ends = runs(_KIND[data] == 1, offsets)
    values = _BYTE_VALUES[_LOWER[data]]
    found = [span_hashes(values, starts, ends)]
    for size in stems:
        cut = np.minimum(starts + size, ends)
        found.append(np.where(cut < ends, ~span_hashes(values, starts, cut), found[0]))
    return np.column_stack(found).ravel(), np.searchsorted(starts, offsets) * len(found)
