"""What each filter of a cleaning pipeline removes, for every order of the filters.

A document fails some of the filters; which ones is a mask of bits, and how
many documents have each mask is all that an audit needs.  A walk in Gray-code
order visits every set of filters by switching one filter on or off at a time.
It keeps, for each mask, how many of its filters are on, and the count of
documents that fail none of them, so a switch only touches the masks with its
bit.  What a filter removes at some place in some order is then the difference of
two stored counts: without it and with it, after the same filters before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rules import SPACES

FILTERS = "ABCDE"
COUNTS = ["documents", "good", "toxic"]
_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The conditions under which a text, with its words, fails each filter that looks at one text alone."""
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per ``part`` and ``mask`` of failed filters, the number of ``documents``, of ``good`` and of ``toxic`` ones.

    Bit 0 stands for filter A, bit 4 for filter E: a text that equals one of a
    smaller id anywhere in the table.  Null texts count as empty, a null part
    as the empty string.  A row without an id comes after all others, and of
    rows that share id and text only one isn't a copy.  Texts meet by their SHA-256
    digest, after each task has merged the copies it holds.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), whole.alias("text"))
    read = read.withColumn("words", F.array_remove(F.split("text", SPACES + "+"), ""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text"), F.col("words")).values())]
    rows = read.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))

    marks = labels.groupBy(F.col("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    flag = lambda c: F.coalesce((F.col(c) == 1).cast("long"), F.lit(0)).alias("good" if c == "quality" else c)
    rows = rows.join(marks, "doc_id", "left").select("doc_id", "part", "digest", "mask", flag("quality"), flag("toxic"))

    one = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", F.lit(1).cast("long").alias("documents"), "good", "toxic")
    totals = [F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    texts = rows.groupBy("digest", "part", "mask").agg(F.min(one).alias("first"), *totals)
    # A text's rows number at most one per part here, so these windows are small.
    smallest = F.min("first").over(Window.partitionBy("digest"))
    texts = texts.withColumn("original", F.col("first") == smallest)
    original = [F.when(F.col("original"), F.col("first")[c]).otherwise(0).alias(c) for c in COUNTS]
    copied = [(F.col(c) - F.when(F.col("original"), F.col("first")[c]).otherwise(0)).alias(c) for c in COUNTS]
    both = F.array(F.struct("mask", *original), F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), *copied))
    cells = texts.select("part", F.inline(both)).where("documents > 0")
    return cells.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))


def filter_walk(cells: dict[int, np.ndarray], filters: int) -> np.ndarray:
    """For every set of filters, as a mask, the counts of documents that fail none of them."""
    survivors = sum(cells.values(), np.zeros(len(COUNTS), np.int64))
    active = dict.fromkeys(cells, 0)
    states = np.zeros((1 << filters, len(COUNTS)), np.int64)
    states[0], chosen = survivors, 0
    for turn in range(1, 1 << filters):
        switched = turn & -turn
        chosen ^= switched
        for mask in cells:
            if mask & switched:
                before = active[mask]
                active[mask] += 1 if chosen & switched else -1
                if not before:
                    survivors = survivors - cells[mask]
                elif not active[mask]:
                    survivors = survivors + cells[mask]
        states[chosen] = survivors
    return states


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All steps of all orders of the filters, for one part per row."""
    every = (1 << len(FILTERS)) - 1
    for batch in batches:
        rows = []
        for part, cells in zip(*(c.to_pylist() for c in batch.columns)):
            states = filter_walk({c["mask"]: np.array([c[name] for name in COUNTS]) for c in cells}, len(FILTERS))
            shapley, steps = dict.fromkeys(FILTERS, 0), []
            for order in permutations(FILTERS):
                before = 0
                for step, name in enumerate(order, 1):
                    bit = 1 << FILTERS.index(name)
                    removed, good, toxic = map(int, states[before] - states[before | bit])
                    fails, only = int((states[0] - states[bit])[0]), int((states[every ^ bit] - states[every])[0])
                    before |= bit
                    shapley[name] += removed
                    steps.append((name, ["".join(order), step, int(states[before][0]), removed, fails - removed, only, good, toxic]))
            rows += [(part, *values, shapley[name]) for name, values in steps]
        schema = pa.schema([(f.split()[0], _TYPES[f.split()[1]]) for f in _STEPS.split(", ")])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [[]] * len(schema), schema=schema)


def audit_filters(counts: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, from ``failure_counts``.

    ``kept`` documents are left after the step's filter has ``removed`` some;
    ``redundant`` ones fail it but were removed before; ``unique_fails`` fail
    no other filter.  ``good_lost`` and ``toxic_lost`` are among the removed.
    ``shapley`` is what the filter removes, summed over all orders.  An empty table has no parts.
    """
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))
    return cells.mapInArrow(_orders, _STEPS)
