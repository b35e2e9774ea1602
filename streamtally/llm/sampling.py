"""Folds by document id and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds`` (-1 without an id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1))


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label value, all where there are fewer.

    Rows are chosen by a hash of ``key``, so the same rows are chosen every
    time.  Rows without a key or label are left out.
    """
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = known.groupBy(label).count().collect()
    share = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, n in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (share < per_label / n))
    return known.where(chosen)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of a bounded sample of labelled documents.

    The sampled ids are few by construction, so they are broadcast.
    """
    sample = bounded_sample(labels.select("doc_id", label), label, per_label)
    sample = sample.groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
