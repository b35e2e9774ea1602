"""Concatenate the token streams of all documents and cut them into fixed windows.

Two passes and no shuffle.  The first encodes every document, appends a
separator and notes how many tokens of its partition come before it.  The
partitions' totals, one number each, give every partition's place in the
global stream; the second pass cuts each document where a window ends.  Only
the last window can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .bpe import automaton, ranges
from .texts import slices


def pack(
    docs: DataFrame,
    vocabulary: str,
    length: int = 1024,
    separator: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    Returns one row per piece: the document's id, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens`` (with the separator), ``sequence_id``, ``offset`` in
    the sequence, and ``continues``, true where a piece goes on with a document
    that the previous sequence cut.  Null and empty texts consist of the
    separator alone; repeated rows are packed each; an empty table gives no
    pieces.  Only the id and text columns are read.
    """
    with open(vocabulary, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = automaton(content.value)
        kind = "<u2" if bpe.size <= 1 << 16 else "<u4"
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, 1):
                ids, at = bpe.encode(rows.column(1).fill_null("").to_pylist())
                ids = np.insert(ids, at[1:], separator).astype(kind)
                at = (at + np.arange(len(at))) * ids.itemsize
                binary = pa.Array.from_buffers(
                    pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(ids)]
                )
                counts = np.diff(at) // ids.itemsize
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                columns = [rows.column(0), pa.array(np.full(len(counts), part)), pa.array(starts), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, binary.cast(pa.binary())], names=["id", "part", "before", "tokens", "ids"]
                )

    id_type = docs.schema[doc_id].dataType
    encoded = materialize(
        docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
            encode,
            T.StructType(
                [
                    T.StructField("id", id_type),
                    T.StructField("part", T.LongType()),
                    T.StructField("before", T.LongType()),
                    T.StructField("tokens", T.LongType()),
                    T.StructField("ids", T.BinaryType()),
                ]
            ),
        )
    )
    # One row per partition, whatever the number of documents.
    totals = sorted(encoded.groupBy("part").agg(F.max(F.col("before") + F.col("tokens"))).collect())
    place = np.zeros(totals[-1][0] + 2 if totals else 1, np.int64)
    for part, total in totals:
        place[part + 1] = total
    place = np.cumsum(place)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part, before, tokens = (batch.column(i).to_numpy() for i in (1, 2, 3))
            joined = b"".join(batch.column(4).to_pylist())
            ids = np.frombuffer(joined, f"<u{len(joined) // int(tokens.sum())}").astype("<u4")
            begin = place[part] + before
            first, last = begin // length, (begin + tokens - 1) // length
            count = last - first + 1
            row = np.repeat(np.arange(len(count)), count)
            sequence = ranges(first, count)
            start = np.maximum(begin[row], sequence * length)
            size = np.minimum(begin[row] + tokens[row], (sequence + 1) * length) - start
            at = np.append(0, np.cumsum(size * 4)).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(at), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(start - begin[row]),
                    pa.array(size),
                    binary,
                    pa.array(tokens[row]),
                    pa.array(sequence),
                    pa.array(start - sequence * length),
                    pa.array(start > begin[row]),
                ],
                names=names,
            )

    schema = T.StructType(
        [
            T.StructField(doc_id, id_type),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("continues", T.BooleanType()),
        ]
    )
    names = schema.names
    return encoded.mapInArrow(cut, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids``, and where its documents begin (``offsets``).

    A sequence is bounded by its length, so each group is small.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("p"))
        .select(
            "sequence_id",
            F.expr("unhex(array_join(transform(p, x -> hex(x.ids)), ''))").alias("ids"),
            F.col("p.offset").alias("offsets"),
        )
    )
