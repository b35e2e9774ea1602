"""Prepare a corpus for training: filter by language and quality, drop near copies, pack.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of tables, and returns a
DataFrame that is written before the next step reads it.  All steps but the
last return the columns of the documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import language, packing, quality, shingle_links
from streamtally.llm.sampling import labelled_texts
from streamtally.session import materialize, new_work_dir
from streamtally.sources.tables import read_table


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps, unchanged.

    It sees the text alone under its name, so no other column can clash with those it adds.
    """
    names = {c: c if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)}
    left = judge(docs.toDF(*names.values()))
    return left.select(*(F.col(name).alias(c) for c, name in names.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach.

    Null texts, texts without letters and texts that fit none of the languages go;
    texts of a few letters stay, since they don't tell.
    """
    model = language.learn_languages(docs)
    floors = language.learn_floors(docs, model)
    return _kept(docs, lambda rows: language.in_known_language(language.identify_language(rows, model), floors))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, taught by the ``labels`` table, predicts to be good."""
    model = quality.learn_quality(labelled_texts(docs, read_table(spark, folder, "labels"), "quality", per_label=3000), docs)
    return _kept(docs, lambda rows: quality.score_quality(rows, model).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Of rows that share this id one stays, and a row without an id stays only where no copy has one.
    """
    columns, key = docs.columns, "doc_id"
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        # Ids don't tell these rows apart; numbers in the order of the ids do.
        key = "__row"
        ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        docs = materialize(ordered.withColumn(key, F.monotonically_increasing_id()))
    linked = shingle_links.link_texts(docs, doc_id=key)
    return docs.join(linked.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 1024, as pieces with their place."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to ``documents``; what each keeps is written to the shared folder."""
    rows, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, step in STAGES:
        step(spark, rows, folder).write.parquet(f"{work}/{name}")
        rows = spark.read.parquet(f"{work}/{name}")
    return rows
