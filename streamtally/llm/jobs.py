"""Ready-made jobs over a folder of tables: ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import bpe, filter_audit, hard_negatives, language, main_text, packing, quality, rules, shingle_links, token_counts, toxicity, url_filter, vector_links
from .sampling import bounded_sample, fold, labelled_texts

TOKEN_LIMIT = 4096
URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    counted = token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in packed sequences of 1024 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "continues"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in four is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = language.learn_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents")
    encoded = bpe.encode_texts(docs, _tokenizer("byte_bpe_50k.json"), keep=["doc_id"])
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the learned quality rules keep it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    sample = labelled_texts(docs, labels, "quality", per_label=1500)
    marks = rules.text_statistics(sample).join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
    learned = rules.learn_rules(*rules.labelled_measures(marks))
    judged = rules.text_statistics(docs).withColumns({"base_failed": rules.base_failed(), "rule": rules.verdict(learned)})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; one fold in five is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    known = labels.where((fold(F.col("doc_id"), 5) > 0) & F.col("toxic").isNotNull())
    toxic, n = known.agg(F.sum("toxic"), F.count("*")).first()
    confirmed = labelled_texts(docs, known.where("toxic = 1"), "toxic", per_label=3000)
    everything = docs.where(fold(F.col("doc_id"), 5) > 0).select("doc_id", "text", F.lit(0).alias("any"))
    model = toxicity.learn_toxicity(confirmed, bounded_sample(everything, "any", 6000), prior=((toxic or 0) + 1) / (n + 2))
    found = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; one fold in three is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    known = labels.where(~fold(F.col("doc_id"), 3).isin(-1, 1))
    model = quality.learn_quality(labelled_texts(docs, known, "quality", per_label=3000), docs)
    found = quality.score_quality(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages), keep=["page_id", "url"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return shingle_links.link_texts(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more; one of each is kept."""
    linked = vector_links.link_vectors(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with one label in seven moved on by one as label noise."""
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's url is allowed, by rules or by character models taught by them."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES, keep=["page_id"])
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, per language."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return filter_audit.audit_filters(filter_audit.failure_counts(docs, labels))
