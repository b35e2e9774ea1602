"""The columns that the ready-made jobs derive, against the tokenizer libraries and plain recounts."""

import hashlib
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm import jobs, vector_links
from streamtally.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, small, "documents").collect()}


def test_token_counts_and_limit(spark, small, texts, vocabularies):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{vocabularies}/piece_bpe_32k.model")
    rows = jobs.document_token_counts(spark, small).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(model.encode(t)) for i, t in texts.items()}
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in rows)


def test_digests_of_ids_and_texts(spark, small, texts, vocabularies):
    library = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")
    ids = {i: np.array(library.encode(t, add_special_tokens=False).ids, "<u4") for i, t in texts.items()}
    for r in jobs.encoded_documents(spark, small).collect():
        mine = ids[r["doc_id"]]
        assert (r["n_tokens"], r["ids_sha256"]) == (len(mine), hashlib.sha256(mine.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(mine.tolist(), skip_special_tokens=False).encode()).hexdigest()
    for r in jobs.packed_documents(spark, small).collect():
        whole = np.append(ids[r["doc_id"]], np.uint32(0)).astype("<u4")
        piece = whole[r["start"] : r["start"] + r["length"]]
        assert (r["doc_tokens"], r["ids_crc32"]) == (len(whole), zlib.crc32(piece.tobytes()))


def test_one_vector_of_each_group_is_kept(spark, small):
    rows = jobs.near_duplicate_vectors(spark, small).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
    assert {r["component_id"] for r in rows} == {r["vec_id"] for r in rows if r["kept"]}


def test_rules_keep_what_no_rule_covers(spark, small):
    rows = jobs.documents_by_rules(spark, small)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    assert rows.where((F.col("base_failed") != failed) | (F.col("kept") != (~failed & (F.col("rule") == 0)))).count() == 0
    assert 0 < rows.where("kept").count() < rows.count()


def test_unrelated_vectors_rarely_meet():
    """The number of unrelated vectors that one meets stays level from small to large tables."""
    met = []
    for n in (2_000, 50_000, 10**8):
        shape = vector_links.tables_for(n, 0.95)
        met.append(n * shape.tables * vector_links.same_cell(2**0.5) ** shape.projections)
        assert (1 - vector_links.same_cell(0.1**0.5) ** shape.projections) ** shape.tables <= 0.005
    assert max(met) <= 1


def test_pairs_at_the_wanted_cosine_meet():
    rng = np.random.default_rng(9)
    shape = vector_links.tables_for(50_000, 0.95)
    x, y = rng.normal(size=(2, 4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.95 * x + (1 - 0.95**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    met = (vector_links.table_keys(x, shape) == vector_links.table_keys(y, shape)).any(1)
    assert met.mean() > 0.99
