"""Token counts, the byte-pair automaton and packing against the tokenizer libraries."""

import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from streamtally.llm import bpe, packing, token_counts


@pytest.fixture(scope="module")
def library(vocabularies):
    return Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def byte_bpe(vocabularies):
    return f"{vocabularies}/byte_bpe_50k.json"


def made_up_texts(n, parts, most=40, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(most))) for _ in range(n)]


PARTS = ["a", "'s", "'", "s", "re", " ", "  ", "\n", "\t", "1", "23", "é", "日", "!", "the", "ing", "<|endoftext|>", "$$", "😀", "́", "'LL", "\r\n", "\x1c"]


def test_automaton_encodes_like_the_library(library, byte_bpe):
    texts = [*made_up_texts(3000, PARTS), "x" * 500, " " * 300, "日本語のテキスト" * 30]
    letters = random.Random(8)
    texts += ["".join(letters.choice(some) for _ in range(2000)) for some in ("abcdehtisnor", "ACGT", "的一是不了人我在有他这为之大来以个中上们", "กขคงจฉช", "=-_")]
    with open(byte_bpe, "rb") as f:
        ids, at = bpe.automaton(f.read()).encode(texts)
    for text, a, b in zip(texts, at, at[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_texts_survive_encoding_and_decoding(odd_docs, library, byte_bpe):
    rows = bpe.encode_texts(odd_docs, byte_bpe).collect()
    assert len(rows) == odd_docs.count() and all(r["decoded"] == (r["text"] or "") for r in rows)
    assert all(r["score"] == "mine" for r in rows if r["doc_id"] is not None)


@pytest.mark.parametrize("chunk, overlap", [(50, 4), (200, 16), (1000, 64)])
def test_spliced_chunks_count_like_the_whole_text(vocabularies, chunk, overlap):
    with open(f"{vocabularies}/piece_bpe_32k.model", "rb") as f:
        counter = token_counts.TokenCounter(f.read(), chunk, overlap)
    texts = [*made_up_texts(150, [*PARTS, "▁", "x" * 70, " " * 80], 400), "x" * 5000, " " * 3000, "日本語" * 900]
    assert counter.count(texts) == [len(x) for x in counter.model.encode(texts)]


def test_counts_of_odd_documents(odd_docs, no_docs, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(odd_docs, path).collect()
    assert all(r["n_tokens"] == len(model.encode(r["text"] or "")) and r["n_bytes"] == len((r["text"] or "").encode()) for r in rows)
    assert len(rows) == odd_docs.count() and token_counts.count_tokens(no_docs, path).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs, library, byte_bpe):
    pieces = packing.pack(odd_docs, byte_bpe, length=64, separator=0)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    end = 0
    for r in rows:
        assert r["sequence_id"] * 64 + r["offset"] == end and r["offset"] + r["length"] <= 64 and len(r["ids"]) == 4 * r["length"]
        end += r["length"]
    streams = defaultdict(int)
    for text in (r["text"] for r in odd_docs.collect()):
        streams[tuple(library.encode(text or "", add_special_tokens=False).ids) + (0,)] += 1
    found, current = defaultdict(int), []
    for r in rows:
        current += np.frombuffer(r["ids"], "<u4").tolist()
        if r["start"] + r["length"] == r["doc_tokens"]:
            found[tuple(current)] += 1
            current = []
    assert found == streams
    packed = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert b"".join(r["ids"] for r in packed) == b"".join(r["ids"] for r in rows)
    assert packing.pack(no_docs, byte_bpe).count() == 0
