"""Count the tokens of whole texts with a sentence-piece model.

Short texts are encoded as they are.  A long text is encoded in overlapping
chunks with offsets, and the chunks are spliced in the overlap.  A splice
must be a token border in both encodings and provably stable: between two
characters that no piece of the vocabulary holds side by side no merge can
ever happen, so what lies on one side cannot change the tokens of the other.
Where an overlap has no such border, it is widened, back to the previous
splice if need be, and after that the chunk itself is.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .texts import with_results

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256


class TokenCounter:
    """Counts tokens without begin, end or other added tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())]
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self.letters = {c for p in pieces for c in p}

    def count(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [n if len(t) <= self.chunk else self.count_long(t) for n, t in zip(counts, texts)]

    def stable(self, text: str, at: int) -> bool:
        """Whether no encoding can join the characters before and after ``at``.

        Two neighbours outside the vocabulary don't count: some models merge
        runs of unknown characters.
        """
        pair = text[at - 1 : at + 1].replace("▁", " ")
        return pair not in self.joined and (pair[0] in self.letters or pair[1] in self.letters)

    def count_long(self, text: str) -> int:
        total, splice, start, size = 0, 0, 0, self.chunk
        end = min(len(text), size)
        chunk = self._pieces(text, start, end)
        while True:
            if end == len(text):
                return total + sum(1 for _ in self._from(chunk, start, splice))
            found, overlap = None, self.overlap
            while found is None and end - overlap > splice:
                next_start = end - overlap
                following = self._pieces(text, next_start, min(len(text), next_start + size))
                found = self._common_border(text, chunk, start, following, next_start, end)
                overlap *= 2
            if found is None:
                size *= 2
                end = min(len(text), start + size)
                chunk = self._pieces(text, start, end)
                continue
            inside = sum(1 for _ in self._from(chunk, start, splice)) - sum(1 for _ in self._from(chunk, start, found))
            total, splice, start = total + inside, found, next_start
            chunk, end = following, min(len(text), next_start + size)

    def _pieces(self, text: str, start: int, end: int) -> list[int]:
        """Where each token of ``text[start:end]`` begins, counted from ``start``."""
        return [begin for begin, _ in self.model.encode(text[start:end], return_type="offset_mapping")["offsets"]]

    @staticmethod
    def _from(chunk: list[int], start: int, at: int):
        return (b for b in chunk if start + b >= at)

    def _common_border(self, text, chunk, start, following, next_start, end) -> int | None:
        ours = {start + b for b in chunk if start + b > next_start}
        for b in following:
            at = next_start + b
            if at >= end:
                return None
            if at in ours and self.stable(text, at):
                return at
        return None


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``model`` is the path of a sentence-piece model, read here and sent to the
    workers.  Null and empty texts have no bytes and no tokens; repeated rows
    are counted each.
    """
    with open(model, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(column: pa.Array) -> list:
        texts = column.to_pylist()
        return [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(_counter(content.value).count(texts), pa.int64())]

    return with_results(docs, text, [("n_bytes", T.LongType()), ("n_tokens", T.LongType())], compute, keep)
