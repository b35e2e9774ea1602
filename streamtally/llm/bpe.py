"""Byte-pair tokenization as a finite automaton over tokens.

A byte-pair vocabulary is an ordered list of merges.  Its automaton reads
tokens and accepts exactly the token sequences that the merges produce.  It
starts as one state with a loop for every byte; each merge ``u v -> uv`` then
adds a gadget: a copy of the state that ``u`` leads to, without the arc ``v``,
and an arc ``uv`` beside every arc ``u`` that could be followed by ``v``.  So
there is one state per last token read.  States share the arcs of the state
they were copied from: a state stores its origin, the time of the copy and
the arcs removed since, and ``follows`` resolves an arc through that chain.

A word has exactly one accepted path whose labels spell it.  ``encode``
finds it from left to right: the token that ends at each position is the one
vocabulary entry whose arc leaves the state reached where it starts.  Arcs
worked out once are kept in a transition table, so encoding goes by lookup.
Long words, as in scripts without spaces, are first cut between bytes that no
token holds side by side: no merge can cross such a place.  ``decode`` emits
the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .texts import span_hashes, with_results

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
LONG_WORD = 48
NEVER = np.iinfo(np.int64).max
EMPTY = np.iinfo(np.uint64).max
SPREAD = np.uint64(0x9E3779B97F4A7C15)
KEPT_WORDS = 400_000
ARC_BITS = 20

# Unicode's white space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Endings that are split off after an apostrophe.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def split_words(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every pre-token in the code points of several texts.

    Letters, digits and other symbols form runs, each with one space before
    it; an apostrophe with an ending stands alone; of white space before a
    word, the last character stands apart unless it is that word's space.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = first[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    last = np.ones(n, bool)  # the last character of a run of white space before a word
    last[:-1] = ~space[1:]
    last &= space & ~first[1:]
    starts |= last
    joined = np.flatnonzero(last & (points == 32)) + 1
    starts[joined] = False
    marks = np.flatnonzero((points == 39) & starts)
    for ending in ENDINGS:
        size = len(ending)
        at = marks[marks + size < n]
        for i, letter in enumerate(ending, 1):
            at = at[(points[at + i] == ord(letter)) & ~first[at + i]]
        starts[at + 1] = False
        after = at + size + 1
        starts[after[after < n]] = True
    return np.flatnonzero(starts)


class BytePairAutomaton:
    """Encode and decode texts by the automaton of a byte-level vocabulary (its JSON file's content)."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        letters = byte_letters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.size = size
        labels = [b""] * size
        for text, i in vocab.items():
            labels[i] = text.encode() if text in self.special else bytes(letters[c] for c in text)
        for text, i in self.special.items():
            labels[i] = text.encode()
        self.labels = labels
        self._label_ends = np.cumsum([0, *map(len, labels)])
        self._label_bytes = np.frombuffer(b"".join(labels), np.uint8)

        # Successive merges: when each token's arc and state came to be, and from which.
        self.made = np.full(size, -1, np.int64)
        self.head, self.tail = np.arange(size), np.arange(size)
        removed = {}
        for time, (u, v) in enumerate(merges):
            a, b, ab = vocab[u], vocab[v], vocab[u + v]
            removed.setdefault(a * size + b, time)
            if self.made[ab] < 0:
                self.made[ab], self.head[ab], self.tail[ab] = time, a, b
        keys = np.fromiter(removed, np.int64, len(removed))
        self._removed = _Table(keys.astype(np.uint64), np.fromiter(removed.values(), np.int64, len(removed)))

        self._steps = removed, self.made.tolist(), self.head.tolist(), self.tail.tolist()

        usable = [i for i in vocab.values() if self.made[i] >= 0 or len(labels[i]) == 1]
        self.longest = max(len(labels[i]) for i in usable)
        self._tokens = {labels[i]: i for i in usable}
        sizes: dict[bytes, set[int]] = {}
        for label in self._tokens:
            sizes.setdefault(label[-2:], {1}).add(len(label))
        self._sizes = {ending: sorted(some, reverse=True) for ending, some in sizes.items()}  # of tokens with this ending
        joined = np.frombuffer(b"".join(labels[i] for i in usable), np.uint8)
        ends = np.cumsum([len(labels[i]) for i in usable])
        self._by_label = _Table(_label_hashes(joined, ends), np.array(usable, np.int64))
        self._known = _Known()
        # Transitions worked out so far: state and token, and in the last bit whether the arc exists.
        self._arcs = np.full(1 << ARC_BITS, EMPTY, np.uint64)
        # Neighbouring bytes that some token holds; no merge crosses a place between others.
        self._inner = np.zeros((256, 256), bool)
        within = np.ones(len(joined), bool)
        within[ends - 1] = False
        at = np.flatnonzero(within)
        self._inner[joined[at], joined[at + 1]] = True

    def follows(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the arc ``token`` leaves the state after token ``state``, read from the transition table."""
        arc = (state.astype(np.uint64) * np.uint64(self.size) + token.astype(np.uint64)) << np.uint64(1)
        slot = ((arc * SPREAD) >> np.uint64(64 - ARC_BITS)).astype(np.int64)
        entry = self._arcs[slot]
        new = np.flatnonzero(entry | np.uint64(1) != arc | np.uint64(1))
        if len(new):
            entry[new] = arc[new] | self._compile(state[new], token[new])
            self._arcs[slot[new]] = entry[new]
        return (entry & np.uint64(1)).astype(bool)

    def _compile(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Work out by the successive merges whether arcs exist."""
        time = np.full(len(state), NEVER)
        answer = np.ones(len(state), bool)
        open_ = np.arange(len(state))
        while len(open_):
            s, t = state[open_], token[open_]
            gone = self._removed.get(s.astype(np.uint64) * np.uint64(self.size) + t.astype(np.uint64), NEVER) < time[open_]
            answer[open_[gone]] = False
            made_s, made_t = self.made[s], self.made[t]
            more = ~gone & ((made_s >= 0) | (made_t >= 0))
            open_, s, t, made_s, made_t = open_[more], s[more], t[more], made_s[more], made_t[more]
            # The younger of the two goes back to what it was made from.  The arc uv was
            # laid beside u after u could no longer be merged to its left; a copied
            # state still had every arc of that moment.
            copied = made_s > made_t
            state[open_] = np.where(copied, self.tail[s], s)
            token[open_] = np.where(copied, t, self.head[t])
            time[open_] = np.where(copied, made_s, made_t + 1)
        return answer

    def _encode_short(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words in order of falling length: flat ids and the count of each word."""
        n, most = len(words), int(sizes[0])
        letters = np.zeros((most, n), np.uint8)
        letters.T[np.arange(most) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        token = np.full((most + 1, n), -1, np.int64)  # the token that ends at each position
        begin = np.zeros((most + 1, n), np.int64)
        hashes: list[np.ndarray] = []  # of the letters from each start up to the current end
        for end in range(1, most + 1):
            n = int(np.searchsorted(-sizes, -end, "right"))
            value = _LETTERS[letters[end - 1, :n]]
            hashes = [h[:n] * _STEP + value for h in hashes] + [value]
            open_ = np.arange(n)
            for start in range(max(0, end - self.longest), end):
                found = self._by_label.get(hashes[start][open_] + np.uint64(end - start), -1)
                hit = np.flatnonzero(found >= 0)
                if start and len(hit):
                    hit = hit[self.follows(token[start, open_[hit]], found[hit])]
                if len(hit):
                    token[end, open_[hit]], begin[end, open_[hit]] = found[hit], start
                    open_ = np.delete(open_, hit)
        used = np.zeros((len(words), most + 1), bool)
        at, row = sizes.copy(), np.arange(len(words))
        while len(row):
            used[row, at] = True
            at = begin[at, row]
            row, at = row[at > 0], at[at > 0]
        return token.T[used], used.sum(1)

    def _encode_parts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and counts of long words, cut where no merge can cross; equal parts are encoded once."""
        letters = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        cut = np.append(~self._inner[letters[:-1], letters[1:]], True)
        cut[ends - 1] = True
        stops = np.flatnonzero(cut) + 1
        whole = letters.tobytes()
        pieces = [whole[a:b] for a, b in zip([0, *stops], stops)]
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(pieces))}
        which = np.array([distinct[piece] for piece in pieces])
        sizes = np.array([len(piece) for piece in distinct])
        if sizes.max() > LONG_WORD:
            found = [self._encode_long(piece) for piece in distinct]
            flat, counts = np.concatenate(found), np.array([len(ids) for ids in found])
        else:
            flat, counts = self._encode_words(list(distinct))
        starts = np.cumsum(counts) - counts
        ids = flat[ranges(starts[which], counts[which])]
        of_word = np.searchsorted(ends, stops - 1, "right")
        return ids, np.bincount(of_word, counts[which], len(words)).astype(np.int64)

    def _encode_long(self, word: bytes) -> list[int]:
        """Tokens of one long word; the same steps with a growing list of positions."""
        token, begin = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for size in self._sizes.get(word[max(end - 2, 0) : end], (1,)):
                start = end - size
                found = self._tokens.get(word[start:end]) if start >= 0 else None
                if found is not None and (not start or self._follows_one(token[start], found)):
                    token[end], begin[end] = found, start
                    break
        out, at = [], len(word)
        while at:
            out.append(token[at])
            at = begin[at]
        return out[::-1]

    @lru_cache(maxsize=1 << 16)
    def _follows_one(self, state: int, token: int) -> bool:
        """``follows`` for a single arc, in the same steps as ``_compile`` but without arrays."""
        removed, made, head, tail = self._steps
        time = NEVER
        while removed.get(state * self.size + token, NEVER + 1) >= time:
            made_s, made_t = made[state], made[token]
            if made_s < 0 and made_t < 0:
                return True
            if made_s > made_t:
                state, time = tail[state], made_s
            else:
                token, time = head[token], made_t + 1
        return False

    def _encode_words(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of distinct words and each word's count, in the order given."""
        sizes = np.array([len(w) for w in new])
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        short = np.argsort(-sizes, kind="stable")
        short = short[sizes[short] <= LONG_WORD]
        if len(short):
            parts.append((short, *self._encode_short([new[i] for i in short], sizes[short])))
        long = np.flatnonzero(sizes > LONG_WORD)
        if len(long):
            parts.append((long, *self._encode_parts([new[i] for i in long])))
        counts = np.zeros(len(new), np.int64)
        for rows, _, n in parts:
            counts[rows] = n
        starts = np.cumsum(counts) - counts
        flat = np.zeros(counts.sum(), np.uint32)
        for rows, ids, n in parts:
            flat[ranges(starts[rows], n)] = ids
        return flat, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets that part them."""
        pieces, owner, special = texts, np.arange(len(texts)), {}
        if any(s in t for t in texts for s in self.special):
            cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
            split = [cut.split(t) for t in texts]
            owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
            pieces = [p for s in split for p in s]
            special = {i: self.special[p] for i, p in enumerate(pieces) if p in self.special}
            pieces = ["" if i in special else p for i, p in enumerate(pieces)]
        joined = "".join(pieces)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, pieces)])
        starts = split_words(points, offsets)
        if len(self._known.words) > KEPT_WORDS:
            self._known = _Known()
        ends = np.append(starts[1:], len(points)) if len(starts) else starts
        word, where, which = np.unique(_point_hashes(points, starts, ends), return_index=True, return_inverse=True)
        entry = self._known.find(word)
        fresh = np.flatnonzero(entry < 0)
        if len(fresh):
            new = [joined[starts[i] : ends[i]].encode() for i in where[fresh]]
            self._known.add(word[fresh], *self._encode_words(new))
            entry = self._known.find(word)
        begin, count = self._known.spans(entry)
        count_of = count[which]
        ids = self._known.ids[ranges(begin[which], count_of)]
        totals = np.concatenate([[0], np.cumsum(count_of)])
        at = totals[np.searchsorted(starts, offsets)]
        if special:
            where_to = np.array(sorted(special))
            ids = np.insert(ids, at[where_to], [special[i] for i in where_to])
            shift = np.zeros(len(pieces) + 1, np.int64)
            shift[where_to + 1] = 1
            at = at + np.cumsum(shift)
        return ids, at[np.searchsorted(owner, np.arange(len(texts) + 1))]

    def decode(self, ids: np.ndarray) -> bytes:
        """The labels of the arcs, in a row."""
        begin = self._label_ends[ids]
        return self._label_bytes[ranges(begin, self._label_ends[ids + 1] - begin)].tobytes()


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as long as its count, in a row."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _label_hashes(joined: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, start = np.zeros(len(ends), np.uint64), 0
    with np.errstate(over="ignore"):
        for i, end in enumerate(ends):
            h = np.uint64(0)
            for value in _LETTERS[joined[start:end]]:
                h = h * _STEP + value
            out[i] = h + np.uint64(end - start)
            start = end
    return out


def _point_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
    return span_hashes(values ^ (values >> np.uint64(32)), starts, ends)


class _Table:
    """A fixed map from 64-bit keys to numbers, looked up in whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = (8 * len(keys)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + len(keys), EMPTY, np.uint64)
        self.values = np.zeros(len(self.keys), np.int64)
        slot, todo = ((keys * SPREAD) >> self.shift).astype(np.int64), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slot[todo]] == EMPTY]
            slots, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[slots], self.values[slots] = keys[placed], values[placed]
            todo = np.setdiff1d(todo, placed)
            slot[todo] += 1

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        out = np.full(len(keys), default, np.int64)
        slot = ((keys * SPREAD) >> self.shift).astype(np.int64)
        todo = np.flatnonzero(self.keys[slot] != EMPTY)
        slot = slot[todo]
        while len(todo):
            found = self.keys[slot]
            hit = found == keys[todo]
            out[todo[hit]] = self.values[slot[hit]]
            more = ~hit & (found != EMPTY)
            todo, slot = todo[more], slot[more] + 1
        return out


class _Known:
    """Words encoded before in this process; emptied when it holds too many."""

    def __init__(self):
        self.ids = np.zeros(0, np.uint32)
        self.words, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def add(self, words: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        begin = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids])
        joined = np.concatenate([self.words, words])
        order = np.argsort(joined, kind="stable")
        self.words = joined[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.count = np.concatenate([self.count, counts])[order]

    def spans(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.begin[entry], self.count[entry]


@lru_cache(maxsize=2)
def automaton(content: bytes) -> BytePairAutomaton:
    """The automaton of a vocabulary, built once per process."""
    return BytePairAutomaton(content)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``token_ids`` (binary, little-endian unsigned 32-bit ids) and
    ``decoded`` (string).  A null or empty text has no ids and decodes to an
    empty string; repeated rows give repeated results.  ``vocabulary`` is the
    path of a byte-level BPE file in the ``tokenizers`` JSON format, read here
    and sent to the workers.  A special token's string inside a text becomes
    that token.
    """
    with open(vocabulary, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(column: pa.Array) -> list:
        bpe = automaton(content.value)
        ids, at = bpe.encode(column.to_pylist())
        spans = [ids[a:b] for a, b in zip(at, at[1:])]
        return [
            pa.array([x.astype("<u4").tobytes() for x in spans], pa.binary()),
            pa.array([bpe.decode(x).decode("utf-8", "replace") for x in spans], pa.string()),
        ]

    return with_results(docs, text, [("token_ids", T.BinaryType()), ("decoded", T.StringType())], compute, keep)
