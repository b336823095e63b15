"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

`encode` gives every text the token ids that the vocabulary file defines and `decode` turns ids
back into text. The leaves of a word's tree hold the merge ranks of its adjacent pairs, so the
root is the lowest rank, leftmost on ties. One merge changes three leaves and their ancestors.
All distinct words of a batch that need equally large trees are merged side by side.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from matchday.llm.words import CHUNK_BYTES, chunks, sliced, text_bytes

NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 150_000
LOCKSTEP_CELLS = 1 << 20
LONG_WORD = 1 << 12
WORD_FILE = "word_bpe_49k.json"

#: Letters and digits that Unicode 16 has and 15.1 has not, as code points.
NEWER_LETTERS_AND_DIGITS = """
1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E 11390-113B5
113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D 16130-16139 16D40-16D6C 16D70-16D79
18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA
"""
#: Capitals newer than Unicode 15.1, each range with the small letter of its first one.
NEWER_CAPITALS = """
1C89=1C8A A7CB=264 A7CC=A7CD A7CE=A7CF A7D2=A7D3 A7D4=A7D5 A7DA=A7DB A7DC=19B 10D50-10D65=10D70 16EA0-16EB8=16EBB
"""


def _span(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first, 16), int(last or first, 16) + 1)


NEWER = frozenset(chr(c) for part in NEWER_LETTERS_AND_DIGITS.split() for c in _span(part))
SMALL_LETTERS = {c: int(small, 16) + i for part in NEWER_CAPITALS.split() for capitals, small in [part.split("=")]
                 for i, c in enumerate(_span(capitals))}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Tables of a byte-level BPE vocabulary with word ends, read from its JSON file."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        model, suffix = file["model"], file["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """Merge ranks by pair, for words that are merged alone."""
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; NEVER where the pair has none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NEVER)


def merge_words(words: list[bytes], vocab: Vocabulary) -> list[np.ndarray]:
    """Token ids of each non-empty word."""
    out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
    sizes = np.array([len(w) for w in words])
    levels = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
    for i in np.flatnonzero(sizes > LONG_WORD):
        out[i] = _merge_alone(words[i], vocab)
    for level in np.unique(levels[sizes <= LONG_WORD]):
        chosen = np.flatnonzero((levels == level) & (sizes <= LONG_WORD))
        step = max(1, LOCKSTEP_CELLS >> int(level))
        for k in range(0, len(chosen), step):
            some = chosen[k:k + step]
            for i, ids in zip(some, _merge_side_by_side([words[i] for i in some], 1 << int(level), vocab)):
                out[i] = ids
    return out


def _merge_side_by_side(words: list[bytes], width: int, vocab: Vocabulary) -> list[np.ndarray]:
    """Merge words of at most `width` bytes; row r of every table belongs to word r."""
    rows = np.arange(len(words))
    size = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    place = np.arange(width)
    token = vocab.inner[data]
    token[rows, size - 1] = vocab.last[data[rows, size - 1]]
    after = np.tile(place + 1, (len(words), 1))
    before = np.tile(place - 1, (len(words), 1))
    alive = place < size[:, None]

    tree = np.full((len(words), 2 * width), NEVER)
    r, c = np.nonzero(place[:-1] < size[:, None] - 1)
    rank = vocab.rank(token[r, c], token[r, c + 1])
    tree[r, width + c] = np.where(rank == NEVER, NEVER, rank * width + c)
    half = width
    while half > 1:
        tree[:, half // 2:half] = np.minimum(tree[:, half:2 * half:2], tree[:, half + 1:2 * half:2])
        half //= 2

    def put(row: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
        node = leaf + width
        tree[row, node] = value
        while width > 1 and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    active = rows[tree[:, 1] != NEVER]
    while len(active):
        best = tree[active, 1]
        at = best % width
        gone = after[active, at]
        token[active, at] = vocab.merged[best // width]
        alive[active, gone] = False
        follow = after[active, gone]
        after[active, at] = follow
        put(active, gone, NEVER)
        more = follow < size[active]
        before[active[more], follow[more]] = at[more]
        value = np.full(len(active), NEVER)
        rank = vocab.rank(token[active[more], at[more]], token[active[more], follow[more]])
        value[more] = np.where(rank == NEVER, NEVER, rank * width + at[more])
        put(active, at, value)
        prior = before[active, at]
        has = prior >= 0
        if has.any():
            row, left = active[has], prior[has]
            rank = vocab.rank(token[row, left], token[row, at[has]])
            put(row, left, np.where(rank == NEVER, NEVER, rank * width + left))
        active = active[tree[active, 1] != NEVER]
    flat, cuts = token[alive], np.cumsum(alive.sum(axis=1))[:-1]
    return np.split(flat, cuts)


def _merge_alone(word: bytes, vocab: Vocabulary) -> np.ndarray:
    """Merge one long word over the same kind of tree; an update ends where it changes no minimum."""
    size = len(word)
    width = 1 << (size - 1).bit_length()
    start = vocab.inner[np.frombuffer(word, np.uint8)]
    start[-1] = vocab.last[word[-1]]
    rank = vocab.rank(start[:-1], start[1:])
    levels = [np.full(width, NEVER)]
    levels[0][:size - 1] = np.where(rank == NEVER, NEVER, rank * width + np.arange(size - 1))
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    tree = [NEVER, *np.concatenate(levels[::-1]).tolist()]
    token, after, before = start.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
    merged, rank_of = vocab.merged.tolist(), vocab.rank_of

    def put(leaf: int, value: int) -> None:
        node = leaf + width
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            least = value if value < other else other
            if tree[node] == least:
                return
            tree[node] = value = least

    def pair(left: int, right: int) -> int:
        found = rank_of.get(token[left] << 32 | token[right])
        return NEVER if found is None else found * width + left

    while tree[1] != NEVER:
        best, at = divmod(tree[1], width)
        gone = after[at]
        token[at], token[gone] = merged[best], -1
        after[at] = follow = after[gone]
        put(gone, NEVER)
        if follow < size:
            before[follow] = at
        put(at, pair(at, follow) if follow < size else NEVER)
        if before[at] >= 0:
            put(before[at], pair(before[at], at))
    return np.array([t for t in token if t >= 0], dtype=np.int64)


class Encoder:
    """Encodes texts; remembers the tokens of words it has met, up to a bounded number of words."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.find = regex.compile(vocab.pattern).findall
        self.split = re.compile("(" + "|".join(map(re.escape, vocab.special)) + ")").split if vocab.special else None
        self.marks = tuple(vocab.special)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {s: k for k, s in enumerate(self.vocab.special)}
        self.ids = np.array(list(self.vocab.special.values()), dtype=np.uint32)
        self.start = np.arange(len(self.known))
        self.count = np.ones(len(self.known), dtype=np.int64)

    def words(self, text: str) -> list[str]:
        """Words in order, in the vocabulary's normal form; special tokens stay whole."""
        if self.split and any(m in text for m in self.marks):
            return [w for part in self.split(text)
                    for w in ([part] if part in self.vocab.special else self.words(part))]
        if text.isascii():
            return self.find(text.lower())
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        newer = [c for c in set(text) if unicodedata.category(c) == "Cn"]
        if not newer:
            return self.find(text)
        text = text.translate(SMALL_LETTERS)
        unassigned = [c for c in set(text) if unicodedata.category(c) == "Cn" and c not in NEWER]
        # The regex module may know these as letters or digits of later versions; private characters never are.
        private = [chr(0xF0000 + i) for i in range(len(unassigned))]
        hide, show = str.maketrans(dict(zip(unassigned, private))), str.maketrans(dict(zip(private, unassigned)))
        return [w.translate(show) for w in self.find(text.translate(hide))]

    def _learn(self, new: list[str]) -> None:
        found = merge_words([w.encode() for w in new], self.vocab)
        count = np.array([len(x) for x in found], dtype=np.int64)
        at = len(self.ids) + np.cumsum(count) - count
        self.known.update(zip(new, range(len(self.start), len(self.start) + len(new))))
        self.ids = np.concatenate([self.ids, *found]).astype(np.uint32)
        self.start, self.count = np.concatenate([self.start, at]), np.concatenate([self.count, count])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        lists = [self.words(t) for t in texts]
        flat = [w for x in lists for w in x]
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = [w for w in dict.fromkeys(flat) if w not in self.known]
        if new:
            self._learn(new)
        word = np.fromiter(map(self.known.__getitem__, flat), dtype=np.int64, count=len(flat))
        count = self.count[word]
        ends = np.cumsum(count)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[word] - ends + count, count)
        per_text = np.array([len(x) for x in lists], dtype=np.int64)
        total = np.concatenate([[0], ends])[np.cumsum(per_text)]
        return self.ids[where], np.diff(total, prepend=0)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default the word vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        return file.read()


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema.fields if f.name != name), T.StructField(name, kind)])


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    keep = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), values],
                                      names=[*(batch.schema.names[i] for i in keep), name])


def encode(df: DataFrame, spec: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add `out`, the text's token ids as little-endian unsigned 32-bit integers.

    `spec` is the content of a vocabulary file, see `read_vocabulary`. Rows stay in their partitions.
    Null and empty texts get an empty value. Special tokens written out in a text count as such.
    A column already called `out` is replaced.
    """
    # Tasks get finished tables: parsing the file takes more memory than it leaves in use.
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(spec))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for first, last in chunks(text_bytes(column)[1]):
                ids, counts = encoder.encode([t or "" for t in column.slice(first, last - first).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(counts)]) * 4
                values = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts),
                    [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield _replaced(batch.slice(first, last - first), out, values.cast(pa.binary()))

    return df.mapInArrow(run, _with_column(df, out, T.BinaryType()))


def decode(df: DataFrame, spec: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add `out`, the text of the token ids in the binary column `ids`.

    Tokens are joined as the vocabulary file says, which names no decoder: by one space each.
    Null and empty ids give an empty text. A column already called `out` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(spec).tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in sliced(batches, ids, CHUNK_BYTES):
            column = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            texts = [" ".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in column]
            yield _replaced(batch, out, pa.array(texts, pa.string()))

    return df.mapInArrow(run, _with_column(df, out, T.StringType()))
