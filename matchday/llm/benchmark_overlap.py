"""Passages of benchmark items inside training documents, found with an FM-index of each shard.

A shard is one batch of documents. Only runs of words that benchmark phrases use can hold a phrase, so
the index covers those runs alone. All phrases are searched backward at once through the ranks of a
wavelet matrix; occurrences are located by walking to sampled suffix positions and merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.words import split_words

WINDOW = 13
BLOCK_BYTES = 32 << 20
SAMPLED = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.full(len(text), 0)
        after[:max(len(text) - width, 0)] = rank[width:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.r_[False, key[order[1:]] != key[order[:-1]]]
        rank[order] = np.cumsum(new)
        if new[1:].all():
            return order
        width *= 2


class WaveletMatrix:
    """Counts how often a symbol stands before a position, in one step for each bit of the alphabet."""

    def __init__(self, text: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (text >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(text) - before[-1]))
            text = np.concatenate([text[~ones], text[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        start, end = np.zeros_like(at), at
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start, end = (np.where(one, zeros + before[x], x - before[x]) for x in (start, end))
        return end - start


class FMIndex:
    """Full-text index over symbols up to `most`; 0 stands at the end of the text and nowhere else."""

    def __init__(self, text: np.ndarray, most: int):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, max(int(most).bit_length(), 1))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 1))])
        self.marked = order % SAMPLED == 0
        self.position = order

    def search(self, phrases: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows [low, high) that begin with each phrase; phrases are aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in range(1, phrases.shape[1] + 1):
            go = np.flatnonzero((size >= k) & (low < high))
            symbol = phrases[go, -k]
            low[go], high[go] = (self.first[symbol] + self.ranks.rank(symbol, x[go]) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of each suffix row, by stepping back to a sampled one."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        walk = np.flatnonzero(~self.marked[row])
        while len(walk):
            symbol = self.last[row[walk]]
            row[walk] = self.first[symbol] + self.ranks.rank(symbol, row[walk])
            steps[walk] += 1
            walk = walk[~self.marked[row[walk]]]
        return self.position[row] + steps


class Phrases:
    """The distinct windows of some benchmark items, as numbers of the words that they use."""

    def __init__(self, texts: list[str | None], window: int):
        column = pa.array(texts, pa.string())
        parts = [(w.doc, w.key) for w in split_words(column)]
        doc = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
        key = np.concatenate([np.zeros(0, np.uint64), *(p[1] for p in parts)])
        self.words, symbol = np.unique(key, return_inverse=True)
        items, first, size = np.unique(doc, return_index=True, return_counts=True)
        length = np.minimum(size, window)
        number = size - length + 1
        self.item = np.repeat(items, number)
        self.size = np.repeat(length, number)
        end = np.repeat(first + length - np.cumsum(number) + number, number) + np.arange(number.sum())
        place = end[:, None] - np.arange(window, 0, -1)
        inside = np.arange(window, 0, -1) <= self.size[:, None]
        self.table = np.where(inside, symbol[np.maximum(place, 0)] + 2 if len(symbol) else 0, 0)
        self.shortest = int(self.size.min()) if len(self.size) else 0

    def _runs(self, doc: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Symbols, documents and word numbers of the runs that can hold a phrase, a 1 after each run."""
        at = np.minimum(np.searchsorted(self.words, key), len(self.words) - 1)
        known = self.words[at] == key
        edge = np.flatnonzero(np.r_[True, (known[1:] != known[:-1]) | (doc[1:] != doc[:-1]), True])
        begin, size = edge[:-1], np.diff(edge)
        use = known[begin] & (size >= self.shortest)
        begin, size = begin[use], size[use] + 1
        ends = np.cumsum(size)
        place = np.repeat(begin - ends + size, size) + np.arange(size.sum())
        symbol = at[np.minimum(place, len(at) - 1)] + 2
        symbol[ends - 1] = 1
        place[ends - 1] -= 1
        _, first, which = np.unique(doc, return_index=True, return_inverse=True)
        return np.stack([symbol, doc[place], place - first[which[place]]])

    def mark(self, column: pa.Array) -> tuple[np.ndarray, dict[int, list[tuple[int, int]]], dict[int, set[int]]]:
        """Words of each text, and for texts with hits the merged word spans and the items found."""
        count = np.zeros(len(column), np.int64)
        parts = [np.zeros((3, 0), np.int64)]
        for w in split_words(column):
            count += np.bincount(w.doc, minlength=len(column))
            if len(self.words) and len(w.key):
                parts.append(self._runs(w.doc, w.key))
        text, docs, numbers = np.concatenate(parts, axis=1)
        if not len(text):
            return count, {}, {}
        index = FMIndex(np.append(text, 0), len(self.words) + 1)
        low, high = index.search(self.table, self.size)
        found = high - low
        row = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        place, phrase = index.locate(row), np.repeat(np.arange(len(found)), found)
        doc, start = docs[place], numbers[place]
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[int]] = {}
        order = np.lexsort((start, doc))
        for d, s, e, i in zip(doc[order].tolist(), start[order].tolist(), (start + self.size[phrase])[order].tolist(),
                              self.item[phrase][order].tolist()):
            own = spans.setdefault(d, [])
            if own and s <= own[-1][1]:
                own[-1] = (own[-1][0], max(e, own[-1][1]))
            else:
                own.append((s, e))
            items.setdefault(d, set()).add(i)
        return count, spans, items


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of the benchmark's items, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_overlaps(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `n_words`, `spans` and `items`: where documents repeat `window` successive words of an item.

    Spans are word numbers, end exclusive, sorted and merged. An item of fewer words is one phrase.
    `items` holds the ids, as sorted strings, of items with a phrase in the text; items with a null id mark spans only.
    Null texts and texts without words have none. The benchmark is searched for in blocks of `block_bytes`
    characters, one after another in the same pass, so a task never holds more of it. Columns with
    these names are replaced.
    """
    df = df.drop("n_words", "spans", "items")
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    for nth, (ids, texts) in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        shared = df.sparkSession.sparkContext.broadcast((ids, texts))
        keep = [c for c in df.columns if c not in ("n_words", "spans", "items")] if nth else df.columns
        schema = T.StructType([*(df.schema[c] for c in keep), T.StructField("n_words", T.LongType()),
                               T.StructField("spans", span), T.StructField("items", T.ArrayType(T.StringType()))])

        def run(batches: Iterator[pa.RecordBatch], shared=shared, keep=keep) -> Iterator[pa.RecordBatch]:
            names, phrases = shared.value[0], Phrases(shared.value[1], window)
            for batch in batches:
                count, spans, items = phrases.mark(batch.column(batch.schema.get_field_index(text)))
                rows = range(batch.num_rows)
                marks = [[{"start": s, "end": e} for s, e in spans.get(i, ())] for i in rows]
                found = [sorted({names[k] for k in items.get(i, ())} - {None}) for i in rows]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(batch.schema.get_field_index(c)) for c in keep), pa.array(count),
                     pa.array(marks, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(found, pa.list_(pa.string()))], names=[*keep, "n_words", "spans", "items"])

        marked = (df if not nth else df.withColumnsRenamed({"spans": "_spans", "items": "_items"}))
        if nth:
            keep += ["_spans", "_items"]
            schema = T.StructType([*(marked.schema[c] for c in keep), *schema.fields[-3:]])
            marked = marked.drop("n_words").mapInArrow(run, schema)
            df = marked.select(*keep[:-2], "n_words", _union_spans("_spans", "spans").alias("spans"),
                               F.array_sort(F.array_union("_items", "items")).alias("items"))
        else:
            df = marked.mapInArrow(run, schema)
    return df


def _union_spans(x: str, y: str):
    """Both arrays of spans as one, with overlapping and touching spans merged."""
    def add(done, s):
        last = F.element_at(done, -1)
        both = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (s["start"] <= last["end"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(both))
                      ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(F.concat(x, y)), F.array().cast("array<struct<start:int,end:int>>"), add)
