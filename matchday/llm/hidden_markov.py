"""A hidden Markov language model over word classes, with exact text likelihoods.

The commonest words are classes of their own; every other word belongs to the class of its ending.
Latent states emit classes, and a class emits its words by their counts in the training texts, with
one more for each word and one word unknown. A bounded sample gives Baum-Welch its starting values; its
rounds then run over all training texts, with expected counts added up across partitions, until their
likelihood stops rising. A text's likelihood is its class sequence's, by the scaled forward recursion,
times that of each word in its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.sampling import sample_texts
from matchday.llm.storage import stored
from matchday.llm.words import SPACED, sliced, split_words

STATES = 8
ENDINGS = 1024
OWN_CLASSES = 4096
#: Words with at least this share of all tokens go to every task, so there are at most 2**21 of them.
COMMON = 2.0 ** -21
GROUP_TOKENS = 400_000


class Tokens(NamedTuple):
    """Tokens of a batch of texts without their ends: text number, word key and word ending."""

    doc: np.ndarray
    key: np.ndarray
    ending: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    parts = []
    for w in split_words(column, SPACED):
        before = np.where(w.end - w.start > 1, w.data[np.maximum(w.end - 2, 0)], 0) if len(w.data) else w.end
        last = w.data[w.end - 1] if len(w.data) else w.end
        parts.append((w.doc.astype(np.int32), w.key, ((before.astype(np.int64) * 31 + last) % ENDINGS).astype(np.int16)))
    if not parts:
        return Tokens(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, np.int16))
    return Tokens(*(np.concatenate(x) for x in zip(*parts)))


class Vocabulary:
    """Counts of the common words, and how each class divides its mass among its words."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, endings: np.ndarray, total: int, words: int, texts: int,
                 by_ending: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]
        self.total, self.words = total + texts, words + (texts > 0)
        own = np.lexsort((self.keys, -self.counts))[:OWN_CLASSES]
        self.own = np.full(len(keys), -1, np.int64)
        self.own[own] = np.arange(1, len(own) + 1)
        self.first_ending = len(own) + 1
        rest = by_ending.astype(np.float64)
        np.subtract.at(rest, endings[order][own], np.stack([self.counts[own], np.ones(len(own))], axis=1))
        self.mass = rest.sum(axis=1) + 1
        self.class_counts = np.concatenate([[texts], self.counts[own], rest[:, 0]])

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its count if it is common, else -1."""
        if not len(self.keys):
            return self.first_ending + found.ending.astype(np.int64), np.full(len(found.key), -1)
        at = np.minimum(np.searchsorted(self.keys, found.key), len(self.keys) - 1)
        hit = self.keys[at] == found.key
        own = np.where(hit, self.own[at], -1)
        return np.where(own > 0, own, self.first_ending + found.ending), np.where(hit, self.counts[at], -1)


class Model:
    """Start, transition and emission probabilities of the latent states."""

    def __init__(self, classes: np.ndarray, states: int = STATES, seed: int = 5):
        self.prior = (classes + 0.5) / (classes + 0.5).sum()
        rng = np.random.default_rng(seed)
        self.start = np.full(states, 1 / states)
        self.move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        emit = self.prior * rng.gamma(1.0, 1.0, (states, len(classes)))
        self.emit = emit / emit.sum(axis=1, keepdims=True)

    def update(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        """Take new probabilities from expected counts; the prior keeps every class possible."""
        states = len(start)
        self.start = (start + 1) / (start.sum() + states)
        self.move = (move + 0.1) / (move.sum(axis=1, keepdims=True) + 0.1 * states)
        emit = emit + 20 * self.prior
        self.emit = emit / emit.sum(axis=1, keepdims=True)

    def run(self, classes: np.ndarray, size: np.ndarray, counts: tuple | None = None) -> np.ndarray:
        """Natural log likelihood of each sequence; adds its expected counts to `counts`.

        Sequences stand one after another in `classes`. Those of like length run side by side.
        """
        out, begin, order = np.zeros(len(size)), np.cumsum(size) - size, np.argsort(-size, kind="stable")
        group = (np.cumsum(size[order]) - size[order]) // GROUP_TOKENS
        for g in np.unique(group):
            docs = order[group == g]
            width = np.searchsorted(-size[docs], -np.arange(size[docs[0]]), side="left")
            edge = np.concatenate([[0], np.cumsum(width)])
            step = np.repeat(np.arange(len(width)), width)
            own = np.arange(edge[-1]) - edge[step]
            symbol = classes[begin[docs][own] + step]
            out[docs] = self._forward(symbol, width, edge, own, counts)
        return out

    def _forward(self, symbol: np.ndarray, width: np.ndarray, edge: np.ndarray, own: np.ndarray,
                 counts: tuple | None) -> np.ndarray:
        seen = self.emit.T[symbol]
        scale = np.empty(len(symbol))
        state = self.start
        for t, n in enumerate(width):
            a, b = edge[t], edge[t + 1]
            now = seen[a:b] * state[:n] if t else seen[a:b] * state
            scale[a:b] = now.sum(axis=1)
            now /= scale[a:b, None]
            if counts:
                seen[a:b], now = now, now
            state = now @ self.move
        if counts:
            self._backward(symbol, width, edge, seen, scale, counts)
        return np.bincount(own, np.log(scale), minlength=width[0])

    def _backward(self, symbol: np.ndarray, width: np.ndarray, edge: np.ndarray, ahead: np.ndarray, scale: np.ndarray,
                  counts: tuple) -> None:
        """Turn the forward states into posteriors, from the last step to the first, and count them."""
        start, move, emit = counts
        back = np.ones((width[-1], len(start)))
        for t in reversed(range(len(width))):
            a, b = edge[t], edge[t + 1]
            if len(back) < width[t]:
                back = np.concatenate([back, np.ones((width[t] - len(back), len(start)))])
            given = self.emit.T[symbol[a:b]] * back / scale[a:b, None]
            if t:
                before = ahead[edge[t - 1]:edge[t - 1] + width[t]]
                move += self.move * (before.T @ given)
            ahead[a:b] *= back
            back = given @ self.move.T
        start += ahead[:edge[1]].sum(axis=0)
        for k in range(len(start)):
            emit[k] += np.bincount(symbol, ahead[:, k], minlength=emit.shape[1])

    def blank_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.zeros_like(self.start), np.zeros_like(self.move), np.zeros_like(self.emit)


def sequences(classes: np.ndarray, doc: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Class sequences with an end (class 0) after each text, and their sizes."""
    size = np.bincount(doc, minlength=texts) + 1
    out = np.zeros(size.sum(), np.int64)
    out[np.arange(len(classes)) + doc] = classes
    return out, size


class LanguageModel(NamedTuple):
    vocabulary: Vocabulary
    states: Model
    counts: DataFrame


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        found = tokens(batch.column(0))
        key, at, count = np.unique(found.key, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(found.ending[at]), pa.array(count)],
                                         names=["key", "ending", "n"])


def _classes(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The class sequence of each text, as little-endian 16-bit integers."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = tokens(batch.column(0))
            classes, size = sequences(shared.value.look_up(found)[0], found.doc, batch.num_rows)
            ends = np.concatenate([[0], 2 * np.cumsum(size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(
                pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(classes.astype("<i2"))])], names=["classes"])

    return df.mapInArrow(run, "classes binary")


def _round(texts: DataFrame, model: Model) -> float:
    """Improve `model` by one round of Baum-Welch over all `texts`; returns their log likelihood before it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = shared.value, 0.0
        start, move, emit = known.blank_counts()
        for batch in sliced(batches, "classes"):
            column = batch.column(0)
            classes = np.frombuffer(b"".join(column.to_pylist()), "<i2")
            size = pc.binary_length(column).to_numpy(zero_copy_only=False) // 2
            total += known.run(classes, size, (start, move, emit)).sum()
        table = np.concatenate([np.full((len(start), 1), total / len(start)), start[:, None], move, emit], axis=1)
        state, column = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(state), pa.array(column), pa.array(table[state, column])],
                                         names=["state", "column", "n"])

    cells = (texts.mapInArrow(expect, "state long, column long, n double").groupBy("state", "column")
             .agg(F.sum("n").alias("n")).toPandas())
    shared.unpersist()
    states = len(model.start)
    table = np.zeros((states, 2 + states + len(model.prior)))
    table[cells["state"], cells["column"]] = cells["n"]
    model.update(table[:, 1], table[:, 2:2 + states], table[:, 2 + states:])
    return float(table[:, 0].sum())


def train(df: DataFrame, text: str = "text", states: int = STATES, sample: int = 1500, longest: int = 4000,
          rounds: int = 25, least_rise: float = 1e-4) -> LanguageModel:
    """Count all words of `df` and fit the states.

    `rounds` of Baum-Welch over `sample` stretches of at most `longest` characters give the starting values. Rounds over
    every text follow until one raises the log likelihood by no more than `least_rise` of its size. A null text
    counts as an empty one. An empty table gives a model that knows no word.
    """
    df = df.select(F.coalesce(text, F.lit("")).alias("text"))
    counts = stored(df.mapInArrow(_count, "key long, ending short, n long")
                    .groupBy("key").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    ends = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    by_ending = np.zeros((ENDINGS, 2), np.int64)
    by_ending[ends["ending"]] = ends[["n", "words"]]
    total, words = (int(x) for x in by_ending.sum(axis=0))
    common = counts.where(F.col("n") >= total * COMMON).toPandas()
    vocabulary = Vocabulary(common["key"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64),
                            common["ending"].to_numpy(np.int64), total, words, df.count(), by_ending)
    model = Model(vocabulary.class_counts, states)
    column = pa.array(sample_texts(df, F.col("text"), sample, longest=longest).toPandas()["txt"], pa.string())
    found = tokens(column)
    classes, size = sequences(vocabulary.look_up(found)[0], found.doc, len(column))
    for _ in range(rounds if len(column) else 0):
        expected = model.blank_counts()
        model.run(classes, size, expected)
        model.update(*expected)

    texts = stored(_classes(df, vocabulary), "word-classes")
    before, now = -np.inf, _round(texts, model)
    while now - before > least_rise * abs(now):
        before, now = now, _round(texts, model)
    return LanguageModel(vocabulary, model, counts)


def score(df: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `df`: `doc_id`, token counts and log10 likelihoods of the whole text.

    `n_tokens` counts words and one end, `n_known` those that training texts hold. `base_score` takes
    tokens as independent, with one added to each count and one unknown word; `score` is the model's.
    Null texts are empty: an end alone. Words that are not common meet their counts in a join, so no
    task holds the vocabulary.
    """
    shared = df.sparkSession.sparkContext.broadcast((model.vocabulary, model.states))
    texts = df.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, states = shared.value
        log_mass, floor = np.log10(known.mass), np.log10(known.total + known.words + 1)
        end_count = known.class_counts[0]
        for batch in sliced(batches, "text"):
            found, n = tokens(batch.column(2)), batch.num_rows
            classes, count = known.look_up(found)
            sequence, size = sequences(classes, found.doc, n)
            common, ends = count >= 0, classes >= known.first_ending
            add = np.where(common, np.log10(np.maximum(count, 0) + 1.0), 0.0)
            base = np.bincount(found.doc, add, n) + np.log10(end_count + 1) - size * floor
            inside = np.where(ends, add - log_mass[np.where(ends, found.ending, 0)], 0.0)
            full = states.run(sequence, size) / np.log(10) + np.bincount(found.doc, inside, n)
            hits = np.bincount(found.doc, common, n).astype(np.int64) + (end_count > 0)
            rare = np.flatnonzero(~common)
            rare = rare[np.lexsort((found.key[rare], found.doc[rare]))]
            doc, key = found.doc[rare], found.key[rare]
            new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])][:len(doc)])
            times = np.diff(np.r_[new, len(doc)])
            row = pa.array(np.r_[np.arange(n), doc[new]])
            blank = pa.nulls(len(new))
            part = lambda x: pa.concat_arrays([pa.array(x), blank.cast(pa.array(x).type)])
            own = batch.column(1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(np.r_[own, key[new].view(np.int64)]),
                 pa.array(np.r_[np.zeros(n, np.int32), times.astype(np.int32)]), part(size), part(hits), part(base), part(full)],
                names=["id", "hash", "key", "times", "n_tokens", "n_known", "base_score", "score"])

    rows = texts.mapInArrow(run, f"id {id_type}, hash long, key long, times int, n_tokens long, n_known long, "
                                 "base_score double, score double")
    more = F.sum(F.when(F.col("n").isNotNull(), F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0))
    copies = F.count("n_tokens")
    whole = rows.join(model.counts.select("key", "n"), "key", "left").groupBy("id", "hash").agg(
        copies.alias("copies"), F.max("n_tokens").alias("n_tokens"), F.max("n_known").alias("n_known"),
        F.max("base_score").alias("base_score"), F.max("score").alias("score"), more.alias("more"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("hits"))
    more = F.col("more") / F.col("copies")
    return whole.select(
        F.col("id").alias(doc_id), "n_tokens", (F.col("n_known") + F.col("hits") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
