"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every position a probability for
each language; a document's probabilities are the mean over its positions. It is trained here by
backpropagation through time. A word's labels depend on nothing outside it, so each distinct word of
a batch goes through the network once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.sampling import sample_texts
from matchday.llm.words import LETTERS, sliced, split_words

#: Bytes of text whose words are labelled together; their tables and states take many times as much.
SLICE_BYTES = 1 << 20
UNKNOWN = "und"
PIECE = 24
GATES = 3


def word_table(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts: document and word number of each word, and the words' keys and bytes."""
    for w in split_words(column, LETTERS, PIECE):
        keys, at, word = np.unique(w.key, return_index=True, return_inverse=True)
        place = w.start[at][:, None] + np.arange(PIECE)
        table = np.where(place < w.end[at][:, None], w.data[np.minimum(place, len(w.data) - 1)], 0) if len(at) else \
            np.zeros((0, PIECE), np.uint8)
        yield w.doc, word, keys, table.astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteReader:
    """One direction of the network: a gated recurrent unit whose input is one byte a step."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.weights = [rng.normal(0, 0.3, (256, GATES * hidden)).astype(np.float32),
                        rng.normal(0, hidden ** -0.5, (hidden, GATES * hidden)).astype(np.float32)]

    def read(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte of `text` (words, length); `trace` gets what `learn` needs."""
        by_byte, by_state = self.weights
        n, h = self.hidden, np.zeros((len(text), self.hidden), np.float32)
        out = np.empty((text.shape[1], len(text), n), np.float32)
        for t in range(text.shape[1]):
            given, kept = by_byte[text[:, t]], h @ by_state
            gates = _sigmoid(given[:, :2 * n] + kept[:, :2 * n])
            hold, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(given[:, 2 * n:] + reset * kept[:, 2 * n:])
            if trace is not None:
                trace.append((h, hold, reset, fresh, kept[:, 2 * n:]))
            h = out[t] = fresh + hold * (h - fresh)
        return out

    def learn(self, text: np.ndarray, trace: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight tables, given the loss's slope at every state."""
        n, later = self.hidden, np.zeros_like(slope[0])
        by_byte, by_state = (np.zeros_like(w) for w in self.weights)
        for t in reversed(range(text.shape[1])):
            before, hold, reset, fresh, kept = trace[t]
            d = slope[t] + later
            d_fresh = d * (1 - hold) * (1 - fresh * fresh)
            d_hold = d * (before - fresh) * hold * (1 - hold)
            d_reset = d_fresh * kept * reset * (1 - reset)
            d_state = np.concatenate([d_hold, d_reset, d_fresh * reset], axis=1)
            by_state += before.T @ d_state
            later = d * hold + d_state @ self.weights[1].T
            np.add.at(by_byte, text[:, t], np.concatenate([d_hold, d_reset, d_fresh], axis=1))
        return [by_byte, by_state]


class LanguageModel:
    """Labels every byte position of a word with probabilities of the learned languages."""

    def __init__(self, languages: list[Any], hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = ByteReader(hidden, rng), ByteReader(hidden, rng)
        self.top = [np.zeros((2 * hidden, len(languages)), np.float32), np.zeros(len(languages), np.float32)]

    def label(self, text: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (length, words, languages) and the states that they come from."""
        ahead, back = traces or (None, None)
        state = np.concatenate([self.ahead.read(text, ahead), self.back.read(text[:, ::-1], back)[::-1]], axis=2)
        score = state @ self.top[0] + self.top[1]
        score = np.exp(score - score.max(axis=2, keepdims=True))
        return score / score.sum(axis=2, keepdims=True), state

    def pooled(self, table: np.ndarray, block: int = 2048) -> np.ndarray:
        """For each word, the sum of its positions' probabilities."""
        size = np.count_nonzero(table, axis=1)
        out = np.zeros((len(table), len(self.languages)))
        for length in np.unique(size[size > 0]) if self.languages else []:
            rows = np.flatnonzero(size == length)
            for k in range(0, len(rows), block):
                some = rows[k:k + block]
                out[some] = self.label(table[some, :length])[0].sum(axis=0)
        return out

    def gradients(self, text: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean cross-entropy over all positions, in the order of `parameters`."""
        traces: tuple[list, list] = ([], [])
        chance, state = self.label(text, traces)
        chance[:, np.arange(len(text)), answer] -= 1
        chance /= chance.shape[0] * chance.shape[1]
        n, slope = self.ahead.hidden, chance @ self.top[0].T
        return [*self.ahead.learn(text, traces[0], slope[:, :, :n]),
                *self.back.learn(text[:, ::-1], traces[1], slope[::-1, :, n:]),
                np.einsum("tbh,tbc->hc", state, chance, optimize=True), chance.sum(axis=(0, 1))]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.ahead.weights, *self.back.weights, *self.top]

    def fit(self, words: np.ndarray, answer: np.ndarray, steps: int = 500, batch: int = 512,
            rate: float = 0.01, seed: int = 7) -> LanguageModel:
        """Train with Adam on words drawn at random; each step takes words of one length."""
        rng, size = np.random.default_rng(seed), np.count_nonzero(words, axis=1)
        groups = [np.flatnonzero(size == n) for n in range(1, words.shape[1] + 1)]
        share = np.array([len(g) for g in groups]) / max(len(words), 1)
        mean = [np.zeros_like(p) for p in self.parameters]
        square = [np.zeros_like(p) for p in self.parameters]
        for step in range(1, steps + 1 if len(words) else 1):
            rows = rng.choice(groups[rng.choice(len(groups), p=share)], batch)
            pace = rate * min(1.0, 2 * (1 - (step - 1) / steps))
            found = self.gradients(words[rows, :size[rows[0]]], answer[rows])
            for p, g, m, v in zip(self.parameters, found, mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 200,
          longest: int = 1500) -> LanguageModel:
    """Fit a model on at most `texts_per_language` stretches of `longest` characters for each language.

    Rows with a null text or language teach nothing. Without any row the model knows no language.
    """
    rows = sample_texts(labelled, F.col(text), texts_per_language, F.col(lang), longest).toPandas()
    languages = sorted(rows["grp"].unique())
    answers = np.searchsorted(languages, rows["grp"]) if languages else np.zeros(0, int)
    words, answer = [np.zeros((0, PIECE), np.uint8)], [np.zeros(0, int)]
    for doc, word, _, table in word_table(pa.array(rows["txt"], pa.string())):
        words.append(table[word])
        answer.append(answers[doc])
    return LanguageModel(languages).fit(np.concatenate(words), np.concatenate(answer))


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the most likely language of each whole text and its probability.

    Texts that are null or hold no letter get `und` and 0, and so does every text if the model knows
    no language. Ties go to the first language in sorted order. Columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop("lang_pred", "score")
    lettered = "_has_letter"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in sliced(batches, text, SLICE_BYTES):
            docs, words, keys, tables, count = [], [], [np.zeros(0, np.uint64)], [np.zeros((0, PIECE), np.uint8)], 0
            for doc, word, key, table in word_table(batch.column(batch.schema.get_field_index(text))):
                docs.append(doc)
                words.append(word + count)
                keys.append(key)
                tables.append(table)
                count += len(key)
            _, at, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            each = known.pooled(np.concatenate(tables)[at])
            total = np.zeros((batch.num_rows, len(known.languages)))
            for doc, word in zip(docs, words):
                for k in range(total.shape[1]):
                    total[:, k] += np.bincount(doc, each[same[word], k], minlength=batch.num_rows)
            best = total.argmax(axis=1) if known.languages else np.zeros(batch.num_rows, int)
            mass = total.sum(axis=1)
            sure = np.divide(total.max(axis=1, initial=0), mass, out=np.zeros(len(mass)), where=mass > 0)
            has = batch.column(batch.schema.get_field_index(lettered)).to_numpy(zero_copy_only=False) & (mass > 0)
            names = [known.languages[b] if h else UNKNOWN for b, h in zip(best, has)]
            keep = [c for c in range(batch.num_columns) if batch.schema.names[c] != lettered]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(np.where(has, sure, 0.0))],
                names=[*(batch.schema.names[c] for c in keep), "lang_pred", "score"])

    schema = T.StructType([*df.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return df.withColumn(lettered, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)
