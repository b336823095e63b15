"""Toxicity by the votes of the nearest labelled examples in exact TF-IDF cosine.

Terms are all words and word beginnings of the labelled examples; those commoner in toxic ones weigh more.
An inverted index keeps each term's examples in blocks with the largest weight in every block. Documents visit
blocks by their upper bounds and leave out those that can't hold a nearer example. The neighbours vote with their
similarity, each for as many labelled documents as it was drawn from, which keeps scores calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.sampling import choose, texts_of
from matchday.llm.words import mix, sliced, split_words

STEMS = (4, 5, 6)
BLOCK = 256
#: Terms that stand in many examples have a row of a matrix each, at most this many.
ROWS = 4096
#: Documents are compared together while they have no more terms than this in all.
GROUP_TERMS = 1 << 16
NEIGHBOURS = 15
EVIDENCE = T.ArrayType(T.StructType([T.StructField("example", T.LongType()), T.StructField("similarity", T.DoubleType()),
                                     T.StructField("toxic", T.BooleanType())]))


def terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document numbers and keys of all words and of the first bytes of longer words."""
    for w in split_words(column):
        docs, keys, size = [w.doc], [w.key], w.end - w.start
        begin = np.zeros(len(w.key), np.uint64)
        for k in range(max(STEMS)):
            begin |= w.data[np.minimum(w.start + k, len(w.data) - 1)].astype(np.uint64) << np.uint64(8 * k) \
                if len(w.data) else begin
            if k + 1 in STEMS:
                longer = size > k + 1
                docs.append(w.doc[longer])
                keys.append(mix(begin[longer] + np.uint64((k + 1) << 56)))
        yield np.concatenate(docs), np.concatenate(keys)


def ties(docs: np.ndarray, terms: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Weight of each of `size` terms: 1, and more the less luck explains how much commoner it is in toxic examples.

    `docs` and `terms` are the distinct pairs of example and term. What is added is twice the log likelihood ratio.
    """
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-9, 1 - 1e-9)
    total, bad = np.bincount(terms, minlength=size), np.bincount(terms[toxic[docs]], minlength=size)
    good, even = total - bad, np.maximum(total, 1)
    gain = 2 * (bad * np.log(np.maximum(bad, 1e-9) / (even * share))
                + good * np.log(np.maximum(good, 1e-9) / (even * (1 - share))))
    return 1 + np.where(bad > share * total, gain, 0)


class Index:
    """Block-max inverted index of examples."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.worth, self.matrix = keys, np.ones(len(keys)), None
        # Keys are hashes, so their first bits nearly name their place; about four starts for each key.
        bits = max(len(keys), 1).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.ended = np.append(keys, np.uint64(2 ** 64 - 1))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `keys` are terms of the index, and the terms of these."""
        at = self.starts[keys >> self.shift]
        behind = np.flatnonzero(self.ended[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.ended[at[behind]] < keys[behind]]
        hit = (self.ended[at] == keys) & (at < len(self.keys))
        return hit, at[hit].astype(np.int64)

    def counts(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Document number, term and how often it stands there, for all terms of the index, a chunk of texts at a time."""
        for docs, keys in terms(column):
            if not len(self.keys) or not len(keys):
                continue
            hit, term = self.find(keys)
            pairs, count = np.unique(docs[hit] * len(self.keys) + term, return_counts=True)
            yield pairs // len(self.keys), pairs % len(self.keys), count

    def vectors(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Document number, terms and unit weights of every text that has terms of the index."""
        for doc, term, count in self.counts(column):
            weight = (1 + np.log(count)) * self.worth[term]
            cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else []
            for a, b in zip(cuts, [*cuts[1:], len(doc)]):
                yield int(doc[a]), term[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum())

    def build(self, column: pa.Array, toxic: np.ndarray, votes: np.ndarray, names: np.ndarray) -> None:
        """Index the examples; `votes` is how many labelled documents each stands for."""
        found = list(self.vectors(column))
        term = np.concatenate([np.zeros(0, np.int64), *(t for _, t, _ in found)])
        weight = np.concatenate([np.zeros(0), *(w for _, _, w in found)])
        example = np.repeat(np.arange(len(found)), [len(t) for _, t, _ in found])
        order = np.lexsort((example, term))
        self.example, self.weight = example[order].astype(np.int32), weight[order].astype(np.float32)
        self.edges = np.searchsorted(term[order], np.arange(len(self.keys) + 1))
        rows = np.array([d for d, _, _ in found], dtype=np.int64)
        self.toxic, self.votes, self.names = toxic[rows], votes[rows], names[rows]
        plain = np.ones(len(toxic), bool)
        plain[rows] = False
        share = votes[toxic].sum() / max(votes.sum(), 1)
        self.plain = float((votes[plain & toxic].sum() + share) / (votes[plain].sum() + 1))

    def _lay_out(self) -> None:
        """Put the examples of the commonest terms into a matrix for each block, and their largest weights into `peaks`."""
        size = np.diff(self.edges)
        common = np.argsort(-size, kind="stable")[:ROWS]
        common = common[size[common] > len(self.toxic) // 64]
        self.row = np.full(len(self.keys), -1)
        self.row[common] = np.arange(len(common))
        at = np.repeat(self.row, size)
        matrix = np.zeros((-(-len(self.toxic) // BLOCK), len(common), BLOCK), np.float32)
        matrix[self.example[at >= 0] // BLOCK, at[at >= 0], self.example[at >= 0] % BLOCK] = self.weight[at >= 0]
        self.matrix, self.peaks = matrix, matrix.max(axis=2).T

    def search(self, found: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the terms and weights of each document, the `k` examples with the largest cosine above 0, and the
        cosines; ties by example number."""
        if self.matrix is None:
            self._lay_out()
        n, blocks = len(found), len(self.matrix)
        doc = np.repeat(np.arange(n), [len(t) for t, _ in found])
        term, weight = (np.concatenate(x) for x in zip(*found))
        row = self.row[term]
        common, rare = row >= 0, row < 0
        given = np.zeros((n, self.matrix.shape[1]), np.float32)
        given[doc[common], row[common]] = weight[common]
        start, size = self.edges[term[rare]], self.edges[term[rare] + 1] - self.edges[term[rare]]
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        rest = np.bincount(np.repeat(doc[rare], size) * blocks * BLOCK + self.example[at],
                           np.repeat(weight[rare], size) * self.weight[at], n * blocks * BLOCK).reshape(n, blocks, BLOCK)
        bound = (given @ self.peaks + rest.max(axis=2)) * (1 + 1e-5)
        best, score = np.full((n, k), len(self.toxic)), np.zeros((n, k))
        for block in np.argsort(-bound.sum(axis=0), kind="stable"):
            still = np.flatnonzero((bound[:, block] > 0) & (bound[:, block] >= score[:, -1]))
            near = np.concatenate([score[still], given[still] @ self.matrix[block] + rest[still, block]], axis=1)
            name = np.concatenate([best[still], np.tile(np.arange(BLOCK) + block * BLOCK, (len(still), 1))], axis=1)
            # Only examples that reach a document's k-th cosine have to be sorted.
            least = np.partition(near, -k, axis=1)[:, -k:][:, :1]
            row, at = np.nonzero((near >= least) & (near > 0))
            name, near = name[row, at], near[row, at]
            order = np.lexsort((name, -near, row))
            place = np.arange(len(row)) - np.searchsorted(row, row)
            order, row, place = order[place < k], row[place < k], place[place < k]
            best[still[row], place], score[still[row], place] = name[order], near[order]
        for own, near in zip(best, score):
            yield own[near > 0], near[near > 0]

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """What `search` finds for one document."""
        return next(self.search([(term, weight)], k))

    def vote(self, best: np.ndarray, score: np.ndarray) -> float:
        """Share of the neighbours' votes for toxic; examples without terms add one faint vote."""
        weight = score * self.votes[best]
        faint = 0.05 * self.votes[best].mean()
        return float((weight[self.toxic[best]].sum() + faint * self.plain) / (weight.sum() + faint))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
          per_label: int = 2000, longest: int = 20_000) -> Index:
    """Index at most `per_label` distinct labelled texts of each label.

    `labels` holds `key` and `toxic` (0 or 1). Of texts of over `longest` characters a stretch of that length is an example.
    How many documents hold a term is counted over all of `documents`.
    """
    marked = (documents.select(key, F.xxhash64(text).alias("h")).where(F.col(text).isNotNull())
              .join(labels.where(F.col(toxic).isNotNull()).select(key, (F.col(toxic) == 1).alias("grp")), key)
              .select("grp", "h"))
    size = {r["grp"]: r["count"] for r in marked.groupBy("grp").count().collect()}
    rows = texts_of(documents, F.col(text), choose(marked, per_label), longest).toPandas()
    bad = rows["grp"].to_numpy(dtype=bool)
    column = pa.array(rows["txt"], pa.string())
    index = Index(np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(k) for _, k in terms(column))])))
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = np.zeros(len(shared.value.keys), np.int64), 0
        for batch in sliced(batches, text):
            total += batch.num_rows
            for _, term, _ in shared.value.counts(batch.column(0)):
                own += np.bincount(term, minlength=len(own))
        some = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(own[some], total))],
                                         names=["term", "docs"])

    holders = (documents.select(text).mapInArrow(count, "term long, docs long").groupBy("term")
               .agg(F.sum("docs").alias("docs")).toPandas())
    every = np.zeros(len(index.keys) + 1)
    every[holders["term"]] = holders["docs"]
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64)), *((d, t) for d, t, _ in index.counts(column))]
    index.worth = ((np.log((every[-1] + 1) / (every[:-1] + 1)) + 1)
                   * ties(*(np.concatenate(x) for x in zip(*pairs)), bad, len(index.keys)))
    each = {g: size[g] / max((bad == g).sum(), 1) for g in size}
    index.build(column, bad, np.array([each[g] for g in bad]), rows["h"].to_numpy(dtype=np.int64))
    return index


def _grouped(vectors: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[list[int], list]]:
    """Documents in groups with a bounded number of terms; one with more is a group by itself."""
    docs, found, size = [], [], 0
    for doc, term, weight in vectors:
        if docs and size + len(term) > GROUP_TERMS:
            yield docs, found
            docs, found, size = [], [], 0
        docs.append(doc)
        found.append((term, weight))
        size += len(term)
        if len(docs) == 256:
            yield docs, found
            docs, found, size = [], [], 0
    if docs:
        yield docs, found


def score(df: DataFrame, index: Index, text: str = "text", neighbours: int = NEIGHBOURS) -> DataFrame:
    """Add `score`, the chance that a whole text is toxic, and `evidence`, its nearest examples.

    An example is named by the xxhash64 of its text. Texts without a term of any example, null and empty ones
    included, get the share of toxic among examples without terms, and no evidence. Columns with these names are replaced.
    """
    df = df.drop("score", "evidence")
    shared = df.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in sliced(batches, text):
            found = np.full(batch.num_rows, known.plain)
            evidence: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for docs, vectors in _grouped(known.vectors(batch.column(batch.schema.get_field_index(text)))):
                for doc, (best, near) in zip(docs, known.search(vectors, neighbours)):
                    if len(best):
                        found[doc] = known.vote(best, near)
                        evidence[doc] = [{"example": e, "similarity": s, "toxic": t} for e, s, t in zip(
                            known.names[best].tolist(), near.tolist(), known.toxic[best].tolist())]
            kind = pa.list_(pa.struct([("example", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(evidence, kind)],
                                             names=[*batch.schema.names, "score", "evidence"])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType()),
                                            T.StructField("evidence", EVIDENCE)]))
