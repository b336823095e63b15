"""Phrases whose words stand together more often than their parts explain.

Counting works as estimators of n-gram language models do on disk: streams of counts, one sorted by the
first words and one by the last, are read side by side, so that a phrase meets the counts of the parts
before and after each cut, and of the longer phrases that extend it. The streams are Spark tables and the
reading side by side is a sort-merge join, which builds no hash table of phrases.

A phrase of three words or more is counted only if both phrases that are a word shorter may be frequent;
no other can be.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.storage import stored
from matchday.llm.words import mix, sliced, split_words

#: Bytes that end a piece of text; phrases don't reach across them.
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD = ~PIECE_END
WORD[[0x20, 0x09]] = False

SPACE = pa.scalar(" ", pa.large_string())
NO_LANGUAGE = "und"
BUCKETS = 64
#: Length of the filter of frequent phrases that tasks get: 16 MB.
FILTER_BITS = 1 << 27


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of `data` from `start` to `end`, which are in order."""
    offsets = np.empty(2 * len(start) + 1, dtype=np.int64)
    offsets[:-1:2], offsets[1::2], offsets[-1] = start, end, end[-1]
    both = pa.LargeStringArray.from_buffers(2 * len(start), pa.py_buffer(offsets), pa.py_buffer(data))
    return both.take(pa.array(np.arange(0, 2 * len(start), 2)))


def _language_key(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())


def _places(begin: np.ndarray, size: int, word: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Bit of the filter for each phrase of `size` words from the hashes `word[begin]` on."""
    h = seed
    for k in range(size):
        h = mix(h * np.uint64(31) + word[begin + k])
    return h % np.uint64(FILTER_BITS)


def _phrases(batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...], known: bytes | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of a megabyte of text at a time, of each of the `sizes`.

    Size 0 counts all words as one empty phrase. With the filter `known`, a phrase is left out if one of
    the two phrases that are a word shorter isn't in it.
    """
    known = None if known is None else np.frombuffer(known, dtype=np.uint64)
    inside = lambda place: (known[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
    for batch in sliced(batches, "text"):
        lang = batch.column(0).dictionary_encode()
        names, code = lang.dictionary.cast(pa.large_string()), lang.indices.to_numpy()
        seeds = np.array([_language_key(name) for name in names.to_pylist()], dtype=np.uint64)
        for w in split_words(batch.column(1), WORD):
            if not len(w.start):
                continue
            seed = seeds[code[w.doc]]
            _, at, word = np.unique(mix(w.key ^ seed), return_index=True, return_inverse=True)
            order = np.argsort(at)
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            word, at = rank[word], at[order]
            texts = _texts(w.data, w.start[at], w.end[at])
            breaks = np.concatenate([[0], np.cumsum(PIECE_END[w.data])])
            follows = (breaks[w.start[1:]] == breaks[w.end[:-1]]) & (w.doc[1:] == w.doc[:-1])
            for size in sizes:
                if size == 0:
                    first, n = np.unique(code[w.doc], return_index=True, return_counts=True)[1:]
                else:
                    begin = np.arange(max(len(word) - size + 1, 0))
                    for k in range(size - 1):
                        begin = begin[follows[begin + k]]
                    if known is not None:
                        for k in (0, 1):
                            begin = begin[inside(_places(begin + k, size - 1, w.key, seed[begin]))]
                    phrase = word[begin]
                    for k in range(1, size):
                        phrase = np.unique(phrase * len(at) + word[begin + k], return_inverse=True)[1]
                    first, n = np.unique(phrase, return_index=True, return_counts=True)[1:]
                    first = begin[first]
                if not len(first):
                    continue
                part = [texts.take(pa.array(word[first + k])) for k in range(size)]
                joined = pc.binary_join_element_wise(*part, SPACE) if part else pa.array([""] * len(first), pa.large_string())
                yield pa.RecordBatch.from_arrays([names.take(pa.array(code[w.doc[first]])), joined, pa.array(n, pa.int64())],
                                                 ["lang", "phrase", "n"])


def _counted(docs: DataFrame, sizes: tuple[int, ...], least: int, known: bytes | None = None) -> DataFrame:
    """`lang`, `phrase`, its number of `words` and count `a`, of those that occur at least `least` times."""
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(known)
    counts = rows.mapInArrow(lambda batches: _phrases(batches, sizes, shared.value), "lang string, phrase string, n long")
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return (counts.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
            .select("lang", "phrase", words.alias("words"), "a"))


def _marked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Places of the filter, 64 bits each, in which phrases of `size` words have their bits."""
    for batch in batches:
        seed = np.array([_language_key(name) for name in batch.column(0).to_pylist()], dtype=np.uint64)
        for w in split_words(batch.column(1), WORD):
            begin = np.arange(0, len(w.start), size)
            place = _places(begin, size, w.key, seed[w.doc[begin]])
            bit = (np.uint64(1) << (place & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int64)), pa.array(bit)], ["place", "bit"])


def phrase_filter(phrases: DataFrame, size: int) -> bytes:
    """A Bloom filter of the phrases of `size` words: it has all of them, and few others while they are few.

    Its length is fixed. The more phrases there are, the less it keeps out, which costs time but no results.
    """
    marks = phrases.select("lang", "phrase").mapInArrow(lambda batches: _marked(batches, size), "place long, bit long")
    marks = marks.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    known = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    known[marks["place"].to_numpy()] = marks["bits"].to_numpy()
    return known.tobytes()


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """All phrases of up to `longest` words that stand in `docs` at least `least` times, with their counts.

    Counts are for each `lang`, null being `und`. The phrase of no words counts all words.
    """
    level = found = stored(_counted(docs, (0, 1, 2), least), "phrases-2")
    for size in range(3, longest + 1):
        known = phrase_filter(level.where(F.col("words") == size - 1), size - 1)
        level = stored(_counted(docs, (size,), least, known), f"phrases-{size}")
        found = found.unionByName(level)
    return found


def _part(first: Column, length: Column) -> Column:
    """Words of a phrase from the one numbered `first` (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def cut_scores(phrases: DataFrame) -> DataFrame:
    """Counts `l` and `r` of both sides of each phrase's weakest cut, and the cut's `score`.

    The score is a million times the squared count over the product of both sides' counts, rounded down. Of equally weak cuts
    the first counts. Arithmetic is exact for counts of up to 15 digits.
    """
    cuts = phrases.where(F.col("words") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", _part(F.lit(1), F.col("k")).alias("before"),
                       _part(F.col("k") + 1, F.col("words")).alias("after"))
    for part, name in (("before", "l"), ("after", "r")):
        stream = phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
        cuts = cuts.join(stream.hint("merge"), ["lang", part])
    score = F.expr("cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))"
                   " div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def without_parts(scored: DataFrame, percent: int = 50) -> DataFrame:
    """Drop phrases inside a longer one that has at least `percent` of their count."""
    start = F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))
    inner = (scored.where(F.col("words") > 2).select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .select("*", start.alias("start")).select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), "a"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("extended"))
    kept = F.col("extended").isNull() | (100 * F.col("extended") < percent * F.col("a"))
    return scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(kept).drop("extended")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language by score, with their counts and the number `n` of all words.

    Phrases have two to `longest` words and stand in one piece of text, without punctuation or line ends
    inside. Words are separated by spaces and tabs; A-Z count as a-z. Null texts are empty, repeated rows
    count each time, and no documents give no rows. Ties go to the larger count, then to byte order.
    """
    phrases = frequent_phrases(docs, longest, least)
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = without_parts(cut_scores(phrases)).withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS)))
    for parts in (["lang", "bucket"], ["lang"]):
        order = Window.partitionBy(*parts).orderBy(*best)
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = phrases.where(F.col("words") == 0).select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
