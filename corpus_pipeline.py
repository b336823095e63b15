"""Prepares the stored documents for training: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import bpe, language, line_runs, near_duplicates
from matchday.llm.queries import read, with_contamination
from matchday.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; where no document names its language, all others stay unidentified."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    marked = language.identify(docs, model)
    return marked.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus, and drop documents of which nothing is left."""
    cut = line_runs.remove_repeated_runs(docs)
    left = (F.size("removed_runs") == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    marked = with_contamination(docs, read(spark, sf_dir, "benchmark"))
    return marked.where(~F.col("contaminated")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, and the text they decode to."""
    spec = bpe.read_vocabulary()
    # Encoding is finished before decoding begins, so a task never needs two Python workers at a time.
    ids = stored(bpe.encode(docs.select("doc_id", "lang", "source", "text"), spec).drop("text"), "corpus-ids")
    return bpe.decode(ids, spec).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
