"""Corpus operators applied to whole stored tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (benchmark_overlap, bpe, collocations, hidden_markov, language, line_runs, main_text,
                          near_duplicates, nearest, secrets, toxicity, warc)
from matchday.session import scratch_dir
from matchday.sources.tables import table_path

TOXIC_FROM = 0.3
CONTAMINATED_SHARE = 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from; null ids don't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from three quarters of the labelled ones."""
    docs, labels = (read(spark, data_dir, t) for t in ("documents", "labels"))
    index = toxicity.train(docs, labels.where(~held_out(4, 2)))
    return toxicity.score(docs.select("doc_id", "text"), index).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of those that name theirs."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out(3, 1)))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log likelihood of each document under a model of six sevenths of them, beside a word-count baseline."""
    docs = read(spark, data_dir, "documents")
    model = hidden_markov.train(docs.where(~held_out(7, 2)))
    return hidden_markov.score(docs, model).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by id."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of each document, named by its smallest document id."""
    return near_duplicates.classes(read(spark, data_dir, "documents")).select("doc_id", "class_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    spec = bpe.read_vocabulary()
    ids = bpe.encode(read(spark, data_dir, "documents").select("doc_id", "text"), spec).drop("text")
    return bpe.decode(ids, spec).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of whole lines that stand earlier in the corpus."""
    return line_runs.remove_repeated_runs(read(spark, data_dir, "documents").select("doc_id", "text"))


def with_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add what `find_overlaps` finds, `n_hit` words and whether they are a twentieth of the text or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (benchmark_overlap.find_overlaps(docs, benchmark).withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs, benchmark = (read(spark, data_dir, t) for t in ("documents", "benchmark"))
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = main_text.extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of credentials in each document."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.BASE), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages say about each page: its payload, and which page it repeats."""
    path = scratch_dir(spark, "web-archive")
    warc.write_archive(read(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)
    revisit = F.col("record_type") == "revisit"
    digest = F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(warc.payload_digest(F.col("payload")))
    size = F.when(~revisit, F.octet_length("payload").cast("long"))
    # Payloads are needed no longer, so only what the metadata records note moves between tasks.
    records = warc.read_archive(spark, path).select(
        "record_id", "record_type", "concurrent_to", digest.alias("digest"), size.alias("size"),
        F.when(F.col("record_type") == "metadata", F.col("payload")).alias("payload"))
    noted = lambda name: warc.note(F.col("metadata"), name).cast("long")
    return warc.captures(records).select(
        noted("id").alias("page_id"), F.coalesce("response.size", noted("payload-length")).alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), "response.record_type", noted("refers-to-id").alias("refers_to"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two and three words that are most typical of each language's documents."""
    return collocations.collocations(read(spark, data_dir, "documents"))
