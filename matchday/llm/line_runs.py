"""Removal of passages that already stand earlier in the corpus, found by winnowing over line hashes.

A window is a shortest run of lines that holds at least `min_words` words. Its fingerprint is its
smallest line hash, extended over the run both ways from there to the window's ends. Windows are taken
forward from every line and backward from every line, so each passage of whole lines with that many
words contains one, and all windows inside a passage together cover its every line. A window that
stands earlier in the corpus goes; overlapping windows merge into one removed run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import stored

MIN_WORDS = 50
_SPACE = " \t\r"


def _windows(lines: Column, min_words: int, ahead: bool) -> Column:
    """The window that starts (or, backward, ends) at each line, as an array of structs."""
    size = F.size(lines)

    def window(k: Column) -> Column:
        near = (F.slice(lines, k, F.lit(min_words)) if ahead else
                F.reverse(F.slice(lines, F.greatest(k - min_words + 1, F.lit(1)), F.least(k, F.lit(min_words)))))
        empty = F.struct(F.lit(0).alias("words"), F.lit(2 ** 63 - 1).cast("long").alias("low"),
                         F.lit(1 if ahead else 2).cast("long").alias("run"), F.lit(0).alias("end"))
        return F.struct(k.alias("k"), F.aggregate(near, empty, lambda a, x: F.when(
            a["words"] >= min_words, a).otherwise(F.struct(
                (a["words"] + x["words"]).alias("words"), F.least(a["low"], x["hash"]).alias("low"),
                F.xxhash64(a["run"], x["hash"]).alias("run"), x["at"].alias("end")))).alias("w"))

    found = F.transform(F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>")), window)
    return F.transform(F.filter(found, lambda x: x["w"]["words"] >= min_words), lambda x: F.struct(
        x["w"]["low"].alias("low"), x["w"]["run"].alias("run"),
        F.least(F.element_at(lines, x["k"])["at"], x["w"]["end"]).alias("first"),
        F.greatest(F.element_at(lines, x["k"])["at"], x["w"]["end"]).alias("last")))


def _merged(runs: Column) -> Column:
    """Sorted runs with overlapping and adjacent ones joined."""
    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        return F.when(F.size(done) == 0, F.array(run)).when(
            run["first"] <= last["last"] + 1, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))
        ).otherwise(F.concat(done, F.array(run)))
    return F.aggregate(F.array_sort(runs), F.array().cast("array<struct<first:int,last:int>>"), add)


def remove_repeated_runs(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every run of lines with `min_words` or more words that stands earlier in the corpus.

    Earlier means in a document with a smaller id (of equal ids, with the smaller text hash; null ids
    come first) or further up in the same document. The text is replaced by what is left, and `removed_runs` gives the
    removed line numbers (from 0, ends included). Lines are equal if they are without white space at
    either end. Blank lines don't count. Rows with the same id and text are one document and stay
    alike. Null and shorter texts stay as they are. A column already called `removed_runs` is replaced.
    """
    df = df.drop("removed_runs").withColumn("_hash", F.xxhash64(text))
    line = F.split(F.col(text), "\n")
    lines = F.filter(F.transform(line, lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(F.btrim(x, F.lit(_SPACE))).alias("hash"),
        F.regexp_count(x, F.lit(r"[^ \t-\r]+")).alias("words"))), lambda x: x["words"] > 0)
    windows = stored(
        df.where(F.length(text) >= 2 * min_words - 1)
        .select(F.col(doc_id).alias("id"), F.col("_hash").alias("hash"), lines.alias("lines"))
        .select("id", "hash", F.explode(F.array_distinct(F.concat(
            _windows(F.col("lines"), min_words, True), _windows(F.col("lines"), min_words, False)))).alias("w"))
        .select("id", "hash", "w.*"), "line-windows")
    place = F.struct("id", "hash", "first", "last")
    earliest = (windows.groupBy("low", "run").agg(F.min(place).alias("seen"), F.max(place).alias("latest"))
                .where(F.col("seen") != F.col("latest")).select("low", "run", "seen"))
    elsewhere = ~(F.col("id").eqNullSafe(F.col("seen.id")) & (F.col("hash") == F.col("seen.hash")))
    repeated = (windows.join(earliest, ["low", "run"])
                .where(elsewhere | (F.col("first") > F.col("seen.last")))
                .groupBy("id", "hash").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
                .select("id", "hash", _merged(F.col("runs")).alias("removed_runs")))
    marked = df.join(repeated, df[doc_id].eqNullSafe(repeated["id"]) & (df["_hash"] == repeated["hash"]), "left")
    kept = F.array_join(F.filter(line, lambda x, i: ~F.exists(
        "removed_runs", lambda r: i.between(r["first"], r["last"]))), "\n")
    return marked.select(
        *(F.when(F.col("removed_runs").isNull(), df[c]).otherwise(kept).alias(c) if c == text else df[c]
          for c in df.columns if c != "_hash"),
        F.coalesce("removed_runs", F.array().cast("array<struct<first:int,last:int>>")).alias("removed_runs"))
