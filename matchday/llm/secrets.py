"""Credentials in documents, told apart by how many owners and repositories of the corpus hold them.

Three kinds are always reported: assigned passwords and tokens, access key ids and long hexadecimal
strings. Other long mixed strings look like credentials too, but also like checksums, sample keys and
identifiers that everyone copies. Those are reported only if the corpus shows them with one owner.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import stored

#: kind: (pattern, group that holds the credential, its least length), in the order of ties.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Runs of 24 or more characters of Base64 or of identifiers, with a capital, a small letter and a digit.
LOOSE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
         r"[A-Za-z0-9+/_-]{24,}", 0, 24)
BASE = tuple(PATTERNS)
_SPAN = "array<struct<start:int,nth:int,kind:string,end:int,key:long>>"
_BLOCK = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, although `use` needs it several times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(sizes: Column) -> Column:
    """Where each part starts, given the parts' sizes. Arrays grow by copying, so they grow in blocks."""
    def sums(of: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(of, start, lambda done, size: F.struct(
            (done["at"] + size).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before")))

    def joined(blocks: Column) -> Column:
        firsts = sums(F.transform(blocks, lambda b: b["at"]))["before"]
        return F.flatten(F.zip_with(blocks, firsts, lambda b, first: F.transform(b["before"], lambda at: at + first)))

    blocks = lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(_BLOCK)),
                                      lambda k: sums(F.slice(all_, k, F.lit(_BLOCK))))
    return _with(sizes, lambda all_: _with(blocks(all_), joined))


def _spans(text: Column, kind: str, nth: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind with their places in code points: texts between matches give the gaps."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(whole, F.length).alias("size"), value.alias("value"))

    def span(part: Column, at: Column) -> Column:
        first = at + part["gap"]
        return F.struct(first.alias("start"), F.lit(nth).alias("nth"), F.lit(kind).alias("kind"),
                        (first + part["size"]).alias("end"), F.xxhash64(part["value"]).alias("key"))

    def spans(parts: Column) -> Column:
        places = _places(F.transform(parts, lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0))))
        found = F.zip_with(parts, places, lambda p, at: F.when(F.length(p["value"]) >= least, span(p, at)))
        return F.filter(found, lambda s: s.isNotNull())

    return F.when(text.rlike(pattern), _with(parts, spans).cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def find_secrets(df: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", most_owners: int = 1) -> DataFrame:
    """One row for each row of `df`: `doc_id` and `secrets`, an array sorted by place.

    A secret has start and end (code points, end exclusive), kind, the number of `owners` and
    `repositories` that hold the same credential anywhere in `df`, and `live`: whether no more than
    `most_owners` do. Loose candidates inside another match, or that are not live, are left out. A null
    owner counts as one owner. Null and empty texts have no secrets. Rows with the same id, text and
    owner are one document.
    """
    t, kinds = F.col(text), {**PATTERNS, "loose": LOOSE}
    found = stored(df.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.col(owner).alias("owner"),
                             F.col(repository).alias("repository"), F.array_sort(F.concat(*(
                                 _spans(t, k, i, *p) for i, (k, p) in enumerate(kinds.items())))).alias("spans")),
                   "secret-candidates")
    each = found.where(F.size("spans") > 0).select("id", "hash", "owner", "repository", F.explode("spans").alias("s"))
    spread = (each.groupBy(F.col("s.key").alias("key"), "owner", "repository").agg(F.lit(1).alias("n"))
              .groupBy("key", "owner").agg(F.count("*").alias("n"))
              .groupBy("key").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    judged = each.select("id", "hash", "owner", "s", F.col("s.key").alias("key")).join(spread, "key").select(
        "id", "hash", "owner", F.struct("s.start", "s.nth", "s.end", "s.kind", "owners", "repositories",
                                        (F.col("owners") <= most_owners).alias("live")).alias("s"))
    listed = judged.groupBy("id", "hash", "owner").agg(F.array_sort(F.collect_set("s")).alias("all"))
    inside = lambda s: F.exists("all", lambda o: (o["kind"] != "loose") & (o["start"] < s["end"]) & (s["start"] < o["end"]))
    kept = F.filter("all", lambda s: (s["kind"] != "loose") | (s["live"] & ~inside(s)))
    listed = listed.select(F.col("id").alias("of_id"), F.col("hash").alias("of_hash"), F.col("owner").alias("of_owner"),
                           kept.alias("secrets"))
    same = (F.col("id").eqNullSafe(F.col("of_id")) & F.col("hash").eqNullSafe(F.col("of_hash"))
            & F.col("owner").eqNullSafe(F.col("of_owner")))
    none = F.array().cast(listed.schema["secrets"].dataType)
    return found.join(listed, same, "left").select(F.col("id").alias(doc_id), F.coalesce("secrets", none).alias("secrets"))
