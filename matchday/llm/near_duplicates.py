"""Near-duplicate documents by BagMinHash signatures of word shingles.

A document is the multiset of its runs of five words. The weight axis of a shingle is cut into the
intervals [0,1), [1,2), [2,4), [4,8) and so on, each with a Poisson process of its own whose points
fall on random registers; a document takes the points below the shingle's count. Each register keeps
its earliest point, so two documents agree on a register with the probability of their weighted
Jaccard similarity. Documents that share a band of registers are compared by their exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.llm.storage import stored
from matchday.llm.words import mix, split_words

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 256
BANDS, ROWS = 36, 7
CODES = REGISTERS // 32
#: The estimate from signatures may fall this far below the true similarity (four standard errors).
SLACK = 0.12
POINTS = 1 << 17
#: Nodes of a bucket that one task compares with as many others.
BLOCK_NODES = 4000


def shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document number, key and count of each distinct shingle, in document order.

    A text of one to four words is one shingle; one without words has none.
    """
    for w in split_words(column):
        docs, first, size = np.unique(w.doc, return_index=True, return_counts=True)
        number = np.maximum(size - SHINGLE + 1, 1)
        begin = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
        end = np.repeat(first + size, number)
        key = np.zeros(len(begin), np.uint64)
        for k in range(SHINGLE):
            word = w.key[np.minimum(begin + k, len(w.key) - 1)] if len(begin) else key
            key = np.where(begin + k < end, mix(key * np.uint64(31) + word), key)
        doc = np.repeat(docs, number)
        order = np.lexsort((key, doc))
        doc, key = doc[order], key[order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])][:len(doc)])
        yield doc[new], key[new], np.diff(np.r_[new, len(doc)])


def signatures(doc: np.ndarray, key: np.ndarray, count: np.ndarray, docs: int) -> np.ndarray:
    """The winning point's hash in each register of each of `docs` documents that has shingles."""
    level = np.ceil(np.log2(count)).astype(np.int64) + 1
    nth = np.arange(level.sum()) - np.repeat(np.cumsum(level) - level, level)
    doc, weight, seed = (np.repeat(x, level) for x in (doc, count, key))
    seed = mix(seed + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    low = np.where(nth == 0, 0, 2.0 ** (nth - 1))
    length = np.maximum(low, 1)
    earliest = np.full(docs * REGISTERS, np.inf)
    winner = np.zeros(docs * REGISTERS, np.uint64)
    now, step = np.zeros(len(doc)), np.zeros(len(doc), np.uint64)
    while len(doc):
        more = int(np.clip(POINTS // len(doc), 1, 64))
        steps = step[:, None] + np.arange(1, more + 1, dtype=np.uint64)
        point = mix(seed[:, None] + steps * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        time = now[:, None] + np.cumsum(wait, axis=1) / length[:, None]
        other = mix(point)
        height = low[:, None] + length[:, None] * ((other >> np.uint64(11)).astype(np.float64) * 2.0 ** -53)
        here = (height < weight[:, None]).ravel()
        place = (doc[:, None] * REGISTERS + (other & np.uint64(REGISTERS - 1)).astype(np.int64)).ravel()[here]
        at, mark = time.ravel()[here], other.ravel()[here]
        np.minimum.at(earliest, place, at)
        best = at == earliest[place]
        winner[place[best]] = mark[best]
        now, step = time[:, -1], steps[:, -1]
        go = now < earliest.reshape(-1, REGISTERS).max(axis=1)[doc]
        doc, weight, seed, low, length, now, step = (x[go] for x in (doc, weight, seed, low, length, now, step))
    return winner.reshape(-1, REGISTERS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document with words: hash of its multiset, band keys and two bits of each register."""
    for batch in batches:
        for doc, key, count in shingles(batch.column(2)):
            rows, at, dense = np.unique(doc, return_index=True, return_inverse=True)
            if not len(rows):
                continue
            win = signatures(dense, key, count, len(rows))
            node = np.add.reduceat(mix(key + mix(count.astype(np.uint64))), at)
            bands = np.zeros((len(rows), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + win[:, k:BANDS * ROWS:ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            bits = (win >> np.uint64(40) & np.uint64(3)).reshape(-1, CODES, 32)
            codes = (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)),
                                              pa.array(x.ravel().view(np.int64))) for x in (bands, codes)]
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(1).take(take), pa.array(mix(node).view(np.int64)), *lists],
                names=["id", "hash", "node", "bands", "codes"])


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles as sorted hashes, one for each time that a shingle occurs."""
    for batch in batches:
        for doc, key, count in shingles(batch.column(1)):
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            item = (mix(np.repeat(key, count) + nth.astype(np.uint64)) >> np.uint64(24)).astype("<u8")
            doc = np.repeat(doc, count)
            rows, at = np.unique(doc, return_index=True)
            lists = [np.sort(x).tobytes() for x in np.split(item, at[1:])] if len(rows) else []
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(lists, pa.binary())],
                                             names=["node", "items"])


def overlap(x: bytes, y: bytes) -> float:
    """Exact weighted Jaccard similarity of two documents' items."""
    both = np.concatenate([np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")])
    both.sort(kind="stable")
    same = np.count_nonzero(both[1:] == both[:-1])
    return same / (len(both) - same)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact similarity of each pair."""
    for batch in batches:
        found = [overlap(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                         names=["a", "b", "similarity"])


def _most_differing(similarity: float) -> int:
    """Registers whose two bits may differ for a pair to be worth an exact comparison."""
    return int(REGISTERS * 0.75 * (1 - similarity + SLACK))


def bridges(outside: pd.DataFrame, members: pd.DataFrame, similarity: float) -> list[tuple[int, int]]:
    """A link for each two classes that have one between a node of `outside` and one of `members`.

    Only nodes in a common bucket are compared, and each pair in the first bucket that it shares.
    """
    if not len(outside) or not len(members):
        return []
    (comp, codes, bands), (comp_b, codes_b, bands_b) = (
        (x["comp"].to_numpy(), np.stack(x["codes"]).view(np.uint64), np.stack(x["bands"])) for x in (outside, members))
    rows_b, found = members.groupby("band").indices, {}
    for band, rows in outside.groupby("band").indices.items():
        others = rows_b.get(band, [])
        for i in rows if len(others) else []:
            differ = codes[i] ^ codes_b[others]
            differ = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1)
            near = others[(differ <= _most_differing(similarity)) & (comp_b[others] != comp[i])]
            shared = bands_b[near] == bands[i]
            near = near[bands[i][shared.argmax(axis=1)] == band]
            for j in near:
                pair = (min(comp[i], comp_b[j]), max(comp[i], comp_b[j]))
                if pair not in found and overlap(outside["items"].iat[i], members["items"].iat[j]) >= similarity:
                    found[pair] = (int(outside["node"].iat[i]), int(members["node"].iat[j]))
    return list(found.values())


def _alike(x: str, y: str, similarity: float) -> Column:
    """Whether two signatures agree on enough registers to be worth an exact comparison."""
    differ = F.lit(0)
    for k in range(CODES):
        d = F.col(x)[k].bitwiseXOR(F.col(y)[k])
        differ = differ + F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return differ <= _most_differing(similarity)


def classes(df: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of `df`: `doc_id`, `hash` (the text's xxhash64) and `class_id`.

    A class is a set of documents that links of at least `similarity` hold together; its id is the
    smallest document id in it. Documents with equal words are linked as one node. In each bucket of
    a band, every node is compared with one hub, the earliest document's or any; then only nodes that this
    left outside the hub's class are compared with the bucket's other classes, in blocks of bounded
    size that return one link for two classes. So pairs inside a group are never listed, and no link between
    classes is lost. Null texts and texts without
    words are classes of their own. Rows with a null id count, but can't name a class unless alone.
    """
    docs = df.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    sketch = stored(docs.mapInArrow(_sketch, "id long, hash long, node long, bands array<long>, codes array<long>"),
                    "sketches")
    nodes = sketch.groupBy("node").agg(F.min(F.struct("id", "hash")).alias("first"))
    placed = sketch.select("node", "id", "hash", F.explode("bands").alias("band"))
    shared = (placed.groupBy("band").agg(F.min_by("node", F.struct("id", "hash")).alias("oldest"),
                                         F.min_by("node", F.xxhash64("node", "band")).alias("any"),
                                         F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("band", F.when(F.col("band") % 2 == 0, F.col("oldest")).otherwise(F.col("any")).alias("hub")))
    members = stored(placed.select("band", "node").distinct().join(shared, "band"), "buckets")
    known = members.select("node").distinct()
    codes = stored(sketch.join(known, "node", "left_semi").groupBy("node")
                   .agg(F.min("codes").alias("codes"), F.min("bands").alias("bands")), "codes")

    wanted = nodes.join(known, "node", "left_semi").select("node", "first.id", "first.hash")
    items = stored(docs.join(wanted, docs["id"].eqNullSafe(wanted["id"]) & (docs["hash"] == wanted["hash"]))
                   .groupBy("node").agg(F.min("text").alias("text"))
                   .mapInArrow(_items, "node long, items binary"), "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose exact similarity suffices."""
        x, y = (items.select(F.col("node").alias(n), F.col("items").alias(f"items_{n}")) for n in "ab")
        return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "items_a", "items_b")
                      .mapInArrow(_compare, "a long, b long, similarity double")
                      .where(F.col("similarity") >= similarity).select("a", "b"), "links")

    a, b = (codes.select(F.col("node").alias(n), F.col("codes").alias(f"codes_{n}")) for n in "ab")
    stars = (members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
             .join(a, "a").join(b, "b").where(_alike("codes_a", "codes_b", similarity)).select("a", "b"))
    links = linked(stars)
    comp = components(links)

    def with_class(rows: DataFrame, node: str, name: str) -> DataFrame:
        return (rows.join(comp.select(F.col("node").alias(node), F.col("comp").alias(name)), node, "left")
                .withColumn(name, F.coalesce(name, node)))

    inside = stored(with_class(with_class(members, "node", "comp"), "hub", "hub_comp")
                    .withColumn("out", F.col("comp") != F.col("hub_comp")), "members")
    cut = lambda n: F.ceil(n / BLOCK_NODES).cast("int")
    mixed = inside.groupBy("band").agg(cut(F.count("*")).alias("all_parts"), cut(F.count_if("out")).alias("out_parts")
                                       ).where("out_parts > 0")
    blocks = max(1, -(-mixed.count() * 8 // BLOCK_NODES))
    told = (inside.join(mixed, "band").join(codes, "node").join(items, "node")
            .withColumn("block", F.pmod(F.xxhash64("band"), F.lit(blocks))))

    def dealt(rows: DataFrame, own: str, parts: str, other: str, other_parts: str) -> DataFrame:
        """Large buckets are cut into parts, and each part meets all parts of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("node"), F.col(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1)))
                .select(*(F.col(c).alias(c) for c in ("block", "i", "j", "band", "node", "comp", "codes", "bands", "items"))))

    def meet(outside: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(bridges(outside, members, similarity), columns=["a", "b"], dtype="int64")

    key = ["block", "i", "j"]
    crossing = stored(dealt(told.where("out"), "i", "out_parts", "j", "all_parts").groupBy(*key)
                      .cogroup(dealt(told, "j", "all_parts", "i", "out_parts").groupBy(*key))
                      .applyInPandas(meet, "a long, b long"), "bridges")
    comp = components(links.unionByName(crossing))

    named = with_class(sketch.select("id", "hash", "node"), "node", "comp")
    least = named.groupBy("comp").agg(F.min("id").alias("class_id"))
    labels = named.join(least, "comp").groupBy("id", "hash").agg(F.min("class_id").alias("class_id"))
    ids = docs.select("id", "hash")
    return (ids.join(labels, ids["id"].eqNullSafe(labels["id"]) & ids["hash"].eqNullSafe(labels["hash"]), "left")
            .select(ids["id"].alias(doc_id), ids["hash"], F.coalesce("class_id", ids["id"]).alias("class_id")))


def keep_one(df: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """`df` with one document of each class of near-duplicates: the one with the smallest id.

    Repeated rows go as well. Rows that no id names and that are like no other stay.
    """
    found = classes(df, doc_id, text, similarity).select(F.col(doc_id).alias("of_id"), F.col("hash").alias("of_hash"), "class_id")
    order = F.struct(F.col("of_id").isNull().alias("unnamed"), "of_id", "of_hash")
    least = found.where(F.col("class_id").isNotNull()).groupBy("class_id").agg(F.min(order).alias("kept")).select("kept.*")
    alone = found.where(F.col("class_id").isNull()).select(F.lit(True).alias("unnamed"), "of_id", "of_hash")
    kept = least.unionByName(alone).distinct()
    rows = df.withColumn("_hash", F.xxhash64(text))
    return (rows.join(kept, F.col(doc_id).eqNullSafe(F.col("of_id")) & (F.col("_hash") == F.col("of_hash")), "left_semi")
            .dropDuplicates([doc_id, "_hash"]).drop("_hash"))
