"""Conversations that begin alike, as a tree of their shared first turns.

Each turn has an id of fixed width, and a conversation is the string of its turns' ids. Tasks put these
strings into adaptive radix trees, which keep a run of bytes without a branch in one node and give nodes
more room as they branch. Only depths at which a turn ends count as nodes of the result.

No task sees all conversations below a popular node. Every tree gives one row for each of its nodes, and
Spark adds up the rows of the same node. Each node belongs to the smallest conversation below it. Such a
conversation owns the end of its own path, so sums over a subtree take two passes, however deep it is:
one counts members, the other adds up, along the rest of the path, what each conversation owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.storage import stored

#: Bytes of a turn's id: a digest and the length of its text, high bytes first.
DIGEST, WIDTH = 16, 20
NODE = "node binary, parent binary, depth long, chars long, first long, x long, y long"
#: A tree that holds about so many bytes is written out, and the next one starts empty.
TREE_BYTES = 32 << 20
NODE_BYTES = 400


def turn_id(role: Column, text: Column) -> Column:
    """Id of a turn in hexadecimal digits; null reads as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversations(turns: DataFrame) -> DataFrame:
    """`conv_id` and the list of its turns' ids, by `turn` with null first; equal numbers come in order of id.

    Repeated rows are turns of their own. Rows without a `conv_id` are left out.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id")).alias("t"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t"))["id"].alias("turns"))


class Branch:
    """A node of an adaptive radix tree, reached by the bytes of `path`.

    Up to 16 children stand in a list beside their first bytes, up to 48 in a list with an index of all
    bytes, and more in a table of 256.
    """

    __slots__ = ("path", "keys", "kids", "first", "x", "y")

    def __init__(self, path: bytes, first: int, x: int, y: int):
        self.path, self.first, self.x, self.y = path, first, x, y
        self.keys, self.kids = bytearray(), []

    def child(self, byte: int) -> Branch | None:
        if len(self.kids) == 256:
            return self.kids[byte]
        at = self.keys[byte] - 1 if len(self.kids) > 16 else self.keys.find(byte)
        return self.kids[at] if at >= 0 else None

    def put(self, byte: int, kid: Branch) -> None:
        """Add a child under a byte that has none."""
        used = len(self.kids)
        if used == 16:
            index = bytearray(256)
            for at, key in enumerate(self.keys, 1):
                index[key] = at
            self.keys = index
        elif used == 48:
            self.kids = [self.kids[at - 1] if at else None for at in self.keys]
        if len(self.kids) == 256:
            self.kids[byte] = kid
            return
        self.kids.append(kid)
        if used >= 16:
            self.keys[byte] = used + 1
        else:
            self.keys.append(byte)

    def cut(self, at: int) -> None:
        """Let the path end after `at` bytes; the rest and the children move to a new child."""
        low = Branch(self.path[at + 1:], self.first, self.x, self.y)
        low.keys, low.kids = self.keys, self.kids
        self.keys, self.kids, self.path = bytearray([self.path[at]]), [low], self.path[:at]


def _alike(a: bytes, b: bytes) -> int:
    """Number of bytes at the start that two strings have in common."""
    low, high = 0, min(len(a), len(b)) + 1
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def insert(root: Branch, key: bytes, first: int, x: int, y: int) -> None:
    """Add `x` and `y` to all nodes on the way to `key`."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            node.cut(_alike(node.path, key[at:at + len(node.path)]))
        node.first, node.x, node.y = min(node.first, first), node.x + x, node.y + y
        at += len(node.path)
        if at == len(key):
            return
        kid = node.child(key[at])
        if kid is None:
            node.put(key[at], Branch(key[at + 1:], first, x, y))
            return
        node, at = kid, at + 1


def nodes(root: Branch) -> Iterator[tuple]:
    """A row of `NODE` for each depth at which a turn ends."""
    start = hashlib.sha256()
    yield start.digest()[:DIGEST], None, 0, 0, root.first, root.x, root.y
    left = [(root, b"", start, 0)]
    while left:
        node, key, state, depth = left.pop()
        key += node.path
        for at in range(0, len(key) - WIDTH + 1, WIDTH):
            parent, turn = state.digest()[:DIGEST], key[at:at + WIDTH]
            state = state.copy()
            state.update(turn)
            depth += 1
            yield state.digest()[:DIGEST], parent, depth, int.from_bytes(turn[DIGEST:]), node.first, node.x, node.y
        key = key[len(key) // WIDTH * WIDTH:]
        if 16 < len(node.kids) < 256:
            left += [(node.kids[at - 1], key + bytes([byte]), state, depth) for byte, at in enumerate(node.keys) if at]
        else:
            firsts = range(256) if len(node.kids) == 256 else node.keys
            left += [(kid, key + bytes([byte]), state, depth) for byte, kid in zip(firsts, node.kids) if kid]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the trees of a partition's keys; columns `key`, `first`, `x`, `y`."""
    names = [field.split()[0] for field in NODE.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 5]

    def written(root: Branch) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in nodes(root):
            rows.append(row)
            if len(rows) == 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    root, size = None, 0
    for batch in batches:
        for key, first, x, y in zip(*(batch.column(k) for k in range(4))):
            key = key.as_py()
            root = root or Branch(b"", first.as_py(), 0, 0)
            insert(root, key, first.as_py(), x.as_py(), y.as_py())
            size += len(key) + NODE_BYTES
            if size > TREE_BYTES:
                yield from written(root)
                root, size = None, 0
    if root:
        yield from written(root)


def _sums(keys: DataFrame) -> DataFrame:
    """`first` (smallest), `x` and `y` (sums) of all keys that start with each prefix of whole turns."""
    parts = keys.select("key", "first", "x", "y").mapInArrow(_grow, NODE)
    return parts.groupBy("node", "parent", "depth", "chars").agg(
        F.min("first").alias("first"), F.sum("x").alias("x"), F.sum("y").alias("y"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, joined by commas; rows come sorted by node."""
    node, state, count, rows = None, None, 0, []

    def flushed() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.string(), pa.int64()))],
                                          ["node", "ends_sha256", "n_ends"])

    for batch in batches:
        for here, ids, n in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if here != node:
                if node is not None:
                    rows.append((node, state.hexdigest(), count))
                node, state, count = here, hashlib.sha256(ids.encode()), n
            else:
                state.update(b"," + ids.encode())
                count += n
        yield flushed()
        rows = []
    if node is not None:
        rows.append((node, state.hexdigest(), count))
    yield flushed()


def _ends(keys: DataFrame) -> DataFrame:
    """Number and digest of the conversations that end at each node, by id.

    Their ids are joined in blocks first, so the task that makes a popular node's digest reads few rows.
    """
    node = F.unhex(F.substring(F.sha2("key", 256), 1, 2 * DIGEST))
    blocks = (keys.groupBy(node.alias("node"), F.shiftright("conv_id", 16).alias("block"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")))
    rows = (blocks.select("node", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"),
                          F.size("ids").cast("long").alias("n"))
            .repartition("node").sortWithinPartitions("node", "block"))
    return rows.select("node", "ids", "n").mapInArrow(_digests, "node binary, ends_sha256 string, n_ends long")


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns on.

    `convs` has one row for each `conv_id`, with its list of `turns` from `turn_id`; an empty list ends at the
    root. The task that reads a conversation holds its ids, 20 bytes a turn. No conversations give no rows.

    `conv_id` is the smallest conversation that starts with the sequence, `parent_conv_id` that of the
    sequence without its last turn, and `n_convs` their number. `n_leaves` counts nodes without children
    in the subtree. `saved_tokens` is the number of characters that a model need not read again if every
    shared turn of the subtree is read once. `ends_sha256` digests the ids of those that end here.
    """
    keys = stored(convs.select("conv_id", F.unhex(F.array_join("turns", "")).alias("key")), "conversation-keys")
    counted = _sums(keys.select("key", F.col("conv_id").alias("first"), F.lit(1).cast("long").alias("x"),
                                F.lit(0).cast("long").alias("y"))).drop("y").withColumnRenamed("x", "n_convs")
    counted = counted.join(_ends(keys), "node", "left")
    down = Window.partitionBy("first").orderBy(F.col("depth").desc())
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leaf = (F.col("n_convs") == F.coalesce("n_ends", F.lit(0))).cast("long")
    owned = stored(counted.select(
        "*", F.sum((F.col("n_convs") - 1) * F.col("chars")).over(so_far).alias("saved"), F.sum(leaf).over(so_far).alias("leaves"),
        F.lead("depth").over(down).isNull().alias("top")), "conversation-nodes")
    tops = owned.where(F.col("top") & (F.col("depth") > 0))
    above = keys.join(tops.select(F.col("first").alias("conv_id"), "depth", "saved", "leaves"), "conv_id").select(
        F.expr(f"substring(key, 1, cast((depth - 1) * {WIDTH} as int))").alias("key"), F.col("conv_id").alias("first"),
        F.col("saved").alias("x"), F.col("leaves").alias("y"))
    below = _sums(above).select("node", "x", "y")
    parents = tops.select("node", "parent").join(
        owned.select(F.col("node").alias("parent"), F.col("first").alias("parent_first")), "parent").drop("parent")
    children = owned.where(F.col("depth") > 0).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    zero = F.lit(0).cast("long")
    return (owned.join(below, "node", "left").join(parents, "node", "left").join(children, "node", "left").select(
        F.col("first").alias("conv_id"), "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_first", "first")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), (F.col("leaves") + F.coalesce("y", zero)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("x", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
