"""Web archives, shared conversation starts and collocations against plain versions, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchday.llm import collocations, prefix_trie, warc


def test_archives_give_back_every_payload(spark, scratch_dir):
    pages = [(1, "http://a.example/x?y=1", "one\r\n\r\ntwo\r\n"), (2, None, None), (3, "https://b.example", "one\r\n\r\ntwo\r\n"),
             (4, "broken\r\nurl", ""), (5, "u", "é\r"), (None, "u", "é\r"), (7, "u", "WARC/1.1\r\n\r\n\r\n\r\n" * 3), (7, "v", "x" * 300_000)]
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "id long, url string, payload string, digest string")
    warc.write_archive(frame, path)
    rows = warc.captures(warc.read_archive(spark, path)).withColumn("id", warc.note(F.col("metadata"), "id")).withColumn(
        "refers", warc.note(F.col("metadata"), "refers-to-id")).collect()
    assert len(rows) == len(pages)
    found = sorted((r.id or "", r.response.record_type, r.refers or "", bytes(r.response.payload)) for r in rows)
    assert found == sorted([("1", "response", "", b"one\r\n\r\ntwo\r\n"), ("2", "response", "", b""), ("3", "revisit", "1", b""),
                            ("4", "revisit", "2", b""), ("5", "response", "", "é\r".encode()), ("", "response", "", "é\r".encode()),
                            ("7", "response", "", b"WARC/1.1\r\n\r\n\r\n\r\n" * 3), ("7", "response", "", b"x" * 300_000)])
    assert all(r.request.uri == r.response.uri for r in rows)
    digest = base64.b32encode(hashlib.sha1(b"one\r\n\r\ntwo\r\n").digest()).decode()
    assert {r.response.digest for r in rows if r.id in ("1", "3")} == {f"sha1:{digest}"}


def test_small_payloads_are_no_revisits(spark, scratch_dir):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    warc.write_archive(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                             "id long, url string, payload string"), path, smallest=3)
    kinds = [r.record_type for r in warc.read_archive(spark, path).where("record_type in ('response', 'revisit')").collect()]
    assert Counter(kinds) == {"response": 3, "revisit": 1}


def test_an_archive_of_no_pages_is_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    warc.write_archive(spark.createDataFrame([], "id long, url string, payload string"), path)
    assert warc.captures(warc.read_archive(spark, path)).count() == 0


def test_broken_archives_are_errors():
    import pyarrow as pa
    for text in (b"not an archive", b"WARC/1.1\r\nContent-Length: 90"):
        with pytest.raises(ValueError):
            list(warc._parse(iter([pa.RecordBatch.from_arrays([pa.array([text])], ["value"])])))


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, saved, leaves = defaultdict(list), Counter(), Counter()
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += node not in children
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node)).encode()).hexdigest()
    return sorted((min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), children[node], leaves[node],
                   saved[node], digest(node)) for node, inside in members.items())


def trie_rows(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


def test_shared_starts_equal_a_plain_tree(spark):
    rng = random.Random(3)
    convs = {c: [(rng.choice("ua"), rng.choice(["", "hello", "é", "no"]) * rng.randint(1, 2)) for _ in range(rng.randint(1, 6))]
             for c in range(-3, 150)}
    convs |= {200: [("u", str(k)) for k in range(400)], 201: [("u", str(k)) for k in range(399)]}
    convs |= {300 + k: [("u", "start"), ("a", f"answer {k}")] for k in range(300)}
    rows = [(c, k or None, r or None, t or None, "x") for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, 1, "u", "no conversation", "x"))
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, first string").repartition(3)
    assert trie_rows(prefix_trie.prefix_trie(prefix_trie.conversations(frame))) == plain_trie(convs)


def test_conversations_without_turns_end_at_the_root(spark):
    convs = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<string>")
    assert trie_rows(prefix_trie.prefix_trie(convs)) == plain_trie({5: [], 3: []})
    assert prefix_trie.prefix_trie(convs.limit(0)).count() == 0


@pytest.mark.parametrize("children", [3, 16, 17, 48, 49, 256])
def test_tree_nodes_of_every_size(children):
    root = prefix_trie.Branch(b"", 0, 0, 0)
    keys = [bytes([k * 7 % 256]) + b"abc" * 13 for k in range(children)]
    for n, key in enumerate(keys):
        prefix_trie.insert(root, key[:40], n, 1, n)
    rows = list(prefix_trie.nodes(root))
    assert len(rows) == 1 + 2 * children and rows[0][4:] == (0, children, sum(range(children)))
    assert sorted(r[4] for r in rows if r[2] == 2) == list(range(children))


def plain_collocations(docs, least: int, top: int) -> list[tuple]:
    count, words, inner, found = Counter(), Counter(), Counter(), defaultdict(list)
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            split = re.findall(r"[^ \t]+", piece)
            words[lang] += len(split)
            count.update((lang, *split[k:k + size]) for size in (1, 2, 3) for k in range(len(split) - size + 1))
    phrases = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    for (lang, *p), a in phrases.items():
        if len(p) == 3:
            for part in (p[:2], p[1:]):
                inner[lang, *part] = max(inner[lang, *part], a)
    for p, a in phrases.items():
        if inner[p] and 100 * inner[p] >= 50 * a:
            continue
        cuts = [(count[p[:k + 1]], count[p[0], *p[k + 1:]]) for k in range(1, len(p) - 1)]
        score, _, (left, right) = min((10 ** 6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
        found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, x, y, words[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, p, x, y) in enumerate(sorted(rows)[:top], 1))


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(8)
    vocabulary = ["New", "york", "new", "é", "É", "city", "a", "\x01b", "of", "the"]
    docs = [(rng.choice(["en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\t ", ", ", "\r\n"])
                                                     for _ in range(rng.randint(0, 80)))) for _ in range(60)]
    docs += [("en", None), ("en", "  . "), ("xx", "once only"), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n long").repartition(3)
    rows = collocations.collocations(frame, least=4, top=25).collect()
    assert sorted(tuple(r) for r in rows) == plain_collocations(docs, 4, 25)
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "", 0, 10 ** 14), ("en", "x", 1, 7 * 10 ** 12 + 1), ("en", "y", 1, 9 * 10 ** 12), ("en", "x y", 2, 6 * 10 ** 12 + 7)]
    scored = collocations.cut_scores(spark.createDataFrame(rows, "lang string, phrase string, words int, a long")).first()
    assert scored.score == 10 ** 6 * (6 * 10 ** 12 + 7) ** 2 // ((7 * 10 ** 12 + 1) * 9 * 10 ** 12)
