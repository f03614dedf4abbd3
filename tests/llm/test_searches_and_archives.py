"""Search, web archives and the conversation trie against brute force on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from orderlake.llm import lexical_search, prefix_trie, web_archives
from orderlake.session import new_work_dir

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

# Documents, items, pages and chat turns below are made up for these tests.
DOCUMENTS = [(1, "The cat sat."), (2, "the CAT; the dog"), (3, None), (4, ""), (5, "Über-Katze 日本 cat_2"), (6, "the cat sat."),
             (7, "dog " * 400), (None, "a cat"), (8, "..."), (2, "the CAT; the dog"), (9, "ÜBER katze\x7fdog"), (10, " ".join(map(str, range(3000))))]
ITEMS = [(1, "cat THE, cat"), (2, "über Katze"), (3, None), (4, "nothing-here"), (5, "dog"), (5, "2 日本"), (6, " ".join(map(str, range(2500))))]


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(ASCII_LOWER))


def ranked(documents, items, k):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for i, text in items:
        wanted[i].update(terms(text))
    found = {}
    for item, of_item in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in of_item if t in c)
            scores.append((-score, doc is None, doc))
        best = [(doc, -score) for score, _, doc in sorted(s for s in scores if s[0] < 0)[:k]]
        found |= {(item, rank): row for rank, row in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("k, block_bytes, tile", [(3, 1 << 20, 2048), (100, 30, 700)], ids=["one block", "small blocks and tiles"])
def test_search_ranks_like_brute_force(spark, monkeypatch, k, block_bytes, tile):
    monkeypatch.setattr(lexical_search, "TERMS", tile)
    monkeypatch.setattr(lexical_search, "ITEMS", 2)
    docs = spark.createDataFrame([(*d, "x") for d in DOCUMENTS], "doc_id long, text string, terms string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in lexical_search.search(docs, items, k, block_bytes=block_bytes).collect()}
    assert got == ranked(DOCUMENTS, ITEMS, k)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCUMENTS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


PAGES = [(3, "http://a", "same"), (1, "http://b\r\nX: 1", "same"), (2, None, ""), (4, "http://c", None), (5, "http://d", "a\r\n\r\n\r\n\r\nWARC/1.1\r\n\r\nü"),
         (6, "http://e", "same"), (6, "http://e", "same"), (1, "http://b", "same"), (1, "http://b", "other"), (7, "http://f", "other\r\n\r\n"),
         (None, "http://g", "same"), (8, "http://h", "x" * 300_000)]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archives_hold_each_payload_once(spark, min_bytes):
    records = spark.createDataFrame([(i, i and f"urn:{i}", u, p, "x") for i, u, p in PAGES],
                                    "number int, record_id string, target_uri string, payload string, place string").repartition(2)
    folder = new_work_dir(spark, "archives-test")
    web_archives.write_archives(web_archives.resolve_revisits(records, "number", min_bytes), folder)
    got = web_archives.read_archives(spark, folder).collect()

    first: dict[bytes, int] = {}
    for number, _, payload in PAGES:
        if number is not None:
            first[(payload or "").encode()] = min(number, first.get((payload or "").encode(), number))
    want = []
    for number, _, text in PAGES:
        payload = (text or "").encode()
        again = len(payload) >= min_bytes and number is not None and first[payload] != number
        want.append((number and f"urn:{number}", "revisit" if again else "response", f"urn:{first[payload]}" if again else None,
                     base64.b32encode(hashlib.sha1(payload).digest()).decode(), b"" if again else payload, f"Content-Length: {len(payload)}"))
    assert Counter((r.record_id, r.record_type, r.refers_to, r.payload_digest, bytes(r.payload), r.http_header.split("\r\n")[-1])
                   for r in got) == Counter(want)


def test_archives_of_others_are_read_member_by_member(spark, tmp_path):
    block = b"software: made up\r\n\r\n"
    header = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: %d\r\n\r\n" % len(block)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(header + block + b"\r\n\r\n") * 3)
    got = web_archives.read_archives(spark, str(tmp_path)).collect()
    assert [(r.record_type, r.record_id, r.http_header, bytes(r.payload)) for r in got] == [("warcinfo", None, None, block)] * 3
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(header + block[:5]))
    with pytest.raises(Exception, match="cut off|longer"):
        web_archives.read_archives(spark, str(tmp_path)).collect()


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c in sorted(conversations):
        for n in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:n])].append(c)
    children.update(prefix[:-1] for prefix in members if prefix)
    for prefix, ids in members.items():
        for n in range(len(prefix) + 1):
            leaves[prefix[:n]] += not children[prefix]
            saved[prefix[:n]] += (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    ends = lambda p: ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
    return {(ids[0], len(p), members[p[:-1]][0] if p else None, len(ids), children[p], leaves[p], saved[p],
             hashlib.sha256(ends(p).encode()).hexdigest()) for p, ids in members.items()}


@pytest.mark.parametrize("block", [2, 1024])
def test_trie_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    chat = [("user", "hello"), ("assistant", "ünd"), ("user", "hello"), ("assistant", ""), ("user", "bye"), ("user", "bye")]
    conversations = {1: chat[:3], 2: chat, 3: chat, 5: chat[:3], 8: [*chat[:2], ("user", "no")], 9: chat[1:], 12: [], 20: chat[:1], 21: chat * 3}
    rows = [(c, None if n == 0 else n, role, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hello", "x")], "conv_id long, turn long, role string, text string, node string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.conversation_trie(turns, ids).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == trie(conversations)
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0


def test_shards_cut_no_conversation(monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 10)
    conv = [1] * 4 + [2] * 25 + [3] * 9 + [4] * 3
    table = pa.table({"block": [0] * len(conv), "conv_id": conv})
    parts = [p["conv_id"].to_pylist() for p in prefix_trie.shards(iter(table.to_batches(max_chunksize=7)))]
    assert sum(parts, []) == conv and len(parts) > 2
    assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))
