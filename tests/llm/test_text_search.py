"""De-duplication, search and grouping operators against brute force on small rows that the tests make up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import blocks
from vitrine.llm.components import connected_components
from vitrine.llm.repeated_bytes import _runs_of_text, has_previous_factor, remove_repeated_bytes
from vitrine.llm.repeated_words import remove_repeated_passages
from vitrine.llm.similar_documents import group_similar_documents
from vitrine.llm.similar_vectors import group_similar_vectors
from vitrine.llm.top_search import search_top

DOCS = "doc_id long, text string, block string, bucket string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts, copies of them with changed words, shared passages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé漢 X"[:8], k=rng.randint(1, 7))) for _ in range(400)]
    def make(n: int) -> list[str]:
        return rng.choices(words, k=n)

    passage, out = make(30), {}
    for i in range(0, 60, 3):
        base = make(rng.randint(20, 200))
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        at = rng.randrange(len(base))
        out |= {i: " ".join(base), i + 1: "\t ".join(copy).upper(), i + 2: " ".join(base[:at] + passage + base[at:])}
    odd = [None, "", " \n\t", "one", "one two three four", "ONE two Three four", "a b c d e", "z" * 1000, "ab " * 500, "ab " * 480, "é" * 130, "xé" * 130]
    return out | {100 + i: text for i, text in enumerate(odd)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], DOCS)


def _smallest_reachable(ids, links):
    root = {i: i for i in ids}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_similar_documents_match_all_pairs(docs, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), root) for i, root in _smallest_reachable(sets, links).items()}
    assert len(links) > 10
    for task_shingles in (3_000_000, 150):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_documents(docs, task_shingles).collect()}
        assert got == expected


def test_repeated_passages_match_all_windows(docs, texts):
    first, words = {}, {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    for i, own in words.items():
        gone = [False] * len(own)
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        assert got[i] == (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)), i
    assert sum(n for _, n, _ in got.values()) > 500


def test_repeated_bytes_match_all_strings(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        keep = bytearray(b"\1" * len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                keep[k : k + 100] = bytes(100)
            seen.add(data[k : k + 100])
        runs = len([x for x in bytes(keep).split(b"\1") if x])
        expected[i] = (len(data), keep.count(0), runs, bytes(c for c, k in zip(data, keep) if k))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert got == expected
    for row in remove_repeated_bytes(docs, whole_characters=True).collect():
        bytes(row.kept).decode()
        assert row.n_removed >= expected[row.doc_id][1]


def test_repeated_ids_and_empty_tables(spark, docs):
    twice = spark.createDataFrame([(1, "a b c d e f", "", ""), (1, "a b c d e f", "", ""), (2, None, "", "")], DOCS)
    empty = docs.limit(0)
    for operator in (group_similar_documents, remove_repeated_passages, remove_repeated_bytes):
        assert Counter(r.doc_id for r in operator(twice).collect()) == {1: 2, 2: 1}
        assert operator(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [6 << 20, 300])
def test_repeated_and_missing_ids(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (block_bytes,))
    one, two = (" ".join(f"{x}{i}" for i in range(30)) for x in ("one", "two"))
    rows = [(4, one), (4, two), (5, two + " more"), (None, one), (None, two), (None, "alone " * 3), (7, one)]
    frame = spark.createDataFrame([(i, text, "", "") for i, text in rows], DOCS)
    groups = Counter((r.doc_id, r.component_id) for r in group_similar_documents(frame).collect())
    assert groups == {(4, 4): 2, (5, 4): 1, (None, 4): 2, (None, None): 1, (7, 4): 1}
    words = Counter((r.doc_id, r.n_removed) for r in remove_repeated_passages(frame).collect())
    assert words == {(4, 0): 2, (5, 30): 1, (None, 30): 2, (None, 0): 1, (7, 30): 1}
    kept = Counter((r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_bytes(frame).collect())
    assert kept == {(4, one): 1, (4, two): 1, (5, " more"): 1, (None, ""): 2, (None, "alone " * 3): 1, (7, ""): 1}


def test_anchors_spread_over_all_buckets():
    text = np.random.default_rng(1).integers(97, 123, 2_000_000).astype(np.uint8)
    anchors = np.sort(_runs_of_text(text, np.array([0, len(text)]))[0])
    sizes = [part.stop - part.start for _, part in blocks.by_bucket(anchors, 172)]
    assert len(sizes) == 172 and max(sizes) < 2 * len(anchors) / 172


def test_previous_factors_match_plain_search():
    rng = np.random.default_rng(2)
    text = np.tile(rng.integers(97, 99, 150), 6).astype(np.uint8)
    text[400:430] = 65
    starts = np.arange(0, len(text) - 99, 3)
    places = rng.permutation(len(starts))
    strings = [text[x : x + 100].tobytes() for x in starts]
    first = {s: min(p for t, p in zip(strings, places) if t == s) for s in set(strings)}
    assert has_previous_factor(text, starts, places).tolist() == [first[s] < p for s, p in zip(strings, places)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(100)] + [(5000, 5000)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(100)}


VECTORS = "vec_id long, embedding array<double>, label string, tile string, id string"


def test_top_search_matches_a_full_sort(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-9, 9, (300, 4))
    values[::7] = values[0]  # ties
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(values)] + [(900, None, ""), (901, [1, None, 2, 3], ""), (902, [], ""), (903, [5, 5], ""), (3, values[3].tolist(), "")]
    frame = spark.createDataFrame(rows, "id long, vector array<long>, tile string")
    got = [tuple(r) for r in search_top(frame.filter("id % 10 = 0 or id = 903"), frame, k=5, query_tile=16, vector_tile=20).orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 300, 10):
        best = sorted((-int(values[i] @ values[q]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -cost) for rank, (cost, i) in enumerate(best, 1)]
    assert got == expected
    assert search_top(frame.limit(0), frame).count() == 0 and search_top(frame, frame.limit(0)).count() == 0


def test_top_search_never_broadcasts_the_repeated_queries(spark):
    frame = spark.range(400).selectExpr("id", "array(id % 7, id % 5, id % 3) as vector")
    found = search_top(frame.filter("id % 4 = 0"), frame, query_tile=16, vector_tile=20)
    assert len(found.collect()) == 500
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_top_search_is_exact_beyond_doubles(spark):
    frame = spark.createDataFrame([(1, [2**30, 1]), (2, [2**30, 3]), (3, [2**30, 2])], "id long, vector array<long>")
    got = [(r.query_id, r.vec_id, r.score) for r in search_top(frame.filter("id = 1"), frame, k=2).orderBy("rank").collect()]
    assert got == [(1, 2, 2**60 + 3), (1, 3, 2**60 + 2)]


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    values = rng.standard_normal((150, 8)).repeat(3, axis=0) + 0.1 * rng.standard_normal((450, 8))
    values[1::9] = values[::9]  # equal vectors
    labels = ["ab"[i // 225] for i in range(450)]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(i, v.tolist(), x, "", "") for i, (v, x) in enumerate(zip(values, labels))]
    rows += [(900 + i, v, "a", "", "") for i, v in enumerate(odd)] + [(990, values[0].tolist(), None, "", "")]
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(close, False)
    links = np.argwhere(close).tolist()
    roots = _smallest_reachable([r[0] for r in rows], links)
    frame = spark.createDataFrame(rows, VECTORS)
    for part_rows in (8192, 40):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_similar_vectors(frame, part_rows=part_rows).collect()}
        assert got == {i: (int(close[i].sum()) if i < 450 else 0, root, root == i) for i, root in roots.items()}
    split = {r.vec_id: r.n_links for r in group_similar_vectors(frame, leaf_rows=60).collect()}
    assert all(split[i] <= close[i].sum() for i in range(450)) and sum(split.values()) >= 0.9 * close.sum()
    assert group_similar_vectors(frame.limit(0)).count() == 0
