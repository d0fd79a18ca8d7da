"""The source mix: targets and seats against plain Python, and laws that every mix obeys."""

import re
from collections import defaultdict

import pytest

from vitrine.llm import source_mix
from vitrine.llm.source_mix import apportioned, mix_sources, repeating_weights

DOCS = "doc_id long, text string, source string, name string, target string"


def _targets(sizes: dict, weights: dict, share: float, most: int) -> dict:
    """Share by weight, limit, and share the excess again until no source is above its limit."""
    full, words = set(), sum(sizes.values()) * share
    while True:
        left, weight = words - sum(most * sizes[x] for x in full), sum(weights[x] for x in sizes if x not in full)
        target = {x: most * sizes[x] if x in full else left * weights[x] / weight for x in sizes}
        above = {x for x in sizes if x not in full and target[x] >= most * sizes[x]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("shard_words", [2_000_000, 3_000])
def test_mix_meets_its_targets(spark, monkeypatch, shard_words):
    monkeypatch.setattr(source_mix, "SHARD_WORDS", shard_words)
    rows = [(i, "wörd\t " * (i * 37 % 400), ["big", "big", "b", None, "ü", "tiny"][i % 6 if i > 5 else 5], "x", "y") for i in range(300)]
    rows += [(None, " a b ", "big", "", ""), (7, None, "big", "", ""), (8, "", "empty", "", ""), (9, "one " * 20_000, "b", "", ""), (9, "one", "b", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    weights = repeating_weights(docs, (5, 2, 1))
    order = sorted({r[2] for r in rows if r[2] is not None}) + [None]
    expected = {x: (5, 2, 1)[i % 3] for i, x in enumerate(order)}
    assert {r.source: r.weight for r in weights.collect()} == expected

    mix = mix_sources(docs, weights, block=8).collect()
    assert len(mix) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(p.end - p.start for p in r.parts)
        assert all(0 <= p.start < p.end <= r.size for p in r.parts)
    assert sizes == {x: sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows if r[2] == x) for x in order}
    target = _targets(sizes, expected, 1.5, 2)
    for r in mix:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[x] - target[x]) < 16 for x in order)
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(7), weights, block=8).collect()))


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 23.0, "e": 0.0, "f": 0.4}
    for seats in (0, 1, 2, 3, 7, 50):
        best = sorted((-v / (2 * k - 1), name) for name, v in votes.items() if v for k in range(1, seats + 1))[:seats]
        claims = spark.createDataFrame([(1, name, v, seats) for name, v in votes.items()], "g int, name string, votes double, seats long")
        got = {r.name: r.won for r in apportioned(claims, ["g"], ["name"]).collect()}
        assert got == {name: sum(x == name for _, x in best) for name in votes}


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mix_sources(docs, repeating_weights(docs, (1,))).count() == 0
