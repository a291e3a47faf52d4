"""Ranked search against a plain scorer over small, odd tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from pasarlens.llm import ranking
from pasarlens.llm.treap import Treap

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def bag(text):
    return Counter(re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, items, k):
    held = [(i, bag(text)) for i, text in docs]
    n_docs, n_terms = sum(1 for _, b in held if b), sum(sum(b.values()) for _, b in held)
    frequency = Counter(term for _, b in held for term in b)
    out = []
    for item, text in set(items):
        scored = []
        for doc, b in held:
            score = 0
            for term, times in bag(text).items():
                if b[term]:
                    m = 100 - 25 + (25 * sum(b.values()) * n_docs) // n_terms
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
                    score += times * w * (1_000_000_000 * b[term] // (1000 * b[term] + 12 * m))
            if score:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: [(v is None, v) for v in r])


def test_ranking_equals_plain_scores(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ärger", "ÀB", "x1"]
    text = lambda n: " ".join(rng.choice(words, n, p=np.arange(64, 0, -1) / 2080))
    docs = [(i, text(rng.integers(1, 40))) for i in range(300)]
    docs += [(400 + i, "w3 w50, W50; same text") for i in range(40)]  # ties
    docs += [(None, "w50 w51"), (7, None), (8, ""), (9, "-- .."), (docs[0][0], docs[0][1]), (500, text(20_000))]
    items = [(i, text(12)) for i in range(8)] + [(20, "w50 W50 w3"), (21, None), (22, "unknown"), (20, "w50 W50 w3")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as score", "'x' as item_id")
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "5 as doc_id")
    for k in (1, 20, 1000):
        assert ordered(ranking.rank_documents(frame.repartition(5), asked, k=k).collect()) == ordered(plain_ranking(docs, items, k))


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(docs.where("false"), items).collect() == []
    assert ranking.rank_documents(docs, items.where("false")).collect() == []


@pytest.mark.parametrize("held", [1 << 22, 8])
def test_treap_search_equals_full_sums(held, monkeypatch):
    monkeypatch.setattr("pasarlens.llm.treap.HELD_CELLS", held)
    rng = np.random.default_rng(5)
    grid = rng.integers(0, 50, (37, 500)) * (rng.random((37, 500)) < 0.2)
    rows, columns = np.nonzero(grid)
    treap, order = Treap(rows, columns, grid[rows, columns]), rng.permutation(500)
    for _ in range(20):
        asked, times = rng.choice(37, 6, replace=False), rng.integers(1, 4, 6)
        sums = times @ grid[asked]
        best = [c for c in np.lexsort([order, -sums]) if sums[c] > 0][:10]
        found, scores = treap.search(asked, times, 10, 1, order)
        assert sorted(found) == sorted(best) and sorted(scores) == sorted(sums[best])
