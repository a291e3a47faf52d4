"""Spelling variants against comparisons of all words; the misspelt words are made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np

from pasarlens.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_forms_equal_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(1)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(400)}
    words |= {"a" * n for n in (1, 2, 39, 40, 41, 80, 81)} | {"b" * 90 + "c", "b" * 90 + "d", "ab" * 35, "ab" * 35 + "a"}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in sorted(words)}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "'x' as near", "1 as hash")
    assert {tuple(r) for r in spelling.spelling_forms(frame).collect()} == plain_forms(counts)


def test_chain_of_forms_ends_at_its_root(spark):
    counts = {"candlex": 1, "candley": 10, "candlez": 1_000, "candles": 10_000, "another": 3}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_forms(frame).collect()} == plain_forms(counts)
    steps = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)], "word string, form string")
    assert {r["root"] for r in spelling.follow(steps).collect()} == {"w9"}


def test_words_of_odd_documents(spark):
    docs = [(1, "Chocolate chocolate, CHOCOLATE éclair-Éclair"), (2, None), (3, ""), (None, "chocolate biscuits"),
            (1, "Chocolate chocolate, CHOCOLATE éclair-Éclair"), (4, "x" * 300_000 + " " + "chocolate " * 3000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'w' as word", "7 as n")
    expected, thinned = Counter(), Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            cut = run if check % 2 else run[:check % len(run)] + run[check % len(run) + 1:]
            expected[run] += len(run) >= 6
            thinned[cut] += len(cut) >= 6
    assert dict(map(tuple, spelling.count_words(frame, 6).collect())) == {w: n for w, n in expected.items() if n}
    assert dict(map(tuple, spelling.count_words(frame, 6, thin=2).collect())) == {w: n for w, n in thinned.items() if n}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert spelling.group_spellings(docs).collect() == []
    assert spelling.group_spellings(docs.where("false")).collect() == []
