"""Source mixing and benchmark contamination against plain restatements of their rules."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pasarlens.llm import decontamination, mixing, queries


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, full = sum(sizes.values()), {}, set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        share = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / share for s in names}
        over = {s for s in names if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_mix_follows_targets(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    size = defaultdict(int)
    for r in rows:
        size[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    target = expected_targets(size)
    source = {r["doc_id"]: r["source"] for r in rows}
    got = queries.source_mix(spark, folder).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r["source_size"] == size[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]], rel=1e-9)
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    assert sum(taken.values()) == pytest.approx(sum(size.values()), rel=0.1)
    assert sorted(map(str, got)) == sorted(map(str, queries.source_mix(spark, folder).collect()))


def test_full_sources_hand_on_their_share(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, None: 2, "d": 30}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in got.collect()} == pytest.approx(expected_targets(sizes))


def test_copies_are_emitted(spark):
    docs = spark.createDataFrame([(i, "one two", "abc"[i % 3], "x") for i in range(300)] + [(None, None, None, "y")],
                                 "doc_id long, text string, source string, size string")
    mixed = mixing.mix_sources(docs)
    assert mixing.emit_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_contamination(docs, items, window=13):
    windows = defaultdict(set)
    for item, text in items:
        words = plain(text)
        for i in range(max(1, len(words) - window + 1)) if words else ():
            windows[tuple(words[i:i + window])].add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words, hit, found = plain(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        names = ",".join(sorted(str(f) for f in found))
        out.append((doc, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def test_contamination_of_the_tables(spark, folder):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    got = [tuple(r) for r in queries.benchmark_contamination(spark, folder).collect()]
    want = expected_contamination(read("documents"), read("benchmark"))
    assert sorted(got, key=str) == want and any(w[5] for w in want)


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_contamination_of_odd_texts(spark, part_bytes):
    item = " ".join(f"q{i}" for i in range(30))
    items = [(10, item), (9, "Alone"), (2, "short, item"), (7, None), (8, "..."), (5, "a a a a a a a a a a a a a a a"),
             (2, "short, item"), (11, "É É")]
    docs = [(1, f"x {item.upper()}! y"), (2, "alone"), (3, "a " * 20), (4, "one short-item two"), (5, None), (6, ""),
            (6, ""), (7, " ".join(item.split()[3:15])), (8, " ".join(item.split()[3:16])), (9, "é É É"),
            (10, "word " * 5000 + "alone"), (None, "short item")]
    found = decontamination.contamination(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, hits string"),
        spark.createDataFrame(items, "item_id long, text string"), part_bytes=part_bytes)
    got = [(r["doc_id"], r["n_words"], r["n_hit"], len(r["items"]),
            hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), r["contaminated"]) for r in found.collect()]
    assert sorted(got, key=str) == expected_contamination(docs, items)


def test_nothing_to_look_for(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["contaminated"] for r in decontamination.contamination(docs, none).collect()] == [False]
    assert decontamination.contamination(docs.limit(0), none).count() == 0
