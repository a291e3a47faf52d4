"""Near duplicates and repeated passages against plain restatements of their rules."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from pasarlens.llm import components, queries, simhash, substrings, vantage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(seed=5):
    """Random texts with copies, edits and shared passages, made up for these tests."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    fresh = lambda n: [rng.choice(words) for _ in range(n)]
    passage, long_text = fresh(90), fresh(400)
    texts = [" ".join(long_text)] * 4
    for i in range(12):
        edited = list(long_text)
        edited[rng.randrange(400)] = "edit"
        texts.append("\n".join(edited) if i % 2 else " ".join(edited))
    for i in range(10):
        texts.append(" ".join(fresh(rng.randrange(40)) + passage[i:90 - i] + fresh(rng.randrange(60))))
    texts += [" ".join(passage * 3), " ".join(["again"] * 120), " ".join(["again"] * 60), "ÄÖ ß " * 60, "", None, " \t\n ",
              "two words", "Two  WORDS", " ".join(fresh(49)), " ".join(fresh(50))]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t, "en", "s", None) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[1], (None, texts[2], None, None, None), (None, None, None, None, None)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_fingerprint(text):
    words = split_words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    """For each row a number that all rows of its component share."""
    group = list(range(len(prints)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[find(i)] = find(j)
    return [find(i) for i in range(len(prints))]


def expected_components(rows):
    prints = [expected_fingerprint(r[1]) for r in rows]
    groups = expected_groups(prints)
    members = defaultdict(list)
    for g, r in zip(groups, rows):
        members[g].append(r[0])
    low = {g: min((m for m in ids if m is not None), default=None) for g, ids in members.items()}
    return sorted(((r[0], f"{prints[i]:016x}", low[groups[i]]) for i, r in enumerate(rows)), key=str)


def expected_removals(rows, window=50):
    first = {}
    for doc, text, *_ in rows:
        words = split_words(text)
        for i in range(len(words) - window + 1) if doc is not None else ():
            run = tuple(words[i:i + window])
            first[run] = min(doc, first.get(run, doc))
    out = []
    for doc, text, *_ in rows:
        words = split_words(text)
        gone = set()
        for i in range(len(words) - window + 1) if doc is not None else ():
            if first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made_up_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(params=["made_up_dir", "tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def stored(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def test_near_duplicates(spark, folder):
    got = sorted((tuple(r) for r in queries.near_duplicate_documents(spark, folder).collect()), key=str)
    assert got == expected_components(stored(spark, folder))


def test_repeated_passages(spark, folder):
    got = sorted((tuple(r) for r in queries.repeated_passages(spark, folder).collect()), key=str)
    assert got == expected_removals(stored(spark, folder))


def test_cut_text_keeps_other_white_space(spark):
    shared = " ".join(f"p{i}" for i in range(50))
    rows = [(1, shared, "a"), (2, f"One\n\ntwo {shared}\n\nlast  line ", "b"), (3, "left\tas is", "c")]
    out = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {1: shared, 2: "One\n\ntwo last  line ", 3: "left\tas is"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_first(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0


def test_first_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(4, text), (2, text), (9, text + " end"), (7, "something else"), (None, text)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string"), max_distance=8)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [2, 7]


def test_repeated_rows_and_rows_without_ids_stay_once(spark):
    text, other, third = (" ".join(f"{c}{i}" for i in range(200)) for c in "abc")
    rows = [(1, text), (2, other), (3, text), (3, third), (None, text), (None, "no id at all"), (None, None)]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string").repartition(5)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text), (2, other), (3, third), (None, "no id at all"), (None, None)], key=str)


def test_one_row_of_every_component_stays(spark, folder):
    rows = stored(spark, folder)
    kept = simhash.keep_first(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    group = dict(zip(rows, expected_groups([expected_fingerprint(t) for _, t in rows])))
    assert sorted(group[r["doc_id"], r["text"]] for r in kept) == sorted(set(group.values()))


def clustered_points(n=6000, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    points = centers[rng.integers(0, 40, n)]
    for _ in range(6):
        points = points ^ (np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64))
    return np.unique(np.r_[points, rng.integers(0, 1 << 63, n, dtype=np.uint64)])


def test_tree_links_span_the_close_pairs():
    points = clustered_points()
    order = {p: i for i, p in enumerate(points.tolist())}
    low, high = vantage.spanning_links(points, 2, leaf_size=64)
    index = lambda values: np.array([order[v] for v in values.tolist()])
    near = np.concatenate([np.stack([np.full(len(j), i), j]) for i in range(len(points))
                           for j in [np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 2)]], axis=1)
    assert np.array_equal(vantage.roots(len(points), index(low), index(high)), vantage.roots(len(points), *near))


def test_shards_together_find_every_component(spark):
    points = clustered_points()
    frame = spark.createDataFrame([(p,) for p in points.view(np.int64).tolist()], "fingerprint long")
    found = {r[0]: r[1] for r in simhash.fingerprint_components(frame, 2, shard_size=500).collect()}
    low, high = vantage.spanning_links(points, 2)
    order = {p: i for i, p in enumerate(points.view(np.int64).tolist())}
    root = vantage.roots(len(points), *(np.array([order[v] for v in x.view(np.int64).tolist()]) for x in (low, high)))
    groups = defaultdict(set)
    for p, i in order.items():
        groups[root[i]].add(p)
    assert {frozenset(g) for g in groups.values() if len(g) > 1} == {
        frozenset(p for p in found if found[p] == r) for r in set(found.values())}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (7, 7), (None, 3)]
    found = {r[0]: r[1] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}
