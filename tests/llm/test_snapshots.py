"""Exact duplicates between a snapshot and new documents against plain grouping."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pasarlens.llm import fuse, snapshots


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 50_000])
def test_filter_passes_its_keys_and_few_others(size):
    rng = np.random.default_rng(size)
    keys = rng.permutation(np.arange(size, dtype=np.uint64) * np.uint64(7))
    made = fuse.build(keys)
    assert fuse.passes(made, keys).all()
    assert fuse.passes(made, rng.integers(1 << 40, 1 << 60, 100_000, dtype=np.uint64)).mean() < 0.006


@pytest.mark.parametrize("is_new", ["doc_id > 50", "doc_id % 3 = 0", "true", "false"])
def test_marks_equal_plain_grouping(spark, monkeypatch, is_new):
    monkeypatch.setattr(snapshots, "BUCKET_SIZE", 10)
    docs = [(i, f"text {i % 40}") for i in range(100)] + [(200 + i, "one\ttext  everywhere ") for i in range(60)]
    docs += [(None, "text 3"), (None, "no id"), (None, "no id"), (5, "text 5"), (5, "other"), (301, None), (302, ""),
             (303, " "), (304, " \n\x0b"), (305, " x"), (306, "x"), (307, "x "), (308, "y" * 2_000_000), (9, "y" * 2_000_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as digest", "2 as size", "3 as row")
    rows = snapshots.mark_copies(frame.repartition(4), F.expr(is_new)).collect()
    groups = defaultdict(list)
    for doc, text in docs:
        groups[digest(text)].append(doc)
    expected = [(str(doc), min((d for d in groups[digest(text)] if d is not None), default=None),
                 len(groups[digest(text)]), digest(text)) for doc, text in docs]
    assert sorted(map(str, expected)) == sorted(str((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256)) for r in rows)
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_equal_digests_of_different_texts_stay_apart(spark, monkeypatch):
    """A made-up weak digest stands in for a collision."""
    def weak(text, digest=False):
        return F.lit(b"12345678") if digest else F.coalesce(text, F.lit("")).cast("binary")

    monkeypatch.setattr(snapshots, "plain_bytes", weak)
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    rows = snapshots.mark_copies(frame, F.col("doc_id") == 2).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in rows) == [(1, 1, True), (2, 2, True)]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert snapshots.mark_copies(frame, F.col("doc_id") > 1).collect() == []
