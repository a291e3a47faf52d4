"""Vector search and token trees against brute force, and the pipeline's decisions."""

import os
import random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from pasarlens.llm import queries, token_trees, topk


def expected_nearest(vectors, k=20):
    usable = {i: np.floor(64 * np.array(v, np.float64)).astype(np.int64) for i, v in vectors
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in usable:
        if q % 20 == 0:
            scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_nearest_vectors(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = [tuple(r) for r in queries.nearest_vectors(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_nearest(rows)


def test_ties_and_small_packs(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1, 0, 1]) for _ in range(4)]) for i in range(300)] + [(None, [1, 1, 1, 1]), (301, None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    got = {tuple(r) for r in topk.top_k(frame, frame.where("vec_id % 20 = 0"), 20, pack_rows=37, query_rows=4, groups=3).collect()}
    assert got == expected_nearest([(i, None if v is None else [x / 64 for x in v]) for i, v in rows if i is not None])
    assert topk.top_k(frame.limit(0), frame).count() == topk.top_k(frame, frame.limit(0)).count() == 0


def test_large_components_stay_exact(spark):
    """Components over 2 ** 31 after scaling, and scores that floating-point numbers cannot hold."""
    rows = [(i, [40e6 + i, 3.0 * i]) for i in range(50)] + [(50, [-1e8, 5.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = frame.select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    got = {tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20, pack_rows=8).collect()}
    assert got == expected_nearest(rows)


def test_vectors_are_never_broadcast(spark):
    """The copies of small packs that meet every group can be large, and a broadcast passes through the driver."""
    frame = spark.range(100).selectExpr("id as vec_id", "array(int(id % 7), int(id % 5)) as vector")
    found = topk.top_k(frame, frame.where("vec_id % 20 = 0"), 3, pack_rows=10, groups=4)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 15


@pytest.fixture(scope="module")
def count():
    return token_trees.piece_counter()()


def test_trees_follow_random_edits(count):
    rng = random.Random(4)
    bits = [" ", "  ", "\n", "a", "word", " It's", "'ll", "'", "99", "é", "...", "\t", " x", "漢字", "'r", "e"]
    text = lambda n: "".join(rng.choice(bits) for _ in range(rng.randrange(n)))
    for _ in range(1500):
        now = text(120)
        tree = token_trees.TokenTree.build(now, count, leaf=3)
        for _ in range(4):
            start, removed, inserted = rng.randrange(len(now) + 3), rng.choice([0, 1, 2, 9, 60]), text(12)
            want = now[:start] + inserted + now[start + removed:]
            now, encoded = tree.edit(now, start, removed, inserted, count)
            assert now == want and encoded <= len(now)
            whole = sum(count[p] for p in regex.findall(token_trees.PRE_TOKEN, now))
            assert (tree.chars[1], tree.tokens[1]) == (len(now), whole)
            assert all(tree.tokens[i] == tree.tokens[2 * i] + tree.tokens[2 * i + 1] for i in range(1, tree.size))


def test_counts_equal_the_tokenizer(spark, tables_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("edits", F.expr("""array(
        named_struct('start', 40, 'removed', 7, 'inserted', 'new words'),
        named_struct('start', 0, 'removed', 0, 'inserted', string(doc_id)))"""))
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in token_trees.recount_edited(docs).where("doc_id % 5 = 0").collect():
        text = before[r["doc_id"]]
        assert r["text"] == f"{r['doc_id']}{text[:40]}new words{text[47:]}"
        assert (r["n_tokens_before"], r["n_tokens"]) == (size(text), size(r["text"]))


def test_edits_of_missing_texts(spark):
    docs = spark.createDataFrame([(1, None, [(5, 5, "abc")]), (2, "text", None), (3, "", [])],
                                 "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>")
    assert {r["doc_id"]: (r["text"], r["n_tokens"]) for r in token_trees.recount_edited(docs).collect()} == {
        1: ("abc", 1), 2: ("text", 1), 3: ("", 0)}


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert 0.8 * docs.count() < kept.count() <= docs.count()
        docs = kept
    mixed = corpus_pipeline.run(spark, tables_dir)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_pipeline_with_odd_and_without_documents(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 500
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0


def test_pipeline_leaves_other_columns_alone(spark, small_dir):
    """Extra columns with every name that the operators use inside or give to their results."""
    names = """hits n_words n_hit items contaminated severity chance toxic size source_size target taken copies copy n_removed
        _digest digest fingerprint root component_id _cut_doc _cut_spans _mix_source key doc spans a.b _others""".split()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES:
        kept, plain = stage(spark, extra, small_dir), stage(spark, docs, small_dir)
        assert kept.columns[:len(extra.columns)] == extra.columns, name
        rows = kept.select(*[F.col(f"`{c}`") for c in kept.columns]).collect()
        assert all(row[extra.columns.index(c)] == f"{c} {row['doc_id']}" for row in rows for c in names), name
        assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in plain.select("doc_id").collect()), name
