"""The best documents for each item by the words that they share.

One pass over the documents keeps the item terms of each. A second one builds a
K2-treap (``treap``) for each batch of documents and searches it for every item,
with the best documents found so far as the bar for the next batch.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pasarlens.llm.treap import Treap
from pasarlens.session import settle

ITEM_BYTES = 16 << 20  # item texts searched for at a time
PILOT = 64  # one in so many documents is ranked first, to know a bar for the others

# Letters, digits and all characters beyond ASCII make up terms; A-Z are lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


def item_postings(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, counts) for every document: its number of terms and those of the vocabulary."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.append(list(held.keys()))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(index, f"id {rows.schema['id'].dataType.simpleString()}, n long, terms array<int>, "
                                  "counts array<long>")


def term_weights(postings: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """floor(1000 ln((2 N + 2) / (2 df + 1))) for each term of the vocabulary."""
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # the vocabulary at most
    frequency = np.zeros(n_terms, np.int64)
    for row in held:
        frequency[row["term"]] = row["count"]
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)


def _grid(batch: pa.RecordBatch, weights: np.ndarray, row_of: np.ndarray, n_docs: int,
          n_terms: int) -> tuple[Treap, np.ndarray]:
    """The treap of a batch of postings, and the document in each of its columns."""
    found = batch.column(2)
    sizes = np.diff(found.offsets.to_numpy())
    term, count = found.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
    doc = np.repeat(np.arange(len(sizes)), sizes)
    norm = 75 + 25 * batch.column(1).to_numpy() * n_docs // max(n_terms, 1)
    impact = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[doc]))
    # Documents with the same rare term lie side by side, so that whole ranges can be ruled out.
    rarest = np.full(len(sizes), len(weights), np.int64)
    np.minimum.at(rarest, doc, row_of[term])
    docs = np.argsort(rarest, kind="stable")
    column = np.empty(len(docs), np.int64)
    column[docs] = np.arange(len(docs))
    some = impact > 0
    return Treap(row_of[term[some]], column[doc[some]], impact[some]), docs


def _rank_part(docs: DataFrame, items: list, k: int, id_col: str, text_col: str, item_type: str) -> DataFrame:
    """The ranking for items (id, text) whose texts fit in memory together."""
    bags = [Counter(terms(text)) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*bags)))}
    postings = settle(item_postings(docs, vocabulary, id_col, text_col), "ranking")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = term_weights(postings, len(vocabulary), n_docs)
    row_of = np.empty(len(weights), np.int64)
    row_of[np.argsort(-weights, kind="stable")] = np.arange(len(weights))
    asked = [(row_of[[vocabulary[t] for t in bag]], np.array(list(bag.values()), np.int64)) for bag in bags]
    id_type = postings.schema["id"].dataType.simpleString()

    def search(rows: DataFrame, floors: list[int]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[list] = [[] for _ in asked]
            for batch in batches:
                grid, docs = _grid(batch, weights, row_of, n_docs, n_terms)
                ids = batch.column(0).to_pylist()
                order = np.empty(len(ids), np.int64)
                order[sorted(range(len(ids)), key=lambda i: (ids[docs[i]] is None, ids[docs[i]]))] = np.arange(len(ids))
                for i, (rows, times) in enumerate(asked):
                    if not len(rows):
                        continue
                    floor = max(floors[i], best[i][-1][0] if len(best[i]) == k else 1)
                    columns, scores = grid.search(rows, times, k, floor, order)
                    new = [(score, ids[docs[c]]) for c, score in zip(columns.tolist(), scores.tolist())]
                    best[i] = sorted(best[i] + new, key=lambda r: (-r[0], r[1] is None, r[1]))[:k]
            rows = [(i, doc, score) for i, found in enumerate(best) for score, doc in found]
            item, doc, score = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc), pa.array(score, pa.int64())],
                                             names=["item", "id", "score"])

        return rows.mapInArrow(run, f"item int, id {id_type}, score long")

    # The k-th best score among some documents is a bar that the best of all must reach.
    floors = [1] * len(items)
    pilot = search(postings.where(F.pmod(F.xxhash64("id"), F.lit(PILOT)) == 0), floors)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    top = lambda found: found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    for row in top(pilot).where(F.col("rank") == k).collect():  # one row for each item
        floors[row["item"]] = row["score"]
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)],
                                              f"item int, item_id {item_type}")
    return top(search(postings, floors)).join(F.broadcast(names), "item").select(
        "item_id", "rank", F.col("id").alias(id_col), "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, id, score): the ``k`` highest-scoring documents of every item.

    A term that occurs tf times in a document of n terms adds
    w * (10^9 tf div (1000 tf + 12 m)) for each of its occurrences in the item,
    where w falls with the number of documents that hold the term and m grows
    with n. Documents that share no term with an item are not listed. Equal
    scores are ordered by id, missing ids last. Null and empty texts have no
    terms. Repeated rows of ``docs`` are documents of their own, repeated rows
    of ``items`` count once, and other columns play no part.
    """
    asked = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    asked = settle(asked, "ranking")
    item_type = asked.schema["id"].dataType.simpleString()
    parts = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    ranked = [_rank_part(docs, [tuple(r) for r in asked.where(part == i).collect()], k, id_col, text_col, item_type)
              for i in range(parts)]
    return reduce(DataFrame.union, ranked)
