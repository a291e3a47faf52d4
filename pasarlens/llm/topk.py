"""Exact nearest vectors by inner product, with block-at-a-time pruning.

Vectors lie in blocks of neighbouring rows. For each query, the largest value a
block can give is the sum over its dimensions of the best term there: the query's
component times the block's largest or smallest one. Blocks are scored from the
highest such bounds down, each only for the queries whose bound there still reaches
their k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from pasarlens.session import settle

PACK = "ids binary, vectors binary, width int, kind string"
NONE = np.iinfo(np.int64).max
LOWEST = -NONE


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of (id, vector) as matrices of at most ``rows`` neighbouring rows, in the smallest whole-number type."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                ids, lists = batch.slice(start, rows).columns
                lengths = pc.list_value_length(lists).to_numpy()
                matrix = np.zeros((len(ids), lengths.max()), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                small = next(m for m in map(matrix.astype, ("int8", "int16", "int32", "int64")) if np.array_equal(m, matrix))
                yield pa.RecordBatch.from_pydict({
                    "ids": [ids.to_numpy().astype(np.int64).tobytes()], "vectors": [small.tobytes()],
                    "width": pa.array([matrix.shape[1]], pa.int32()), "kind": [small.dtype.name]})

    return vectors.mapInArrow(gather, PACK)


def unpack(ids: bytes, vectors: bytes, width: int, kind: str, wide: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; vectors are filled up to ``wide`` components with zeros."""
    names = np.frombuffer(ids, np.int64)
    matrix = np.zeros((len(names), wide), np.int64)
    matrix[:, :width] = np.frombuffer(vectors, kind).reshape(len(names), width)
    return names, matrix


def as_exact(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in the floating-point type that multiplies fastest and keeps all products exact, if there is one."""
    largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (queries, vectors)]
    reach = largest[0] * largest[1] * queries.shape[1]
    kind = np.float32 if reach < 2 ** 23 else np.float64 if reach < 2 ** 52 else np.int64
    return queries.astype(kind), vectors.astype(kind)


def nothing_yet(queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) before any vector was seen."""
    return np.full((queries, k), LOWEST), np.full((queries, k), NONE)


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   so_far: tuple[np.ndarray, np.ndarray], block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of each query's best vectors, best first, among these and the best ``so_far``."""
    (scores, names), k = (x.copy() for x in so_far), so_far[0].shape[1]
    starts = np.arange(0, len(ids), block)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for at in np.argsort(-bounds.sum(axis=0, dtype=float), kind="stable"):
        # A block whose bound equals the k-th score may hold a smaller id with that score.
        live = np.flatnonzero(bounds[:, at] >= scores[:, -1].astype(bounds.dtype))
        part = slice(starts[at], starts[at] + block)
        found = queries[live] @ vectors[part].T
        hits = np.flatnonzero(found >= scores[live, -1].astype(found.dtype)[:, None])
        row, column = np.divmod(hits, found.shape[1])
        row, name, score = live[row], ids[part][column], found.ravel()[hits].astype(np.int64)
        better = (score > scores[row, -1]) | (score == scores[row, -1]) & (name < names[row, -1])
        better &= name != query_ids[row]
        changed = np.unique(row[better])
        row = np.concatenate([np.repeat(changed, k), row[better]])
        score = np.concatenate([scores[changed].ravel(), score[better]])
        name = np.concatenate([names[changed].ravel(), name[better]])
        order = np.lexsort((name, -score, row))
        best = order[np.searchsorted(row[order], changed)[:, None] + np.arange(k)]
        scores[changed], names[changed] = score[best], name[best]
    return scores, names


def quantized(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null for a vector with a null or non-finite one."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, whole)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, pack_rows: int = 4096, query_rows: int = 512,
          groups: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, ties to smaller ids.

    Both tables hold (vec_id, vector) with whole numbers. Rows without an id or a
    vector take no part, and a query is never its own answer. A shorter vector
    counts as filled up with zeros. All packs of queries meet all packs of vectors:
    vectors are dealt into ``groups`` and queries into parts, and each part meets
    each group in a task of its own, where a pack of queries keeps one list of its
    best vectors so far. Both sides are shuffled there, however small they look:
    a broadcast would send every copy of them through the driver.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    index = settle(pack(vectors.where(usable).select("vec_id", "vector"), pack_rows))
    total = index.agg(F.sum(F.length("ids"))).first()[0] or 0
    # Large groups give few lists to merge; beyond two million vectors one would strain a task.
    groups = groups or max(min(16, total // 8 // 65_536), total // 8 // 2_000_000) + 1
    wanted = queries.where(usable).select("vec_id", "vector")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(-(-tasks // groups), wanted.count() // query_rows + 1)
    asked = settle(pack(wanted.repartition(parts), query_rows).withColumn("part", F.spark_partition_id()))

    cell = ["part", "group"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")).withColumn("part", every(parts))
    asked = asked.select("part", *[F.col(c).alias(f"q_{c}") for c in asked.columns if c != "part"], every(groups).alias("group"))
    index, asked = (side.repartition(4 * groups * parts, *cell) for side in (index, asked))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(query_ids: np.ndarray, scores: np.ndarray, names: np.ndarray) -> pd.DataFrame:
            found = names != NONE
            return pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": names[found],
                                 "score": scores[found]})

        at, query_ids, best = None, None, None
        for batch in batches:
            for row in batch.itertuples():
                wide = max(row.width, row.q_width)
                ids, matrix = unpack(row.ids, row.vectors, row.width, row.kind, wide)
                if row.q_ids != at:  # the join lists a pack of queries with one vector pack after the other
                    if at is not None:
                        yield rows(query_ids, *best)
                    at, best = row.q_ids, nothing_yet(len(row.q_ids) // 8, k)
                query_ids, wanted = unpack(row.q_ids, row.q_vectors, row.q_width, row.q_kind, wide)
                wanted, matrix = as_exact(wanted, matrix)
                best = best_in_blocks(query_ids, wanted, ids, matrix, best)
        if at is not None:
            yield rows(query_ids, *best)

    found = asked.hint("merge").join(index, cell).drop(*cell).mapInPandas(score, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
