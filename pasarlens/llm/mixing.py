"""Mixing the sources of a corpus to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.llm.common import word_count
from pasarlens.lookups import broadcast_if_small
from pasarlens.operators.combine import global_rank
from pasarlens.session import settle

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeat_limit: float = 3) -> DataFrame:
    """(source, source_size, target): the words each source should give to the mix.

    ``sizes`` holds (source, source_size), one row per source. Sources take the
    weights in turn, in code point order with null last, and share the total size
    by weight. No target exceeds ``repeat_limit`` times its source's size: the
    excess is shared again among the others until none is above.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "place")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    shares = settle(ranked.select("source", "source_size", F.element_at(
        turns, ((F.col("place") - 1) % len(weights) + 1).cast("int")).alias("weight")))
    limit = F.col("source_size") * float(repeat_limit)
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        # Sources whose share at this level is over their limit give exactly their limit.
        capped = F.col("weight") * level > limit
        given, count, rest = shares.agg(
            F.sum(F.when(capped, limit)), F.count_if(capped), F.sum(F.when(~capped, F.col("weight")))).first()
        if count == full or not rest:
            break
        full, level = count, (total - (given or 0.0)) / rest
    return shares.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def draw(*keys: Column, seed: int) -> Column:
    """A number from 0 to below 1 that depends only on the keys and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeat_limit: float = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken.

    A source's repetition rate is its target over its size. Each document is
    taken floor(rate) times, and once more with a probability equal to the
    fraction, by a draw from its id and text: reruns agree. ``taken`` counts the
    words of all copies. Null texts have size 0; null sources form one source.
    Rows repeated in full share one draw. Columns of ``docs`` that have the name
    of an added one are replaced.
    """
    sized = docs.withColumn("size", word_count(F.col(text_col)))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = settle(source_targets(sizes, weights, repeat_limit)).select(
        F.col("source").alias("_mix_source"), F.col("source_size").alias("_mix_size"),
        F.col("target").alias("_mix_target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = draw(F.col(id_col), F.col(text_col), seed=seed)
    joined = sized.join(broadcast_if_small(targets), F.col(source_col).eqNullSafe(F.col("_mix_source")))
    return (joined.withColumns({"source_size": F.col("_mix_size"), "target": F.col("_mix_target")})
            .drop("_mix_source", "_mix_size", "_mix_target")
            .withColumn("copies", (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per taken copy of each document, numbered from 1 in ``copy``."""
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("copies"))
