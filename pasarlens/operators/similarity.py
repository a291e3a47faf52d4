"""Pairs of similar sets and words, found through what they share.

Both joins compare only rows that have a rare part in common, never all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.session import settle


def similar_sets(sets: DataFrame, key: str, tokens: str, threshold: float, within: Sequence[str] = ()) -> DataFrame:
    """(left, right, similarity) for keys whose token sets have a Jaccard similarity of ``threshold`` or more.

    ``sets`` has one row for each key, and ``tokens`` an array without repeats.
    Only rows that agree in the columns ``within`` are compared. Each pair comes
    once, with ``left`` below ``right``. Two sets this similar must share one of
    their rarest tokens, so only these are joined on (prefix filter), and only
    between sets of similar size.
    """
    rows = sets.select(F.col(key).alias("key"), F.col(tokens).alias("tokens"), *within).where(F.size("tokens") > 0)
    each = rows.select("key", *within, F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    frequency = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = each.join(frequency, "token").groupBy("key", "size", *within).agg(
        F.sort_array(F.collect_list(F.struct("n", "token"))).alias("ranked"))
    shared = F.ceil(F.col("size") * threshold - 1e-9)  # tokens that a similar set must share
    rare = settle(ranked.select("key", "size", *within, F.explode(F.slice(
        F.col("ranked.token"), F.lit(1), (F.col("size") - shared + 1).cast("int"))).alias("token")), "similar_sets")
    other = rare.select(F.col("key").alias("other"), F.col("size").alias("other_size"), "token", *within)
    pairs = rare.join(other, ["token", *within]).where(
        (F.col("key") < F.col("other")) & (F.least("size", "other_size") >= threshold * F.greatest("size", "other_size") - 1e-9))
    pairs = pairs.select("key", "other").distinct()
    full = rows.select("key", "tokens")
    joined = pairs.join(full, "key").join(full.toDF("other", "other_tokens"), "other")
    common = F.size(F.array_intersect("tokens", "other_tokens"))
    similarity = common / (F.size("tokens") + F.size("other_tokens") - common)
    return joined.select(F.col("key").alias("left"), F.col("other").alias("right"), similarity.alias("similarity")).where(
        F.col("similarity") >= threshold - 1e-9)


def _without_one_letter(word: Column) -> Column:
    """The word itself and the word without each one of its letters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), shorter))


def likely_misspellings(words: DataFrame, min_length: int = 5, max_length: int = 40, ratio: int = 20) -> DataFrame:
    """(word, spelling): the frequent word that a rare one is a slip of.

    ``words`` holds distinct words and their counts n. A slip changes, adds, drops
    or swaps one letter, and the right spelling occurs at least ``ratio`` times as
    often. Words outside the given lengths are taken as they are.
    """
    keyed = words.where(F.length("word").between(min_length, max_length)).select(
        "word", "n", F.explode(_without_one_letter(F.col("word"))).alias("piece"))
    right = keyed.select("piece", F.col("word").alias("spelling"), F.col("n").alias("spelling_n"))
    near = keyed.join(right, "piece").where(F.col("spelling_n") >= ratio * F.col("n"))
    return near.groupBy("word").agg(F.min_by("spelling", F.struct(-F.col("spelling_n"), "spelling")).alias("spelling"))


def follow_links(links: DataFrame, source: str, target: str) -> DataFrame:
    """``links`` with each ``target`` replaced by the last one on the way from it.

    Each pass doubles the steps taken. The links must not lead back to a source.
    """
    reached = settle(links.select(source, target), "links")
    while True:
        onward = reached.select(F.col(source).alias(target), F.col(target).alias("_further"))
        if reached.join(onward, target, "left_semi").isEmpty():
            return reached
        reached = settle(reached.join(onward, target, "left").select(
            source, F.coalesce("_further", target).alias(target)), "links")
