"""Word rules shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. ``bytes.split()`` follows the same rule.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def attach(rows: DataFrame, groups: DataFrame, key: list[str], size: str, share: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group, where single groups may hold most rows.

    ``groups`` has one row for each ``key``, and its ``size`` counts the group's
    rows. At most ``share`` groups can hold a ``share``-th of all rows: these are
    broadcast, so that no task gets a whole large group. The rest is shuffled.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * share >= total))
    small = groups.where(F.col(size) * share < total)
    return rows.join(large, key).unionByName(
        rows.join(large.select(*key), key, "left_anti").join(small, key))


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when it is full."""

    def __init__(self, compute, limit: int = 1_000_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
