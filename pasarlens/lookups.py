"""Lookup tables: size-checked broadcasts and lists of names inside expressions.

Gazetteers, keyword maps and term lists are small by nature, but they are data,
so their size is checked before they are broadcast. Above the bound a lookup
falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Largest lookup broadcast to every executor, in rows.
BROADCAST_ROW_LIMIT = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for ``df`` only when its row count is within ``limit``."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def text_list(values: list[str | None]) -> Column:
    """One constant array of strings; its length does not deepen the expression."""
    return F.lit(values).cast("array<string>") if values else F.expr("cast(array() as array<string>)")
