"""Price bands and listing labels used across dashboard and opportunity jobs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The six dashboard price bands, cheapest first, with exclusive upper edges in rupiah.
PRICE_BANDS = [
    ("< 5K", 5_000),
    ("5K-15K", 15_000),
    ("15K-30K", 30_000),
    ("30K-75K", 75_000),
    ("75K-150K", 150_000),
    ("150K+", None),
]


def price_range(price: Column) -> Column:
    """Band name of a price."""
    expr = None
    for name, upper in PRICE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        elif expr is None:
            expr = F.when(price < upper, F.lit(name))
        else:
            expr = expr.when(price < upper, F.lit(name))
    return expr


def band_order(price: Column) -> Column:
    """1-based position of a price's band, cheapest first."""
    expr = None
    for i, (_, upper) in enumerate(PRICE_BANDS, start=1):
        if upper is None:
            expr = expr.otherwise(F.lit(i))
        elif expr is None:
            expr = F.when(price < upper, F.lit(i))
        else:
            expr = expr.when(price < upper, F.lit(i))
    return expr


def band_order_of_name(name: Column) -> Column:
    """1-based position of a band given its name."""
    expr = F.lit(None).cast("int")
    for i, (band, _) in reversed(list(enumerate(PRICE_BANDS, start=1))):
        expr = F.when(name == band, F.lit(i)).otherwise(expr)
    return expr


def rating_category(rating: Column) -> Column:
    """``high`` from 4.5, ``medium`` from 3.5, otherwise ``low`` (unrated counts as low)."""
    return (F.when(rating >= 4.5, "high").when(rating >= 3.5, "medium").otherwise("low"))


def fixed_price_bucket(price: Column, cheap_below: int = 15_000,
                       expensive_above: int = 75_000) -> Column:
    """``cheap`` below 15,000 rupiah, ``expensive`` above 75,000, otherwise ``mid``."""
    return (F.when(price < cheap_below, "cheap")
            .when(price > expensive_above, "expensive").otherwise("mid"))


def sample_status(rows: Column) -> Column:
    """Whether a row count supports conclusions: insufficient, limited or good."""
    return (F.when(rows < 30, "insufficient").when(rows < 50, "limited").otherwise("good"))
