"""Product specification extraction from titles: flavor, pack size, variant.

Flavors and variants come from a vocabulary table (``term``, ``kind``,
``priority``). The terms become one constant array in priority order, so a
vocabulary may have any number of terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.functions.text import once
from pasarlens.lookups import text_list

# Pack size: a number (ASCII digits, optionally one '.' or ',' and more digits),
# optional white space, then a unit that ends at a word boundary.
WEIGHT_PATTERN = (r"(?iU)([0-9]+(?:[.,][0-9]+)?)\s*"
                  r"(kilogram|gram|liter|ltr|kg|gr|ml|g|l)(?![\p{L}\p{N}_])")

# Unit spellings and the unit each one is reported as. Litres are relabelled
# as ml without scaling, matching the published table.
UNIT_LABELS = {
    "g": "g", "gr": "g", "gram": "g",
    "kg": "kg", "kilogram": "kg",
    "ml": "ml", "l": "ml", "ltr": "ml", "liter": "ml",
}


def extract_weight(title: Column) -> Column:
    """Pack size of the first size mention, such as ``68g`` or ``1.5ml``; NULL if none."""
    labels = F.create_map(*[F.lit(x) for pair in UNIT_LABELS.items() for x in pair])

    def label(mention: Column) -> Column:
        number = F.regexp_extract(mention, r"^[0-9.,]+", 0)
        unit = F.lower(F.regexp_extract(mention, r"\p{L}+$", 0))
        return F.when(mention != "", F.concat(F.translate(number, ",", "."), F.try_element_at(labels, unit)))

    return once(F.regexp_extract(title, WEIGHT_PATTERN, 0), label)


def vocabulary(terms: DataFrame, kind: str) -> list[str]:
    """Terms of one kind in ascending priority (ties by term id)."""
    rows = (terms.filter(F.col("kind") == kind).select("term", "priority", "term_id")
            .orderBy("priority", "term_id").collect())
    return [r["term"] for r in rows if r["term"] is not None]


def first_term(title: Column, terms: list[str], as_label: bool = False,
               whole_word: bool = False) -> Column:
    """First term, in list order, that is a substring of the lower-cased title.

    Matches inside words count (``candy`` contains ``can``) unless
    ``whole_word`` is set, which requires word boundaries around the term.
    With ``as_label`` spaces in the term become underscores. NULL titles and
    titles without a match give NULL.
    """
    def found(lowered: Column, term: Column) -> Column:
        if not whole_word:
            return lowered.contains(term)
        return F.rlike(lowered, F.concat(F.lit(r"(?U)(?<![\p{L}\p{N}_])\Q"), term, F.lit(r"\E(?![\p{L}\p{N}_])")))

    first = once(F.lower(title), lambda lowered: F.get(F.filter(text_list(terms), lambda term: found(lowered, term)), F.lit(0)))
    return F.translate(first, " ", "_") if as_label else first


# Grams or millilitres per unit, for the correctly scaled pack quantity.
UNIT_SCALE = {"g": 1, "gr": 1, "gram": 1, "kg": 1000, "kilogram": 1000,
              "ml": 1, "l": 1000, "ltr": 1000, "liter": 1000}
UNIT_DIMENSION = {"g": "g", "gr": "g", "gram": "g", "kg": "g", "kilogram": "g",
                  "ml": "ml", "l": "ml", "ltr": "ml", "liter": "ml"}


def pack_quantity(title: Column) -> Column:
    """The first size mention scaled to grams or millilitres: struct(quantity, unit).

    Unlike ``extract_weight`` (which keeps the published spelling, where litres
    are relabelled without scaling), ``1,5 Liter`` gives (1500.0, 'ml').
    """
    number = F.regexp_extract(title, WEIGHT_PATTERN, 1)
    unit = F.lower(F.regexp_extract(title, WEIGHT_PATTERN, 2))
    scale, dim = F.lit(None).cast("int"), F.lit(None).cast("string")
    for spelling in UNIT_SCALE:
        scale = F.when(unit == spelling, F.lit(UNIT_SCALE[spelling])).otherwise(scale)
        dim = F.when(unit == spelling, F.lit(UNIT_DIMENSION[spelling])).otherwise(dim)
    qty = F.regexp_replace(number, ",", ".").try_cast("double") * scale
    return F.when(number != "", F.struct(qty.alias("quantity"), dim.alias("unit")))
