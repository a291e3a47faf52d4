"""Cleaning landed listing records into the curated products table.

The order of steps follows the published table's definition: subcategory from
the search keyword, first record per product URL in ingest order, incomplete
rows dropped, numbers parsed, seller city and province resolved, specs read
from the title, price buckets relative to the subcategory median (zero prices
still included), rating labels, and finally only positively priced rows kept.

Every step is a column expression or a size-checked broadcast join, so the only
shuffles are the deduplication by URL and the median per subcategory, both of
which combine partially before the shuffle and therefore tolerate hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from pasarlens.functions.bands import rating_category
from pasarlens.functions.parsing import (json_blank, normalize_price, normalize_sold_count,
                                         parse_decimal_or_zero, parse_iso_timestamp,
                                         parse_whole_or_zero)
from pasarlens.functions.specs import extract_weight, first_term, vocabulary
from pasarlens.functions.text import empty_to_null, strip_unicode
from pasarlens.lookups import broadcast_if_small, row_count_at_most, text_list
from pasarlens.operators.terms import FEW, add_first_term
from pasarlens.session import settle
from pasarlens.schemas import PRODUCT_COLUMNS, RAW_COLUMNS, RAW_LISTING_SCHEMA

DEFAULT_SUBCATEGORY = "snacks"
INGEST_ORDER = ("source_file", "file_pos")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Select exactly the schema's columns in its order.

    Absent columns are added as typed NULLs, extra columns dropped and present
    ones cast to the declared type.
    """
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in df.columns
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate landed batches by column name, keeping duplicates."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def assign_subcategory(raw: DataFrame, keywords: DataFrame,
                       default: str = DEFAULT_SUBCATEGORY) -> DataFrame:
    """Replace ``subcategory`` by the keyword map's value for the exact ``_keyword``.

    Unknown or missing keywords give ``default``; the collector's own
    subcategory is ignored.
    """
    lookup = broadcast_if_small(
        keywords.groupBy("keyword").agg(F.min("subcategory").alias("_mapped")))
    joined = raw.join(lookup, raw["_keyword"] == lookup["keyword"], "left")
    mapped = F.coalesce(F.col("_mapped"), F.lit(default)).alias("subcategory")
    cols = [mapped if c == "subcategory" else raw[c] for c in raw.columns]
    if "subcategory" not in raw.columns:
        cols.append(mapped)
    return joined.select(*cols)


def url_group(url: Column) -> Column:
    """Grouping key of a product URL: NULL and '' form one group."""
    return F.when(url != "", url)


def dedup_listings(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First record per product URL (per ``by`` group) in ingest order.

    A ``row_number() == 1`` filter, which Spark plans with a partial group
    limit on every partition before the shuffle: each partition forwards at
    most one row per URL, so a URL group holding a large share of the rows
    (such as the blank URL) never lands whole in one task. Re-delivered files
    repeat identical rows, so the first row is unambiguous.
    """
    return first_per_group(raw, [*[F.col(c) for c in by], url_group(F.col("product_url"))],
                           [F.col(c) for c in INGEST_ORDER])


def first_per_group(df: DataFrame, keys: list, order: list) -> DataFrame:
    """The first row of every ``keys`` group in ``order`` (skew-safe, see above)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .where(F.col("_first_rank") == 1).drop("_first_rank"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows whose raw price or sold count is missing or a blank JSON string."""
    return df.filter(~json_blank(F.col("price")) & ~json_blank(F.col("sold_count")))


def parse_metrics(df: DataFrame) -> DataFrame:
    """Parse price, sold count, rating and review count; shop rating is 0."""
    return (df.withColumn("price", normalize_price(F.col("price")))
            .withColumn("sold_count", normalize_sold_count(F.col("sold_count")))
            .withColumn("rating", parse_decimal_or_zero(F.col("rating")))
            .withColumn("review_count", parse_whole_or_zero(F.col("review_count")))
            .withColumn("shop_rating", F.lit(0.0)))


def _best_province(gazetteer: DataFrame, key: Column, name: str) -> DataFrame:
    """One province per gazetteer name key: smallest priority, then place id."""
    return (gazetteer.groupBy(key.alias(f"_{name}_key"))
            .agg(F.min_by("province", F.struct("priority", "place_id")).alias(f"_{name}_prov")))


KAB_PREFIX = r"^Kab\.\s*"


def resolve_provinces(df: DataFrame, gazetteer: DataFrame,
                      location_col: str = "shop_location") -> DataFrame:
    """Add ``shop_city`` (trimmed location) and ``shop_province``.

    The province is tried in order: the gazetteer city equal to the city; for
    ``Kab. X``, the city equal to ``X``; the city equal ignoring case. Names
    with several gazetteer rows resolve to the smallest priority, then place id.
    ``Kab. X`` stays a separate area from ``X`` where the gazetteer lists it.
    """
    city = strip_unicode(F.col(location_col))
    df = df.withColumn("shop_city", F.when(city != "", city))
    exact = broadcast_if_small(_best_province(gazetteer, F.col("city"), "exact"))
    folded = broadcast_if_small(_best_province(gazetteer, F.lower(F.col("city")), "folded"))
    stripped_city = F.when(F.col("shop_city").rlike(KAB_PREFIX),
                           F.regexp_replace(F.col("shop_city"), KAB_PREFIX, ""))
    out = (df.join(exact, F.col("shop_city") == F.col("_exact_key"), "left")
           .join(exact.withColumnRenamed("_exact_key", "_kab_key")
                 .withColumnRenamed("_exact_prov", "_kab_prov"),
                 stripped_city == F.col("_kab_key"), "left")
           .join(folded, F.lower(F.col("shop_city")) == F.col("_folded_key"), "left"))
    return (out.withColumn("shop_province",
                           F.coalesce("_exact_prov", "_kab_prov", "_folded_prov"))
            .drop("_exact_key", "_exact_prov", "_kab_key", "_kab_prov",
                  "_folded_key", "_folded_prov"))


def extract_specs(df: DataFrame, terms: DataFrame, title_col: str = "product_name") -> DataFrame:
    """Add ``flavor``, ``weight`` and ``variant`` read from the title."""
    if not row_count_at_most(terms, FEW):
        df = (add_first_term(df, title_col, terms.where("kind = 'flavor'"), "flavor")
              .withColumn("flavor", F.translate("flavor", " ", "_")).withColumn("weight", extract_weight(F.col(title_col))))
        return add_first_term(df, title_col, terms.where("kind = 'variant'"), "variant")
    flavors = vocabulary(terms, "flavor")
    variants = vocabulary(terms, "variant")
    title = F.col(title_col)
    return (df.withColumn("flavor", first_term(title, flavors, as_label=True))
            .withColumn("weight", extract_weight(title))
            .withColumn("variant", first_term(title, variants)))


def relative_price_buckets(df: DataFrame, by: Sequence[str] = (),
                           cheap_below: float = 0.6, expensive_above: float = 1.5,
                           approx_accuracy: int | None = None) -> DataFrame:
    """Add ``median_price`` and ``price_bucket`` relative to the subcategory median.

    ``cheap`` below 0.6 m, ``expensive`` above 1.5 m, otherwise ``mid``; all
    ``mid`` when m is 0. The exact median aggregates partially per partition
    (value counts), so a subcategory holding most rows is not a bottleneck.
    With ``approx_accuracy`` a fixed-size quantile sketch (``percentile_approx``)
    replaces the exact value counts, for inputs with very many distinct prices.
    """
    keys = [*by, "subcategory"]
    if approx_accuracy:
        median = F.percentile_approx("price", 0.5, approx_accuracy).cast("double")
    else:
        median = F.median("price")
    medians = df.groupBy(*keys).agg(median.alias("median_price"))
    if not by:
        # One row per subcategory, and subcategories come from the bounded
        # keyword map plus one default: safe to broadcast without counting.
        medians = F.broadcast(medians)
    else:
        # One row per (group, subcategory), for example per collection day.
        medians = broadcast_if_small(medians)
    return label_price_buckets(df, medians, keys, cheap_below, expensive_above)


def label_price_buckets(df: DataFrame, medians: DataFrame, keys: Sequence[str] = ("subcategory",),
                        cheap_below: float = 0.6, expensive_above: float = 1.5) -> DataFrame:
    """Add ``median_price`` and ``price_bucket`` from a table of medians (see ``relative_price_buckets``)."""
    joined = (df.join(medians, _null_safe_on(df, medians, keys), "left")
              .select(df["*"], medians["median_price"]))
    m = F.col("median_price")
    bucket = (F.when(m == 0, "mid")
              .when(F.col("price") < cheap_below * m, "cheap")
              .when(F.col("price") > expensive_above * m, "expensive")
              .otherwise("mid"))
    return joined.withColumn("price_bucket", bucket)


def prepare_priced(raw: DataFrame, keywords: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Subcategory, first row per URL, completeness filter and number parsing."""
    return parse_metrics(drop_incomplete(dedup_listings(assign_subcategory(raw, keywords), by)))


def clean_listings(raw: DataFrame, keywords: DataFrame, gazetteer: DataFrame,
                   terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The whole cleaning job: landed records to the 19 curated columns.

    ``by`` cleans each group on its own (for example one collection day), with
    deduplication and medians computed within the group; those columns are kept
    in front of the curated ones.

    The deduplicated, parsed rows are written once as a Parquet table under the
    session's checkpoint folder (shared storage): the median pass and the main
    pass then read them instead of deduplicating twice, and a lost executor does
    not force a recomputation from the landed files. Parquet keeps that
    intermediate compact (columnar, compressed).
    """
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raw = raw.select("*", *[F.lit(None).cast(RAW_LISTING_SCHEMA[c].dataType).alias(c)
                                for c in missing])
    return curate_priced(settle(prepare_priced(raw, keywords, by), "clean_listings"), gazetteer, terms, by)


def curate_priced(df: DataFrame, gazetteer: DataFrame, terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The curated columns of the rows of ``prepare_priced``, which are read twice: for the medians and as rows."""
    df = describe_listings(df, gazetteer, terms)
    df = relative_price_buckets(df, by)
    df = df.filter(F.col("price") > 0)
    return curated_columns(df, by)


TEXT_COLUMNS = {"shop_location", "shop_city", "shop_province", "product_name", "category",
                "subcategory", "shop_name", "product_url", "flavor", "weight", "variant",
                "price_bucket", "rating_category"}


def describe_listings(df: DataFrame, gazetteer: DataFrame, terms: DataFrame) -> DataFrame:
    """Row-local curation: city and province, specs, rating label, parsed timestamp."""
    df = resolve_provinces(df, gazetteer)
    df = extract_specs(df, terms)
    df = df.withColumn("rating_category", rating_category(F.col("rating")))
    return df.withColumn("timestamp", parse_iso_timestamp(F.col("timestamp")))


def curated_columns(df: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """The 19 curated columns (after ``by`` and before ``extra``), '' turned into NULL."""
    out = [F.col(c) for c in by]
    out += [empty_to_null(F.col(c)).alias(c) if c in TEXT_COLUMNS else F.col(c)
            for c in PRODUCT_COLUMNS]
    out += [F.col(c) for c in extra]
    return df.select(*out)


def filter_region(raw: DataFrame, gazetteer: DataFrame,
                  location_col: str = "shop_location") -> DataFrame:
    """Keep records whose lower-cased location contains a covered place or province.

    Tokens are every gazetteer province and city, lower-cased, with a leading
    ``kab. `` removed; substring matches inside longer names count. NULL and
    '' locations fail.
    """
    rows = (
        gazetteer.select(F.explode(F.array(F.col("city"), F.col("province"))).alias("name"))
        .select(F.regexp_replace(F.lower("name"), r"^kab\. ", "").alias("token"))
        .where(F.col("token").isNotNull() & (F.col("token") != "")).distinct()
        .orderBy("token").collect())
    loc = F.lower(F.col(location_col))
    return raw.filter((loc != "") & F.exists(text_list([r["token"] for r in rows]), loc.contains))
