"""One standard name for the many ways in which sellers title the same product.

What is a brand, a product or a promotion is learned from the titles themselves:

- words that stand mostly in brackets or behind a dash are promotion;
- words that mostly occur side by side form one phrase (``keripik singkong``);
- phrases that mostly open a title are brands.

A standard name is brand, product, flavor and weight. Names that still differ by
a stray word are matched by the words they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pasarlens.functions.flavors import flavor_names
from pasarlens.functions.specs import UNIT_SCALE, pack_quantity, vocabulary
from pasarlens.lookups import broadcast_if_small, text_list
from pasarlens.operators.similarity import follow_links, likely_misspellings, similar_sets
from pasarlens.session import settle

# Text beside the name itself: brackets and all that follows a dash between spaces.
ASIDE = r"(?U)\[[^\]]*\]|\([^)]*\)|\s[-–|]\s[\s\S]*"
QUANTITY = rf"(?U)[0-9][0-9.,x]*\s*(?:{'|'.join(sorted(UNIT_SCALE, key=len, reverse=True))}|pcs|pc|x)?(?!\p{{L}})"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), QUANTITY, " "), F.lit(r"\p{L}+"), F.lit(0))


def title_words(titles: DataFrame, known: DataFrame) -> DataFrame:
    """(title, at, word) for the words of each title, misspelt ones put right.

    Promotion is left out: words that occur more often beside names than in them,
    unless they are ``known`` (word) to describe products.
    """
    name = F.regexp_replace("title", ASIDE, " ")
    beside = F.array_join(F.regexp_extract_all("title", F.lit(ASIDE), F.lit(0)), " ")
    inside = settle(titles.select("title", F.posexplode(_words(name)).alias("at", "word")), "titles")
    counts = inside.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    promotion = titles.select(F.explode(_words(beside)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("beside"))
    promotion = counts.join(promotion, "word").where("beside > n").join(known, "word", "left_anti").select("word")
    slips = broadcast_if_small(settle(likely_misspellings(counts), "titles"))
    spelt = inside.join(slips, "word", "left").select("title", "at", F.coalesce("spelling", "word").alias("word"))
    return spelt.join(broadcast_if_small(settle(promotion, "titles")), "word", "left_anti")


def title_phrases(words: DataFrame, fixed: DataFrame, cohesion: float = 0.4, min_count: int = 3) -> DataFrame:
    """(title, phrase, at, words): neighbouring words that belong together as one phrase.

    Two words do when they stand side by side in at least ``cohesion`` of the
    titles that hold the rarer of them, or in a ``fixed`` phrase (first, word).
    """
    in_title = Window.partitionBy("title").orderBy("at")
    pairs = words.withColumn("first", F.lag("word").over(in_title))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    beside = pairs.where("first is not null").groupBy("first", "word").agg(F.count(F.lit(1)).alias("both"))
    held = (beside.where(F.col("both") >= min_count).join(counts, "word")
            .join(counts.select(F.col("word").alias("first"), F.col("n").alias("first_n")), "first")
            .where(F.col("both") >= cohesion * F.least("n", "first_n")).select("first", "word"))
    held = broadcast_if_small(settle(held.union(fixed.select("first", "word")).distinct().withColumn("joined", F.lit(1)), "titles"))
    joined = pairs.join(held, ["first", "word"], "left").withColumn(
        "phrase_no", F.sum(F.when(F.col("joined").isNull(), 1).otherwise(0)).over(in_title))
    phrases = joined.groupBy("title", "phrase_no").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("parts"))
    return phrases.select("title", F.array_join("parts.word", " ").alias("phrase"), F.col("parts.at")[0].alias("at"),
                          F.col("parts.word").alias("words"))


def _label(quantity: Column) -> Column:
    """A pack size such as 500g or 1500ml, whatever unit the title uses."""
    number = F.regexp_replace(F.format_number(quantity["quantity"], 2), r",|\.?0+$", "")
    return F.concat(number, quantity["unit"])


def parse_titles(titles: DataFrame, terms: DataFrame, brand_share: float = 0.5, min_count: int = 3) -> DataFrame:
    """(title, brand, product, flavor, weight) for a table of distinct titles.

    A brand is a phrase that opens at least ``brand_share`` of the titles that hold
    it, and at least ``min_count``. Flavors come from ``terms``, in any language, and
    phrases with a packaging word of ``terms`` are no part of the name.
    """
    flavors = flavor_names(terms)
    parts = F.split("name", " ")
    fixed = flavors.select(F.explode(F.arrays_zip(F.slice(parts, F.lit(1), F.size(parts) - 1).alias("first"),
                                                  F.slice(parts, F.lit(2), F.size(parts)).alias("word"))).alias("p")).select("p.*")
    packaging = text_list(sorted({word for term in vocabulary(terms, "variant") for word in term.split()}))
    words = settle(title_words(titles, flavors.select(F.explode(parts).alias("word"))), "titles")
    phrases = settle(title_phrases(words, fixed, min_count=min_count)
                     .where(~F.arrays_overlap("words", packaging)), "titles")
    opening = F.min("at").over(Window.partitionBy("title")) == F.col("at")
    opens = phrases.withColumn("opens", opening.cast("int")).groupBy("phrase").agg(F.sum("opens").alias("opens"), F.count(F.lit(1)).alias("n"))
    brands = opens.where((F.col("opens") >= brand_share * F.col("n")) & (F.col("opens") >= min_count)).select(
        "phrase", F.lit(True).alias("is_brand"))
    named = (phrases.join(broadcast_if_small(settle(brands, "titles")), "phrase", "left")
             .join(broadcast_if_small(flavors.select(F.col("name").alias("phrase"), "flavor", "priority")), "phrase", "left"))
    # The usual place of a word in titles puts swapped words back in order.
    place = words.groupBy("word").agg(F.avg("at").alias("place"))
    product = (named.where("is_brand is null and flavor is null").select("title", F.explode("words").alias("word")).distinct()
               .join(place, "word").groupBy("title").agg(
                   F.array_join(F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " ").alias("product")))
    rest = named.groupBy("title").agg(
        F.min_by(F.when(F.col("is_brand"), F.col("phrase")), F.when(F.col("is_brand"), F.col("at"))).alias("brand"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("is_brand").isNull() & F.col("flavor").isNotNull(),
                                                       F.struct("priority", "flavor"))))["flavor"], " ").alias("flavor"))
    return (titles.select("title").join(rest, "title", "left").join(product, "title", "left")
            .select("title", "brand", "product", F.when(F.col("flavor") != "", F.col("flavor")).alias("flavor"),
                    _label(pack_quantity(F.col("title"))).alias("weight")))


def standardize_titles(products: DataFrame, terms: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(product_name, standard_name, brand, product, flavor, weight, listings) for every distinct title.

    Titles of one product get one name, whatever their promotion, word order,
    spelling, language of the flavor or unit of the weight. Of names with the same
    flavor and weight whose words are similar to at least ``similarity``, the one
    with most listings stands for all. Titles without any word have no name.
    """
    titles = settle(products.where("product_name is not null").groupBy(F.col("product_name").alias("title")).agg(
        F.count(F.lit(1)).alias("listings")), "titles")
    fields = ["brand", "product", "flavor", "weight"]
    parsed = settle(parse_titles(titles, terms).join(titles, "title").withColumn(
        "name", F.concat_ws(" ", *fields)), "titles")
    names = parsed.groupBy("name", *fields).agg(F.sum("listings").alias("n"))
    names = settle(names.select("name", *fields, "n", F.concat_ws("|", F.coalesce("flavor", F.lit("")), "weight").alias("same"),
                                F.array_distinct(F.split(F.concat_ws(" ", "brand", "product"), " ")).alias("words")), "titles")
    names = names.dropDuplicates(["name"])
    pairs = similar_sets(names, "name", "words", similarity, within=["same"]).select("left", "right")
    both = pairs.union(pairs.select("right", "left")).toDF("name", "other")
    rank = lambda n, name: F.struct((-n).alias("n"), name.alias("name"))
    size = names.select("name", "n")
    better = (both.join(size, "name").join(size.toDF("other", "other_n"), "other")
              .where(rank(F.col("other_n"), F.col("other")) < rank(F.col("n"), F.col("name")))
              .groupBy("name").agg(F.min_by("other", rank(F.col("other_n"), F.col("other"))).alias("standard")))
    stands = follow_links(better, "name", "standard")
    final = names.select(F.col("name").alias("standard"), *fields)
    return (parsed.select("title", "name", "listings").join(stands, "name", "left")
            .withColumn("standard", F.coalesce("standard", "name")).join(final, "standard")
            .select(F.col("title").alias("product_name"), F.when(F.col("standard") != "", F.col("standard")).alias("standard_name"),
                    *fields, "listings"))
