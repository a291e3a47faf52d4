"""Standard product names, measured on labelled titles; all titles here are made up for the tests."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pasarlens.operators import similarity
from pasarlens.operators.titles import standardize_titles
from pasarlens.sources.tables import Tables

# Each line holds titles of one product; titles of different lines are different products.
LABELLED = [
    ["Tiga Putri Keripik Singkong Balado 500 gram", "[PROMO] TIGA PUTRI Keripik Singkong Balado 0,5 kg",
     "Keripik Singkong Tiga Putri Balado 500g Sachet", "** tiga putri keripik singkong  BALADO 500 Gr - Gurih Murah Ready Stock",
     "Tiga Putri Kerpik Singkong Balado 500gr", "Tiga Putri Singkong Keripik Balado 500 g"],
    ["Tiga Putri Keripik Singkong Balado 250 gram", "Tiga Putri Keripik Singkong Balado 250g Candy Jar"],
    ["Tiga Putri Keripik Singkong Keju 500g", "Tiga Putri Keripik Singkong CHEESE 500 gr", "Cheese Keripik Singkong Tiga Putri 500 gram"],
    ["Tiga Putri Keripik Kentang Balado 500g", "✨ Tiga Putri Keripik Kentang Balado 500 g"],
    ["Awan Gula Permen Mint 68g", "Awan Gula Permen Mint (Terlaris) 68 gram", "Permen Mint Awan Gula 68 gr Toples"],
    ["Awan Gula Permen Mint Mint 68g"],
    ["Awan Gula Permen Karet 68g", "PROMO!! Awan Gula Permen Karet 68 Gram"],
    ["Kedai Kakao Permen Karet 68g", "[COD] Kedai Kakao Permen Karet 68 gram Family Pack"],
    ["Bintang Cokelat Cokelat Batang Susu 1 liter", "Bintang Cokelat Cokelat Batang MILK 1000ml", "Bintang Cokelat Batang Cokelat Susu 1 Ltr"],
    ["Bintang Cokelat Cokelat Batang Original 1 liter", "[READY STOCK] Bintang Cokelat Cokelat Batang Original 1000 ml Jar"],
    ["Kunyah Rempeyek Rumput Laut", "Kunyah Rempeyek Seaweed Pouch", "Rempeyek Kunyah Rumput Laut isi 20"],
    ["Kunyah Rempeyek", "Kunyah Rempeyek - Halal Grosir Murah"],
]


def test_labelled_titles(spark, tables_dir):
    t = Tables(spark, tables_dir)
    made = spark.createDataFrame([(title,) for group in LABELLED for title in group], "product_name string")
    found = standardize_titles(t.products.select("product_name").union(made), t.spec_terms)
    names = {r.product_name: r.standard_name for r in found.collect()}
    label = {title: i for i, group in enumerate(LABELLED) for title in group}
    pairs = [(label[a] == label[b], names[a] == names[b], a, b) for a, b in combinations(label, 2)]
    missed = [p[2:] for p in pairs if p[0] and not p[1]]
    merged = [p[2:] for p in pairs if p[1] and not p[0]]
    assert len(missed) <= 0.1 * sum(p[0] for p in pairs), missed
    assert not merged
    assert names["[PROMO] TIGA PUTRI Keripik Singkong Balado 0,5 kg"] == "tiga putri keripik singkong balado 500g"


def test_titles_without_words_and_missing_titles(spark, odd_dir):
    t = Tables(spark, odd_dir)
    titles = spark.createDataFrame([("",), ("** 500",), (None,), ("✨",), ("Unik",), ("Unik",)], "product_name string")
    rows = {r.product_name: r for r in standardize_titles(titles, t.spec_terms).collect()}
    assert set(rows) == {"", "** 500", "✨", "Unik"}
    assert rows["✨"].standard_name is None and rows["Unik"].standard_name == "unik" and rows["Unik"].listings == 2
    assert standardize_titles(titles.where("false"), t.spec_terms).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_similar_sets_equal_a_comparison_of_all_pairs(spark, threshold):
    import random
    rng = random.Random(2)
    sets = {i: sorted(rng.sample("abcdefghij", rng.randint(0, 6))) for i in range(150)}
    frame = spark.createDataFrame([(i, s, i % 2) for i, s in sets.items()], "id int, parts array<string>, side int")
    found = {(r.left, r.right) for r in similarity.similar_sets(frame, "id", "parts", threshold, within=["side"]).collect()}
    expected = {(a, b) for a, b in combinations(sets, 2) if a % 2 == b % 2 and sets[a] and sets[b]
                and len(set(sets[a]) & set(sets[b])) >= threshold * len(set(sets[a]) | set(sets[b]))}
    assert found == expected


def test_misspellings_go_to_the_frequent_word(spark):
    counts = [("keripik", 500), ("kerpik", 2), ("keripki", 1), ("keripikk", 1), ("karipik", 3), ("kentang", 400),
              ("kripik", 300), ("mint", 900), ("mnt", 1)]
    found = similarity.likely_misspellings(spark.createDataFrame(counts, "word string, n long"))
    assert {tuple(r) for r in found.collect()} == {(w, "keripik") for w in ("kerpik", "keripki", "keripikk", "karipik")}


def test_links_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(str(i), str(i + 1)) for i in range(7)] + [("x", "3")], "a string, b string")
    assert {r.b for r in similarity.follow_links(links, "a", "b").collect()} == {"7"}


def test_one_flavor_in_two_languages(spark, odd_dir):
    from pasarlens.operators.opportunity import bilingual_flavors
    products = spark.createDataFrame([("Wafer CHEESE", 3), ("wafer keju", 4), ("rumput laut", None), (None, 9), ("polos", 1)],
                                     "product_name string, sold_count long").withColumn("subcategory", F.lit("snacks"))
    found = bilingual_flavors(products, Tables(spark, odd_dir).spec_terms).collect()
    assert {tuple(r) for r in found} == {("snacks", "keju", 2, 7), ("snacks", "rumput_laut", 1, None)}
