"""Indonesian and English names of one flavor."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Names that mean the same flavor, the reported one first.
FLAVOR_NAMES = [
    ("cokelat", "coklat", "chocolate"),
    ("stroberi", "strawberry"),
    ("vanila", "vanilla"),
    ("keju", "cheese"),
    ("mangga", "mango"),
    ("jeruk", "orange"),
    ("anggur", "grape"),
    ("pisang", "banana"),
    ("susu", "milk"),
    ("madu", "honey"),
    ("pedas", "spicy"),
    ("rumput laut", "seaweed"),
    ("ayam", "chicken"),
    ("sapi", "beef"),
]


def flavor_names(terms: DataFrame, groups: list[tuple[str, ...]] = FLAVOR_NAMES) -> DataFrame:
    """(name, flavor, priority): every name of each flavor in the vocabulary ``terms``.

    A flavor has the smallest priority of its names in the vocabulary. Flavors with
    no name there are left out, and terms outside ``groups`` are their own flavor.
    """
    spark = terms.sparkSession
    known = spark.createDataFrame([(name, group[0]) for group in groups for name in group], "name string, reported string")
    given = terms.where("kind = 'flavor' and term is not null").select(F.col("term").alias("name"), "priority")
    used = given.join(known, "name", "left").groupBy(F.coalesce("reported", "name").alias("flavor")).agg(
        F.min("priority").alias("priority"))
    every = used.join(known.withColumnRenamed("reported", "flavor"), "flavor", "left")
    return every.select(F.coalesce("name", "flavor").alias("name"), "flavor", "priority")
