"""A training corpus from raw documents, in five stages.

``run(spark, tables_dir)`` applies them to ``<tables_dir>/documents.parquet``.
Each stage takes what the one before it kept, as (spark, docs, tables_dir), and
its result is written before the next one reads it. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pasarlens.llm import decontamination, mixing, severity, simhash, substrings
from pasarlens.session import settle
from pasarlens.sources.tables import Tables


USED = ("doc_id", "text", "source")


def _shield(docs: DataFrame) -> DataFrame:
    """The columns that the operators use, and all others in one column.

    So the names that operators give their results never meet those of ``docs``.
    """
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in USED])
    return docs.select(*USED, others.alias("_others"))


def _unshield(found: DataFrame, columns: list[str], *extra: Column, **changed: Column) -> DataFrame:
    """The ``columns`` of a shielded table again, some of them ``changed``."""
    return found.select(*[changed.get(c, F.col(c) if c in USED else F.col("_others").getField(c)).alias(c)
                          for c in columns], *extra)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, by a model of the labelled ones."""
    labels = severity.label_grades(Tables(spark, tables_dir).labels)
    graded = severity.grade_documents(_shield(docs), severity.train(docs, labels))
    return _unshield(graded.where("not toxic"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link at two bits or fewer."""
    return _unshield(simhash.keep_first(_shield(docs), shingle=3, max_distance=2), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 50 words that an earlier document holds.

    A document that loses all its words goes; one that had none to begin with stays.
    """
    left = substrings.remove_repeats(_shield(docs), window=50).where("n_removed = 0 or n_removed < n_words")
    changed = {}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("_others.n_chars")).cast(docs.schema["n_chars"].dataType)
    return _unshield(left, docs.columns, **changed)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    found = decontamination.contamination(_shield(docs), Tables(spark, tables_dir).benchmark, window=13, share=20)
    return _unshield(found.where("not contaminated"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for, with the copy's number.

    The number is in ``copy``, or in ``copy_no`` where the documents have such a column.
    """
    number = F.col("copy").alias("copy_no" if "copy" in docs.columns else "copy")
    return _unshield(mixing.emit_copies(mixing.mix_sources(_shield(docs))), docs.columns, number)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus made from all documents of the folder."""
    docs = Tables(spark, tables_dir).documents
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, tables_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
