"""The corpus operators applied to whole tables with production settings.

Each function takes a session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pasarlens.llm import (decontamination, extraction, languages, licenses, mixing, ranking, severity, simhash, snapshots,
                           spelling, substrings, token_trees, topk)
from pasarlens.sources.tables import Tables


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences whose notice or text each document holds."""
    return licenses.scan_licenses(Tables(spark, tables_dir).documents).select(
        "doc_id", "license", "similarity", "licenses")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = Tables(spark, tables_dir).embeddings.select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that 13-word benchmark windows cover, and the verdict."""
    t = Tables(spark, tables_dir)
    found = decontamination.contamination(t.documents, t.benchmark, window=13, share=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes of each document."""
    return mixing.mix_sources(Tables(spark, tables_dir).documents).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(Tables(spark, tables_dir).documents, shingle=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to passages of 50 words held by an earlier one."""
    found = substrings.remove_repeats(Tables(spark, tables_dir).documents, window=50)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extraction.extract_pages(Tables(spark, tables_dir).pages).select("page_id", "url", "text", "n_chars")


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after the edits in their ``edits`` column."""
    return token_trees.recount_edited(docs).select("doc_id", "n_tokens_before", "n_tokens", "n_chars_encoded")


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of each document, learned from the labelled ones."""
    t = Tables(spark, tables_dir)
    model = severity.train(t.documents, severity.label_grades(t.labels))
    return severity.grade_documents(t.documents, model).select("doc_id", "severity", "chance", "toxic")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = Tables(spark, tables_dir).documents.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = languages.train(docs.where("not held_out"), languages.read_pieces())
    return docs.withColumn("found", languages.language(F.col("text"), model, spark)).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    t = Tables(spark, tables_dir)
    return ranking.rank_documents(t.documents, t.benchmark, k=20)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of seven letters or more, with the far more frequent word one letter away.

    A repeatable share of the words loses a letter first, as typing errors would.
    """
    return spelling.group_spellings(Tables(spark, tables_dir).documents, min_length=7, min_count=2, ratio=10, thin=31)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts, with the later half of the documents arriving at a snapshot of the earlier one."""
    docs = Tables(spark, tables_dir).documents
    middle = docs.agg((F.min("doc_id") + F.max("doc_id")) / 2).first()[0]
    return snapshots.mark_copies(docs, is_new=F.col("doc_id") > F.lit(middle))
