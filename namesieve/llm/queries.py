"""Queries that run each operator with its production settings on a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Queries that train on labels hold out one fold
of the documents and flag it, so that accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.llm.decontamination import find_contamination
from namesieve.llm.documents import in_fold
from namesieve.llm.language import fit_languages, identify_languages
from namesieve.llm.licenses import scan_licenses
from namesieve.llm.mixing import cyclic_weights, plan_mix
from namesieve.llm.neighbours import build_index, nearest_neighbours
from namesieve.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from namesieve.llm.repeats import remove_duplicate_spans
from namesieve.llm.simhash import group_near_duplicates
from namesieve.llm.toxicity import fit_toxicity, score_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licences, the most restrictive category and the supporting sentences."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remaining text."""
    return remove_duplicate_spans(
        read_table(spark, sf_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint of 3-word shingles and its connected component.

    Documents are linked if their Hamming distance is at most 3. Each component is identified by its minimum id.
    """
    groups = group_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on the three quarters of documents that are not ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence, excluding ``held_out`` labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "words", "evidence"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words in 10-gram benchmark matches and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0"), count=10
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's combined and per-view quality scores, excluding ``held_out`` labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    scored = score_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    )
    meets_threshold = (F.col("score") >= QUALITY_THRESHOLD).alias("keep")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        meets_threshold,
        "content_score",
        "page_score",
    )
