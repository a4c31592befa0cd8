"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix sources by weight.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.llm.decontamination import drop_contaminated
from namesieve.llm.mixing import cyclic_weights, mix_sources
from namesieve.llm.quality import drop_low_quality, fit_quality
from namesieve.llm.queries import read_table
from namesieve.llm.repeats import deduplicate_substrings
from namesieve.llm.simhash import drop_near_duplicates
from namesieve.scratch import new_work_dir
from namesieve.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and their labels, then drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (3-word shingle SimHash, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence, and drop documents left empty."""
    return _recompute_char_count(deduplicate_substrings(docs, length=100))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3, targeting the input word count. One row per document and ``epoch``."""
    return _recompute_char_count(
        mix_sources(docs, cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3)
    )


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
