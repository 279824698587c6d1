"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``. ``TABLES`` contains ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``.

Each stage consumes the full output of the previous one. All stages but the last preserve their
input columns, and an empty input produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from orderloom.llm.bpe import WORD_BPE, encode
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.quality import drop_low_quality, train_quality_model
from orderloom.llm.runtime import checkpoint_stage
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.suffix_dedup import remove_repeats
from orderloom.operators.layout import ensure_parallelism
from orderloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, low-quality and toxic texts using the base rules and the classifier."""
    docs = ensure_parallelism(docs)
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return drop_low_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes, drop emptied texts and recompute ``n_chars``."""
    deduplicated = remove_repeats(ensure_parallelism(docs), min_length=200)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        ensure_parallelism(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``n_tokens``. A null text has no tokens."""
    return encode(ensure_parallelism(docs), WORD_BPE).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each result to Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint_stage(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
