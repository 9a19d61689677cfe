"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes the Spark session, the documents output by the previous stage, and the input
table directory. All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.llm.jaccard import drop_near_duplicates
from grandstand.llm.mixing import mix_sources
from grandstand.llm.packing import pack_sequences
from grandstand.llm.quality_rules import filter_quality
from grandstand.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    cycling_weights,
    read_documents,
)
from grandstand.llm.repeats import remove_repeats
from grandstand.llm.tokens import vocabulary_path
from grandstand.scratch import scratch_scope
from grandstand.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any standard quality rule."""
    return filter_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and recompute `n_chars` if present."""
    deduplicated = remove_repeats(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, using each document at most three times."""
    return mix_sources(docs, cycling_weights(), volume=1.0, max_repeats=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_sequences(docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID)


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to storage."""
    docs = read_documents(spark, sf_dir)
    *document_stages, (_, last_stage) = STAGES
    with scratch_scope(spark) as materialize_result:
        for _, stage in document_stages:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
