"""Predefined reports that each apply one operator to a whole corpus and summarize its output."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grandstand.llm import token_records
from grandstand.llm.chat import format_chats
from grandstand.llm.chat_template import extract_loss_texts, parse_turns
from grandstand.llm.columns import document_id, document_text, array_sum, extract_words
from grandstand.llm.fingerprints import fingerprint, fingerprint_similarity
from grandstand.llm.jaccard import find_jaccard_components
from grandstand.llm.license_templates import BASE_PHRASES
from grandstand.llm.licenses import scan_licenses
from grandstand.llm.mixing import distribute_copies_to_rows, plan_mix
from grandstand.llm.packing import pack_sequences
from grandstand.llm.quality_rules import (
    base_rules,
    evaluate_quality,
    sample_documents,
    standard_rules,
)
from grandstand.llm.repeats import find_repeats, strip_repeated_bytes
from grandstand.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from grandstand.llm.text_measures import measure_text
from grandstand.llm.tokens import ID_BYTES, vocabulary_path
from grandstand.scratch import scratch_folder
from grandstand.session import configure

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
RECORD_VOCABULARY = "byte_bpe_50k.json"
RECORD_END_ID = 0
N_SHARDS = 16


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/documents.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/conversations.parquet")


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select(document_id(), document_text())


def cycling_weights() -> Column:
    """Assign the weights 1, 2, 3, 1, 2, ... to the sources, ordered by name."""
    return F.col("source_rank") % 3 + 1


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document piece's position in the packed sequences and its token id checksum."""
    vocabulary = vocabulary_path(PACKING_VOCABULARY)
    sequences = pack_sequences(
        read_documents(spark, folder), vocabulary, PACKING_END_ID
    )
    ids = F.substr("ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    checksum = F.crc32(ids).alias("ids_crc32")
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and training targets, parsed from its windows.

    Partial digests cannot be merged, so each conversation is collected into a single row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    window = F.struct(
        "first_turn",
        new_turns.alias("turns"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "targets"
        ),
    )
    conversation_windows = (
        format_chats(conversations)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(window)).alias("windows"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    turns = F.flatten("windows.turns")
    targets = F.array_join("windows.targets", "")
    lines = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return conversation_windows.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").cast("long").alias("n_windows"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes, and where it names the three main ones."""
    base_names = [template.name for template in BASE_PHRASES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(base_names))

    def format_labels(labels: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = scan_licenses(read_documents(spark, folder)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, and describe each as it reads back from the files."""
    output_path = scratch_folder(spark, "tokens")
    vocabulary = vocabulary_path(RECORD_VOCABULARY)
    token_records.write_records(
        read_documents(spark, folder), output_path, vocabulary, RECORD_END_ID
    )
    return token_records.scan_records(spark, output_path).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic counts and whether it passes the quality rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts = measure_text(F.col("text"), F.col("words"))
    metric_columns = {name: getattr(counts, name) for name in metric_names}

    def add_metrics(texts: DataFrame) -> DataFrame:
        return texts.withColumn("words", extract_words(F.col("text"))).withColumns(
            metric_columns
        )

    # Reuse the reported count columns in the rules instead of recomputing them.
    counts = replace(counts, **{name: F.col(name) for name in metric_names})
    texts = read_texts(spark, folder)
    evaluated = evaluate_quality(
        add_metrics(texts), standard_rules(counts), add_metrics(sample_documents(texts))
    )
    return evaluated.select(
        "doc_id",
        *metric_names,
        reduce(or_, base_rules(counts).values()).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot, and its shard if one more shard were added."""
    records = read_texts(spark, folder).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), equal_weights(N_SHARDS + 1))
    return assign_shards(records, equal_weights(N_SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def compute_fingerprint_similarities(versions: DataFrame) -> DataFrame:
    """Compute the fingerprint similarity of each `text` to its `edited_text` and `next_text`."""
    fingerprints = versions.select(
        "doc_id",
        F.length(document_text()).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited_text")).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"),
    )
    similarities = {
        f"near_{variant}": fingerprint_similarity(
            F.col("fingerprint"), F.col(f"{variant}_fingerprint")
        )
        for variant in ("edited", "next")
    }
    return fingerprints.withColumns(similarities).drop("next_fingerprint")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    lengths = F.transform("repeats", lambda span: span["end"] - span["start"])
    return find_repeats(read_texts(spark, folder), min_bytes=200).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        array_sum(lengths).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(strip_repeated_bytes(F.col("text"), F.col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with word-trigram Jaccard similarity >= 0.9."""
    return find_jaccard_components(
        read_documents(spark, folder), shingle_words=3, threshold=0.9
    )


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the size of the corpus."""
    plan = plan_mix(
        read_documents(spark, folder), cycling_weights(), volume=1.0, max_repeats=3
    )
    n_selected_words = (F.col("size") * F.col("copies")).alias("taken")
    return distribute_copies_to_rows(plan).select(
        "doc_id", "size", "source_size", "target", n_selected_words, "source", "copies"
    )
