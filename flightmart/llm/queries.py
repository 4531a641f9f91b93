"""Run the corpus operators on the ``documents``, ``benchmark`` and ``embeddings`` tables of a data directory.

Each query processes a full table. When an operator returns texts, ids or files, the query reduces them to
counts and checksums so that runs can be compared. ``TOKENIZER_DIR`` points to the vocabulary directory.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import byte_bpe
from flightmart.llm.decontamination import find_contamination
from flightmart.llm.embeddings import find_near_duplicate_vectors
from flightmart.llm.jaccard import find_groups_with_link_counts
from flightmart.llm.language import identify_language, train_language_filter
from flightmart.llm.licenses import (
    generate_catalog_examples,
    find_license_notices,
    train_license_model,
)
from flightmart.llm.personal_data import PII_KINDS, find_personal_data
from flightmart.llm.sharding import assign_shards
from flightmart.llm.substrings import remove_repeated_substrings
from flightmart.llm.token_files import read_token_files, write_token_files
from flightmart.sources.files import escape_glob
from flightmart.sources.scratch import create_scratch_folder

NUM_SHARDS = 24
EOS_TOKEN_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the local ``TOKENIZER_DIR``."""
    return (
        f"{directory}/{filename}"
        if directory
        else f"file:{Path(os.environ['TOKENIZER_DIR'], filename).absolute()}"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training to measure accuracy."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    model = train_language_filter(docs.filter(~is_holdout))
    return identify_language(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as random-access token files, then read them back and summarize each document."""
    output_dir = create_scratch_folder(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document copies or paraphrases benchmark items, and list the matches."""
    docs = read_table(spark, data_dir, "documents")
    contamination_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    matches = F.sort_array(
        F.collect_list(F.struct("item_id", "kind", "overlap"))
    ).alias("matches")
    joined_df = docs.select("doc_id").join(
        contamination_df.groupBy("doc_id").agg(matches), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id",
        F.isnotnull("matches").alias("contaminated"),
        _coalesce_to_empty_array("matches"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and summarize the result per document."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards, and checksum its text after the shuffle."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", checksum, size_metric, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles, and count each one's direct links."""
    return find_groups_with_link_counts(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document. Per-kind counts exclude obfuscated spans."""
    all_spans = F.col("personal_data")
    unobfuscated_spans = F.filter(all_spans, lambda span: ~span["disguised"])

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(unobfuscated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(serialize_spans(unobfuscated_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
        (F.size(all_spans) - F.size(unobfuscated_spans))
        .cast("long")
        .alias("n_disguised"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors linked, directly or transitively, by a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license families declared in each document and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    notices_df = find_license_notices(
        docs, train_license_model(generate_catalog_examples(spark))
    )
    notice = F.struct(
        "position",
        "family",
        F.round("probability", 2).alias("probability"),
        "similarity",
    )
    licenses_df = notices_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("family")).alias("licenses"),
        F.sort_array(F.collect_list(notice)).alias("notices"),
    )
    joined_df = docs.select("doc_id").join(licenses_df, "doc_id", "left")
    has_license = F.isnotnull("licenses").alias("has_license")
    return joined_df.select(
        "doc_id",
        has_license,
        _coalesce_to_empty_array("licenses"),
        _coalesce_to_empty_array("notices"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual byte-level vocabulary, then decode the token ids."""
    vocabulary = byte_bpe.Vocabulary.read(spark, vocabulary_path(BYTE_RANKS))
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("token_ends", F.lit(-1)))
        .cast("long")
        .alias("n_chars_covered"),
    )


def _coalesce_to_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array()).alias(column)
