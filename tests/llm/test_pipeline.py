"""End-to-end tests that the output token IDs reflect every pipeline stage. The email address is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from flightmart.llm import byte_bpe, queries
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    replace_random_words,
)

BENCHMARK_TEXT = generate_text(25, 0)


def write_input_tables(spark, data_dir, texts, languages):
    pq.write_table(
        documents(spark, texts, lang=languages).toArrow(),
        Path(data_dir, "documents.parquet"),
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        Path(data_dir, "benchmark.parquet"),
    )
    return str(data_dir)


def test_pipeline_filters_deduplicates_and_redacts_documents(spark, tmp_path):
    original = generate_text(200, 1)
    south_text = generate_text(200, 2, "south")
    long_text = generate_text(100_000, 3)
    texts = [
        original,
        south_text,
        long_text,
        f"{generate_text(50, 4)} ann [at] example.org",
        generate_text(50, 5),
    ]
    texts += [
        original,
        replace_random_words(original, 2, 0),
        f"{generate_text(80, 6)} {BENCHMARK_TEXT}",
        None,
        "",
        "12 34",
        "why wyverns vex",
    ]
    languages = ["north", "south", "north", "north", None, *["north"] * 6, None]
    result_df = corpus_pipeline.run_pipeline(
        spark, write_input_tables(spark, tmp_path, texts, languages)
    )
    decoded_df = byte_bpe.decode(
        result_df,
        byte_bpe.Vocabulary.read(spark, queries.vocabulary_path(queries.BYTE_RANKS)),
    )
    expected_texts = [
        original,
        south_text,
        long_text,
        f"{generate_text(50, 4)} <EMAIL>",
        generate_text(50, 5),
    ]
    assert collect_by_id(decoded_df, "decoded_text", "round_trip") == {
        doc_id: (text, True) for doc_id, text in enumerate(expected_texts)
    }


def test_drops_partial_leaks_when_one_document_dominates_corpus(spark, tmp_path):
    """The words are synthetic. The leaks are detectable only if the latent space is also fitted on the long document."""
    items = [
        [f"i{item_id}w{position}" for position in range(16)] for item_id in range(30)
    ]
    leaks = [
        " ".join([*item[:9], *(f"d{i}w{position}" for position in range(23))])
        for i, item in enumerate(items)
    ]
    long_text = " ".join(
        random.Random(0).choices([f"w{i}" for i in range(1000)], k=800_000)
    )
    pq.write_table(
        pa.table({"item_id": range(30), "text": list(map(" ".join, items))}),
        tmp_path / "benchmark.parquet",
    )
    clean_df = corpus_pipeline.remove_benchmark_leaks(
        spark, documents(spark, [long_text, *leaks]), str(tmp_path)
    )
    assert collect_by_id(clean_df, "text") == {0: long_text}


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
