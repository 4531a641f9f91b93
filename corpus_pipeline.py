"""Pipeline that cleans a training corpus and converts raw documents to token ids.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the ``documents`` schema. The benchmark is read from ``sf_dir``, and the vocabulary from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import byte_bpe
from flightmart.llm.decontamination import decontaminate
from flightmart.llm.jaccard import drop_near_duplicates
from flightmart.llm.language import filter_known_languages, train_language_filter
from flightmart.llm.personal_data import redact_personal_data
from flightmart.llm.queries import BYTE_RANKS, read_table, vocabulary_path
from flightmart.llm.tables import with_scratch_cleanup


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no language labeled in ``lang``.

    Unlabeled documents can pass, but if no document is labeled, no language is known and all rows are dropped.
    """
    return filter_known_languages(docs, train_language_filter(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item. Null and empty texts are kept.

    The search fits its term weights and latent space on all input documents of this stage.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses and numbers) with placeholder tags and recompute ``n_chars``. Null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``token_ids`` per ``doc_id`` (no tokens for null text) and whether they decode back to the text."""
    vocabulary = byte_bpe.Vocabulary.read(spark, vocabulary_path(BYTE_RANKS))
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result to shared scratch space for the next stage."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


@with_scratch_cleanup
def _apply_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Run the stages, deleting each input once its output is stored, so at most two copies of the corpus are kept."""
    *upstream_stages, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _apply_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )
