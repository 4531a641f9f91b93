"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Every slot of the filter has one bit per language, so the AND of an n-gram's slots is a bitmask of the languages
that contain it. A text is assigned the language with the most hits, after correcting for expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    mix64,
    sliding_uint64,
    to_ragged_bytes,
    offsets_to_row_indices,
    iter_slices,
)
from flightmart.llm.tables import hash_fraction, checkpoint_to_scratch, sanitize_text
from flightmart.llm.tasks import Columns, map_batches, with_fields
from flightmart.sources.scratch import scratch_scope

UNDETERMINED = "und"

_NGRAM_BYTE_LENGTHS = (3, 6)
_SLOTS_PER_NGRAM = 8
_MAX_FILTER_BYTES = 64 << 20
_MAX_LANGUAGES = 512
_SLICE_BYTES = 1 << 16
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filter of at most 64 MB. Language ``i`` uses bit ``i % 8`` of each slot in ``planes[i // 8]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> "LanguageFilter":
        """Build a filter from each language's n-grams."""
        n_planes = max(1, -(-len(profiles) // 8))
        target_slots = _SLOTS_PER_NGRAM * max([1024, *map(len, profiles.values())])
        n_slots = 1 << (
            min(2 * target_slots, _MAX_FILTER_BYTES // n_planes).bit_length() - 1
        )
        planes = np.zeros((n_planes, n_slots), np.uint8)
        false_positive_rates = []
        for lang_index, ngrams in enumerate(profiles.values()):
            plane = planes[lang_index // 8]
            bit = np.uint8(1 << lang_index % 8)
            slots = _hash_to_slots(ngrams, n_slots)
            plane[np.concatenate(slots)] |= bit
            false_positive_rates.append(
                (np.count_nonzero(plane & bit) / (n_slots + 1)) ** len(slots)
            )
        return cls(tuple(profiles), planes, np.array(false_positive_rates))

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams (rows) in each language (columns), net of false positives."""
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        totals = np.zeros((len(texts), 1))
        for ngrams, rows in _extract_ngrams(texts):
            first_slots, second_slots = _hash_to_slots(ngrams, self.planes.shape[1])
            for plane_index, plane in enumerate(self.planes):
                mask_counts = np.bincount(
                    rows << 8 | plane.take(first_slots) & plane.take(second_slots),
                    minlength=len(texts) << 8,
                )
                hits[:, 8 * plane_index : 8 * plane_index + 8] += (
                    mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
                )
            totals += mask_counts.reshape(-1, 256).sum(axis=1, keepdims=True)
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the language with the highest coverage for each text, with that coverage as the score."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        coverage = np.concatenate(
            [self.coverage(texts[chunk]) for chunk in iter_slices(texts, _SLICE_BYTES)]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(coverage.argmax(axis=1)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, coverage.max(axis=1), 0.0),
        }


def train_language_filter(
    labelled_docs: DataFrame,
    rows_per_language: int = 4000,
    min_frequency: float = 1e-5,
    min_ratio: float = 0.2,
) -> LanguageFilter:
    """Train a language filter on ``text`` and ``lang``, ignoring rows that are missing either.

    Up to roughly ``rows_per_language`` distinct texts are sampled per language, by hash. Duplicates count once, so
    heavily repeated texts neither dominate the sample nor lower the sampling rate.

    A language's profile holds n-grams with a relative frequency of at least ``min_frequency``, which caps its size at
    ``1 / min_frequency``. That frequency must also be at least ``min_ratio`` times the n-gram's highest frequency in
    any language, which filters out quoted foreign passages.
    """
    spark = labelled_docs.sparkSession
    labelled_docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    lang_stats = labelled_docs.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    lang_stats = lang_stats.orderBy(F.desc("rows"), "lang").take(_MAX_LANGUAGES + 1)
    if len(lang_stats) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not lang_stats:
        return LanguageFilter.of({})

    def to_broadcast_df(rows: list) -> DataFrame:
        return F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist([row.asDict() for row in rows]))
        )

    is_sampled = hash_fraction("text") * F.col("texts") < rows_per_language
    sample = (
        labelled_docs.join(to_broadcast_df(lang_stats), "lang")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )
    partial_counts = map_batches(
        sample, _count_ngrams, "lang string, gram long, n long"
    )
    with scratch_scope():
        counts = checkpoint_to_scratch(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()
        if not totals:
            return LanguageFilter.of({})
        frequency = F.col("n") / F.col("total")
        frequent_ngrams = (
            counts.join(to_broadcast_df(totals), "lang")
            .filter(frequency >= min_frequency)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
            .filter(frequency >= min_ratio * F.col("highest"))
        )
        profiles = (
            frequent_ngrams.groupBy("lang")
            .agg(F.collect_list("gram").alias("grams"))
            .toArrow()
        )
    ngrams_by_lang = {
        lang.as_py(): ngrams.values.to_numpy()
        for lang, ngrams in zip(profiles["lang"], profiles["grams"])
    }
    return LanguageFilter.of(
        {
            row["lang"]: ngrams_by_lang[row["lang"]]
            for row in lang_stats
            if row["lang"] in ngrams_by_lang
        }
    )


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams found in the predicted language.

    Reads only ``text``, requires no shuffle, and overwrites existing columns with those two names. Texts that are
    null or contain no letters get ``und`` and 0, as do all texts if the model is empty. Ties go to the language
    with more training rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_fields(
        docs,
        sanitize_text(),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageFilter, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text matches a trained language with a score of at least ``min_score``, without changing them."""
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams and their row indices for each length, from lowercased words surrounded by single spaces."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_ragged_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    data = _LETTER_OR_SPACE.take(data)
    keep_mask = np.append(True, (data[1:] != _SPACE) | (data[:-1] != _SPACE))
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    windows = sliding_uint64(data[positions])
    rows = offsets_to_row_indices(np.searchsorted(positions, offsets))
    for length in _NGRAM_BYTE_LENGTHS:
        within_text = np.zeros(len(rows), bool)
        within_text[: 1 - length] = rows[: 1 - length] == rows[length - 1 :]
        yield (windows & np.uint64((1 << 8 * length) - 1))[within_text].view(
            np.int64
        ), rows[within_text]


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return hashes & n_slots - 1, hashes >> 32 & n_slots - 1


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
    for lang in pc.unique(batch["lang"]):
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        for chunk in iter_slices(texts):
            for ngrams, _ in _extract_ngrams(texts[chunk]):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield {
                    "lang": pa.repeat(lang, len(unique_ngrams)),
                    "gram": unique_ngrams,
                    "n": counts,
                }
