"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space (:mod:`flightmart.llm.latent`) and compared with the
benchmark passages by cosine similarity. Candidates are verified by word overlap in the same task, so the corpus
is never shuffled. The benchmark is broadcast in blocks of bounded size. Each block requires two scans of the
corpus: one to fit its latent space and one to search.
A short quotation barely affects the cosine similarity of a passage, so word n-grams are also looked up by hash.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import iter_slices
from flightmart.llm.latent import (
    HALF_PASSAGE_WORDS,
    LatentSpace,
    Passages,
    count_terms,
    fit_latent_space,
    split_words,
    hashes_to_term_ids,
)
from flightmart.llm.tables import (
    with_scratch_cleanup,
    checkpoint_to_scratch,
    sanitize_text,
)
from flightmart.llm.tasks import Columns, map_batches
from flightmart.operators.reshape import union_all

_NUM_COMMON_TERMS = 4096
_COMPARED_WORDS = 4 * HALF_PASSAGE_WORDS
_SLACK_WORDS = 2 * HALF_PASSAGE_WORDS
_PREFILTER_SIZE = 1 << 22
_SLICE_BYTES = 1 << 17
_PASSAGES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class DecontaminationConfig:
    """Retrieval parameters and match thresholds for contamination detection.

    The latent space has ``rank`` dimensions. It is fitted on ``block_bytes`` of the benchmark and on every corpus
    passage; term weights are also computed from all documents. A candidate needs a passage with a cosine
    similarity of at least ``min_cosine``.

    Overlap is the length of the longest common subsequence (LCS) of words, as a fraction of the item length, or
    of a 64-word window for longer items. A copy requires an overlap of ``copy_overlap``, an LCS of ``copy_words``
    words or, regardless of cosine similarity, ``run_words`` consecutive matching words.
    A paraphrase requires an overlap of ``paraphrase_overlap`` and, if the item has an answer, that answer nearby.
    Without an answer, the matching words must be close together or include the rare words, because scattered
    frequent words can reach the threshold by chance.

    Fewer than ``min_words`` shared words are insufficient evidence, so a shorter item must match exactly and in
    full, with its answer nearby if it has one. Single-word items without an answer are indistinguishable from any
    other use of that word, so they are skipped and listed in a warning.
    """

    rank: int = 128
    block_bytes: int = 1 << 18
    min_cosine: float = 0.4
    copy_overlap: float = 0.8
    copy_words: int = 28
    paraphrase_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 13


@with_scratch_cleanup
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each matching (``doc_id``, ``item_id``) pair with its ``kind`` and maximum ``overlap`` and ``cosine``.

    The benchmark has the columns ``item_id``, ``text`` and optionally ``answer``; items without an answer are
    matched on text alone. Matching ignores case and punctuation. Null or empty texts never match, and the result is
    empty if either input is. Rows with the same id, including null, are aggregated. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items = items.withColumn("wording", F.xxhash64("text", "answer"))
    distinct_items = checkpoint_to_scratch(items.drop("item_id").distinct())
    total_bytes = (
        distinct_items.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer"))
        ).first()[0]
        or 0
    )
    num_blocks = total_bytes // settings.block_bytes + 1

    term_counts = count_terms(texts)
    matches = union_all(
        _search_block(
            texts,
            distinct_items.filter(F.pmod("wording", F.lit(num_blocks)) == block_id),
            term_counts,
            settings,
        )
        for block_id in range(num_blocks)
    )
    kind = F.when(F.bool_or("copied"), "copy").otherwise("paraphrase").alias("kind")
    max_scores = (F.max(metric).alias(metric) for metric in ("overlap", "cosine"))
    return (
        matches.join(items, "wording")
        .groupBy("doc_id", "item_id")
        .agg(kind, *max_scores)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by :func:`find_contamination`, leaving the others unchanged."""
    contaminated_ids = find_contamination(docs, benchmark, settings).select("doc_id")
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def common_subsequence_length(left: list[int], right: list[int]) -> int:
    """Return the length of the longest common subsequence, using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(position_masks.get, right)):
        row = row + (row & match_mask) | row & ~match_mask
    return len(left) - (row & full_mask).bit_count()


def _search_block(
    texts: DataFrame,
    block: DataFrame,
    term_counts: np.ndarray,
    settings: DecontaminationConfig,
) -> DataFrame:
    items = block.toArrow()
    passages = Passages(items["text"])
    common_terms = np.argpartition(term_counts, -_NUM_COMMON_TERMS)[-_NUM_COMMON_TERMS:]
    terms = np.union1d(passages.halves, common_terms[term_counts[common_terms] > 0])
    # The corpus provides word co-occurrence statistics. Downweight it to the items' total weight so it cannot dominate.
    corpus_weight = len(passages.rows) / max(len(passages.rows), term_counts[0], 1)
    weighted_texts = block.select("text", F.lit(1.0).alias("weight")).union(
        texts.select("text", F.lit(corpus_weight))
    )
    space = fit_latent_space(weighted_texts, terms, term_counts, settings.rank)
    index = _BenchmarkIndex(items, passages, space, term_counts, settings)
    if index.unsearched:
        warnings.warn(
            f"items of one word without an answer are not searched: {index.unsearched}",
            stacklevel=2,
        )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    schema = "doc_id long, wording long, copied boolean, overlap double, cosine double"
    try:
        return checkpoint_to_scratch(
            map_batches(
                texts, lambda batch: broadcast_index.value.search(batch), schema
            )
        )
    finally:
        broadcast_index.unpersist()


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        passages: Passages,
        space: LatentSpace,
        term_counts: np.ndarray,
        settings: DecontaminationConfig,
    ) -> None:
        self._wordings = items["wording"].to_pylist()
        self._passages = passages
        self._space, self._settings = space, settings
        self._terms = np.unique(passages.halves)
        self._rarities = np.log((1 + term_counts[0]) / (1 + term_counts[self._terms]))
        vectors = space.project(passages)
        self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        self._directions = np.ascontiguousarray((vectors / self._lengths[:, None]).T)
        answer_words, offsets = split_words(items["answer"])
        self._answers = [
            answer_words[start:end].tobytes()
            for start, end in zip(offsets, offsets[1:])
        ]
        self._runs: dict[int, set[int]] = {}
        ngram_sizes = np.array(
            [
                min(len(passages.words(item)), settings.run_words)
                for item in range(len(items))
            ],
            int,
        )
        skipped_items = np.flatnonzero((ngram_sizes == 1) & (np.diff(offsets) == 0))
        self.unsearched, ngram_sizes[skipped_items] = (
            items["text"].take(skipped_items).to_pylist(),
            0,
        )
        self._run_lengths = set(ngram_sizes.tolist()) - {0}
        for size in self._run_lengths:
            for ngram, item_passage in passages.runs(size):
                if ngram_sizes[passages.rows[item_passage]] == size:
                    self._runs.setdefault(ngram, set()).add(item_passage)
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[[ngram % _PREFILTER_SIZE for ngram in self._runs]] = True

    def search(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        matches = []
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            passages = Passages(batch["text"][chunk])
            alignments = {}
            ngram_alignments = set()
            vectors = self._space.project(passages)
            ngram_matches = set(self._quotations(passages, vectors))
            for candidate in chain(self._candidates(vectors), ngram_matches):
                doc_passage, item_passage, cosine = candidate
                item = self._passages.rows[item_passage]
                passage_start = self._passages.starts[item_passage]
                item_start = max(
                    0,
                    min(
                        passage_start - HALF_PASSAGE_WORDS,
                        len(self._passages.words(item)) - _COMPARED_WORDS,
                    ),
                )
                alignment = (
                    passages.rows[doc_passage],
                    item,
                    item_start,
                    passages.starts[doc_passage] - passage_start,
                )
                alignments[alignment] = max(cosine, alignments.get(alignment, 0))
                if candidate in ngram_matches:
                    ngram_alignments.add(alignment)
            for alignment, cosine in alignments.items():
                row, item, item_start, offset = alignment
                if result := self._check(
                    passages.words(row),
                    item,
                    item_start,
                    offset,
                    alignment in ngram_alignments,
                ):
                    matches.append(
                        (
                            batch["doc_id"][chunk.start + row].as_py(),
                            self._wordings[item],
                            *result,
                            cosine,
                        )
                    )
        if matches:
            yield dict(
                zip(
                    ("doc_id", "wording", "copied", "overlap", "cosine"),
                    map(list, zip(*matches)),
                )
            )

    def _candidates(self, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage, item passage, cosine) for pairs that reach ``min_cosine``.

        The document passage's norm is clamped to at least the item passage's. Otherwise, a passage that lies mostly
        outside the latent space could score highly after normalization because of a single shared rare word.
        """
        for start in range(0, len(vectors), _PASSAGES_PER_PRODUCT):
            chunk = vectors[start : start + _PASSAGES_PER_PRODUCT]
            projections = chunk @ self._directions
            is_candidate = projections >= self._settings.min_cosine * self._lengths
            rows, cols = np.unravel_index(
                np.flatnonzero(is_candidate), projections.shape
            )
            cosines = projections[rows, cols] / np.maximum(
                np.linalg.norm(chunk[rows], axis=1), self._lengths[cols]
            )
            is_similar = cosines >= self._settings.min_cosine
            yield from zip(
                (start + rows[is_similar]).tolist(),
                cols[is_similar].tolist(),
                cosines[is_similar].clip(max=1).tolist(),
            )

    def _quotations(
        self, passages: Passages, vectors: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage, item passage, cosine) for pairs in which the same word n-gram starts."""
        ngrams = chain.from_iterable(
            passages.runs(size, self._sieve) for size in self._run_lengths
        )
        for doc_passage, item_passage in {
            (i, j) for ngram, i in ngrams for j in self._runs.get(ngram, ())
        }:
            norm = max(
                np.linalg.norm(vectors[doc_passage]), self._lengths[item_passage]
            )
            yield doc_passage, item_passage, min(
                float(vectors[doc_passage] @ self._directions[:, item_passage] / norm),
                1.0,
            )

    def _check(
        self,
        doc_words: np.ndarray,
        item: int,
        item_start: int,
        offset: int,
        has_ngram_match: bool,
    ) -> tuple[bool, float] | None:
        """Verify a candidate and return ``(copied, overlap)``, or None if it is neither a copy nor a paraphrase.

        The item window starting at word ``item_start`` is compared with the document around ``item_start + offset``.
        """
        settings = self._settings
        item_words = self._passages.words(item)
        item_window = item_words[item_start : item_start + _COMPARED_WORDS]
        doc_start = max(0, item_start + offset - _SLACK_WORDS)
        doc_window = doc_words[
            doc_start : item_start + offset + len(item_window) + _SLACK_WORDS
        ]
        lcs_length = common_subsequence_length(
            item_window.tolist(), doc_window.tolist()
        )
        overlap = lcs_length / len(item_window)
        answer = self._answers[item]
        answer_window = doc_words[
            doc_start : offset + len(item_words) + _COMPARED_WORDS
        ]
        if len(item_words) < settings.min_words:
            return (
                (True, overlap)
                if has_ngram_match and (not answer or answer in answer_window.tobytes())
                else None
            )
        if lcs_length < settings.min_words:
            return None
        if (
            has_ngram_match
            or overlap >= settings.copy_overlap
            or lcs_length >= settings.copy_words
        ):
            return True, overlap
        if overlap < settings.paraphrase_overlap:
            return None
        is_paraphrase = (
            answer in answer_window.tobytes()
            if answer
            else self._beyond_chance(item_window, doc_window)
        )
        return (False, overlap) if is_paraphrase else None

    def _beyond_chance(self, item_window: np.ndarray, doc_window: np.ndarray) -> bool:
        """Check whether the overlap threshold is also met with IDF weighting, or within 1.5 times the item's length."""
        min_overlap = self._settings.paraphrase_overlap
        idf_weights = self._rarities[
            np.searchsorted(
                self._terms, hashes_to_term_ids(item_window).astype(np.int32)
            )
        ]
        if (
            idf_weights[np.isin(item_window, doc_window)].sum()
            >= min_overlap * idf_weights.sum()
        ):
            return True
        item_words = item_window.tolist()
        doc_words = doc_window.tolist()
        window_size = len(item_window) * 3 // 2
        windows = (
            doc_words[start : start + window_size]
            for start in range(max(len(doc_words) - window_size, 0) + 1)
        )
        return any(
            common_subsequence_length(item_words, window)
            >= min_overlap * len(item_words)
            for window in windows
        )
