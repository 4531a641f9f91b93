"""Latent semantic analysis of TF-IDF passage vectors using randomised SVD (Halko, Martinsson and Tropp, 2011).

Texts are split into half-passages of 16 words. Each adjacent pair forms a passage, so passages overlap by 50%.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightmart.llm.arrays import (
    to_binary_array,
    hash_words,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    to_ragged_bytes,
    iter_slices,
    make_segment_summer,
)
from flightmart.llm.tables import checkpoint_to_scratch
from flightmart.llm.tasks import Columns, map_batches, sum_arrays
from flightmart.sources.scratch import scratch_scope

HALF_PASSAGE_WORDS = 16

_TERM_BITS = 20
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_SLICE_BYTES = 1 << 19
_DIMENSIONS_PER_CACHE_BLOCK = 48
_HALF_PASSAGES_PER_TASK = 1 << 21
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Punctuation, spaces and symbols: the UTF-8 lead byte of U+0080-00BF, then the general and East Asian ranges.
_LATIN1_SYMBOL_LEAD_BYTE = 0xC2
_SYMBOL_RANGES = [
    (0x2000, 0x303F),
    (0xFF00, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
]
_IDEOGRAPH_RANGES = [(0x3400, 0x9FFF), (0xF900, 0xFAFF)]


class Passages:
    """Overlapping passages for a batch of texts. Passage ``i`` begins at word ``starts[i]`` of text ``rows[i]``.

    ``halves`` has one row of term ids (hashed words) per half-passage, with 0 for padding and duplicates in the row.
    ``half_offsets`` gives the row boundaries of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._words, self._offsets = split_words(texts)
        word_counts = np.diff(self._offsets)
        half_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // HALF_PASSAGE_WORDS), 2), 0
        )
        self.half_offsets = half_offsets = sizes_to_offsets(half_counts)
        term_ids = np.zeros(half_offsets[-1] * HALF_PASSAGE_WORDS, np.int32)
        term_ids[expand_ranges(half_offsets[:-1] * HALF_PASSAGE_WORDS, word_counts)] = (
            hashes_to_term_ids(self._words)
        )
        self.halves = np.sort(term_ids.reshape(-1, HALF_PASSAGE_WORDS))
        self.halves[:, 1:][self.halves[:, 1:] == self.halves[:, :-1]] = 0
        passage_counts = np.maximum(half_counts - 1, 0)
        self.first_halves = expand_ranges(half_offsets[:-1], passage_counts)
        self.rows = np.repeat(np.arange(len(texts)), passage_counts)
        self.starts = (self.first_halves - half_offsets[self.rows]) * HALF_PASSAGE_WORDS

    def words(self, row: int) -> np.ndarray:
        """Return all word hashes of the text at ``row``."""
        return self._words[self._offsets[row] : self._offsets[row + 1]]

    def runs(
        self, length: int, hash_filter: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Return the hash of each n-gram of ``length`` words within a text, and the index of the passage it starts in.

        If ``hash_filter`` is given, keep only hashes for which ``hash_filter[hash % len(hash_filter)]`` is set.
        """
        n_windows = max(0, len(self._words) - length + 1)
        factors = mix64(np.arange(length)) | 1
        hashes = sum(
            self._words[i : i + n_windows] * factor for i, factor in enumerate(factors)
        )
        starts = (
            np.arange(n_windows)
            if hash_filter is None
            else np.flatnonzero(hash_filter[hashes % len(hash_filter)])
        )
        rows = np.searchsorted(self._offsets, starts, "right") - 1
        passage_indices = (
            np.searchsorted(self.rows, rows)
            + (starts - self._offsets[rows]) // HALF_PASSAGE_WORDS
        )
        passage_indices = np.minimum(
            passage_indices, np.searchsorted(self.rows, rows, "right") - 1
        )
        within_text = starts + length <= self._offsets[rows + 1]
        return zip(
            hashes[starts[within_text]].tolist(), passage_indices[within_text].tolist()
        )


@dataclass(frozen=True)
class LatentSpace:
    """Fitted latent space. ``basis`` has one row per vocabulary term: its singular vector entries scaled by its IDF."""

    row_of_term: np.ndarray
    basis: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Return the latent vector of each passage."""
        half_vectors = np.zeros((len(passages.halves), self.basis.shape[1]), np.float32)
        for basis_rows in self.row_of_term.take(passages.halves.T):
            half_vectors += self.basis.take(basis_rows, axis=0)
        return (
            half_vectors[passages.first_halves]
            + half_vectors[passages.first_halves + 1]
        )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise each text into lowercase alphanumeric words and return their hashes as a ragged array.

    Chinese and Japanese do not separate words with spaces, so each ideograph is treated as a word.
    """
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE.take(data)
    in_word[
        np.flatnonzero(data == _LATIN1_SYMBOL_LEAD_BYTE)[:, None] + np.arange(2)
    ] = False
    three_byte_indices = np.flatnonzero(data >> 4 == 0xE)[:, None] + np.arange(3)
    code_points = (data[three_byte_indices] & [0x0F, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]
    in_word[three_byte_indices[_in_ranges(code_points, _SYMBOL_RANGES)]] = False
    ideograph_starts = three_byte_indices[_in_ranges(code_points, _IDEOGRAPH_RANGES), 0]
    boundaries = np.unique(
        np.concatenate([offsets, ideograph_starts, ideograph_starts + 3])
    )
    word_hashes, word_offsets = hash_words(data, boundaries, in_word)
    return word_hashes, word_offsets[np.searchsorted(boundaries, offsets)]


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id in the range [1, 2^20)."""
    return np.maximum(word_hashes >> 64 - _TERM_BITS, 1)


def count_terms(texts: DataFrame) -> np.ndarray:
    """Count the half-passages in ``text`` that contain each of the 2^20 terms. Entry 0 counts all half-passages."""

    def count_batch_terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_slices(batch["text"]):
            halves = Passages(batch["text"][chunk]).halves
            term_counts = np.bincount(halves.ravel(), minlength=1 << _TERM_BITS)
            term_counts[0] = len(halves)
            yield term_counts

    return sum_arrays(texts.select("text"), count_batch_terms, (1 << _TERM_BITS,))


def fit_latent_space(
    texts: DataFrame, vocabulary: np.ndarray, term_counts: np.ndarray, rank: int
) -> LatentSpace:
    """Fit the top right singular vectors of A, the TF-IDF matrix of all passages in ``text`` over ``vocabulary``.

    Each passage is scaled to a squared norm of ``weight``. The texts are read once, and A is stored as a sparse matrix
    in scratch space during the fit. Each iteration is one job that sums A'AQ across tasks, and only that terms-by-rank
    product is collected to the driver for orthogonalisation.
    """
    sc = texts.sparkSession.sparkContext
    vocabulary = np.union1d(vocabulary, [0])
    row_of_term = np.zeros(1 << _TERM_BITS, np.min_scalar_type(len(vocabulary)))
    row_of_term[vocabulary] = np.arange(len(vocabulary))
    idf = np.where(
        vocabulary > 0,
        1 + np.log((1 + term_counts[0]) / (1 + term_counts[vocabulary])),
        0,
    )

    def multiply_by_gram(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
        broadcast_args = sc.broadcast(
            (row_of_term.dtype, (idf[:, None] * basis).astype(np.float32))
        )
        try:
            sums = sum_arrays(
                matrix,
                lambda batch: _compute_gram_products(batch, *broadcast_args.value),
                basis.shape,
            )
            return idf[:, None] * sums
        finally:
            broadcast_args.unpersist()

    # Each task returns a full-size product regardless of its input size, so use large partitions.
    n_partitions = max(
        sc.defaultParallelism, int(term_counts[0]) // _HALF_PASSAGES_PER_TASK
    )
    product = np.random.default_rng(0).standard_normal(
        (len(vocabulary), rank + _OVERSAMPLING)
    )
    with scratch_scope():
        matrix = _materialize_matrix(texts, row_of_term, idf).coalesce(n_partitions)
        for _ in range(1 + _POWER_ITERATIONS):
            basis = np.linalg.qr(product).Q
            product = multiply_by_gram(matrix, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_eigenvectors = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues.max()][
        :, -rank:
    ]
    return LatentSpace(
        row_of_term, (idf[:, None] * (basis @ top_eigenvectors)).astype(np.float32)
    )


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.logical_or.reduce(
        [(first <= code_points) & (code_points <= last) for first, last in ranges]
    )


def _materialize_matrix(
    texts: DataFrame, row_of_term: np.ndarray, idf: np.ndarray
) -> DataFrame:
    broadcast_args = texts.sparkSession.sparkContext.broadcast((row_of_term, idf**2))
    schema = "columns binary, scales binary"
    try:
        return checkpoint_to_scratch(
            map_batches(
                texts,
                lambda batch: _build_matrix_rows(batch, *broadcast_args.value),
                schema,
            )
        )
    finally:
        broadcast_args.unpersist()


def _build_matrix_rows(
    batch: pa.RecordBatch, row_of_term: np.ndarray, idf_squared: np.ndarray
) -> Iterator[Columns]:
    """Yield each half-passage's column indices in A and the scale (weight / squared norm) of the passage it starts."""
    for chunk in iter_slices(batch["text"], _SLICE_BYTES):
        passages = Passages(batch["text"][chunk])
        columns = row_of_term.take(passages.halves)
        first_halves = passages.first_halves
        squared_norms = idf_squared.take(columns).sum(axis=1)
        weights = batch["weight"][chunk].to_numpy()
        scales = np.zeros(len(columns), np.float32)
        scales[first_halves] = weights[passages.rows] / np.maximum(
            squared_norms[first_halves] + squared_norms[first_halves + 1], 1
        )
        offsets = passages.half_offsets
        yield {
            "columns": to_binary_array(columns.ravel(), offsets * HALF_PASSAGE_WORDS),
            "scales": to_binary_array(scales, offsets),
        }


def _compute_gram_products(
    batch: pa.RecordBatch, column_dtype: np.dtype, basis: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield partial Gram products: for each term, the sum of the scaled latent vectors of passages containing it.

    The last half-passage of each text has a scale of 0, so no passage crosses a text boundary.
    """
    blocks = [
        basis[:, i : i + _DIMENSIONS_PER_CACHE_BLOCK].copy()
        for i in range(0, basis.shape[1], _DIMENSIONS_PER_CACHE_BLOCK)
    ]
    for chunk in iter_slices(batch["columns"], _SLICE_BYTES):
        columns = to_ragged_bytes(batch["columns"][chunk])[0].view(column_dtype)
        scales = to_ragged_bytes(batch["scales"][chunk])[0].view(np.float32)
        nonzero_indices = np.flatnonzero(columns)
        half_indices = nonzero_indices // HALF_PASSAGE_WORDS
        columns = columns[nonzero_indices]
        term_order = np.argsort(columns, kind="stable")
        sum_by_half = make_segment_summer(
            columns.astype(np.intp),
            sizes_to_offsets(np.bincount(half_indices, minlength=len(scales))),
        )
        sum_by_term = make_segment_summer(
            half_indices[term_order],
            sizes_to_offsets(np.bincount(columns, minlength=len(basis))),
        )
        factors = np.repeat(scales[:-1, None], _DIMENSIONS_PER_CACHE_BLOCK, axis=1)
        products = []
        for block in blocks:
            half_vectors = sum_by_half(block)
            passage_vectors = half_vectors[:-1] + half_vectors[1:]
            passage_vectors *= factors[:, : block.shape[1]]
            half_vectors[:1], half_vectors[1:] = 0, passage_vectors
            half_vectors[:-1] += passage_vectors
            products.append(sum_by_term(half_vectors))
        yield np.hstack(products)
