"""Exact substring deduplication: remove every long string that occurs earlier in the corpus.

A suffix array of the whole corpus is too large for one task, so the corpus is partitioned such that equal windows
(substrings of the minimum length) land in the same small bucket, where a Burrows-Wheeler transform finds them
(:mod:`flightmart.llm.burrows_wheeler`):

1. A window's anchor (minimizer) is its short substring with the smallest hash. Equal windows have equal anchors, and
   adjacent windows usually share one. Windows whose anchor occurs only once cannot be duplicates.
2. The remaining windows are extracted as segments. Rare anchors are bucketed by a representative location, which
   keeps a copied passage in one segment. Frequent anchors get a bucket each. Identical segments are deduplicated,
   keeping the earliest.
3. A hot anchor, one too frequent for a single bucket, is spread over many. The first occurrence of each window in
   those buckets is then shuffled again by content hash to find duplicates across buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    expand_ranges,
    to_ragged_bytes,
    find_run_offsets,
    iter_slices,
)
from flightmart.llm.burrows_wheeler import find_repeat_starts
from flightmart.llm.recurring import (
    PACKED_SCHEMA,
    KeySource,
    estimate_num_cells,
    hash_to_cell,
    pack_records,
    map_recurring_keys,
    unpack_records,
)
from flightmart.llm.tables import (
    with_scratch_cleanup,
    deduplicate_by_id,
    checkpoint_to_scratch,
    sanitize_text,
)
from flightmart.llm.tasks import Columns, map_batches, map_groups

_SPAN_SCHEMA = "doc_id long, start long, end long"
_RUN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("windows", "<u4"), ("key", "<u4")]
)
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_BITS = 16
_LOCALITY_BLOCK_BYTES = 4096
_RARE_FREQUENCY = 32
_PERIODIC_RUN = 64
_TRANSFORM_BYTES = 1 << 18


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, hot_frequency: int = 4096
) -> DataFrame:
    """Return each ``doc_id`` with ``n_bytes``, the ``removed`` spans, the ``kept`` bytes and their decoded ``text``.

    A byte is removed if it lies in a substring of ``length`` UTF-8 bytes that also starts earlier: in a document with
    a smaller id, or at a lower offset in the same one. Substrings may overlap, never cross documents, and are matched
    against the original input. Spans are maximal and end-exclusive. A partially removed character becomes U+FFFD in
    ``text``.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep their greatest text, other
    columns are ignored, and empty input gives an empty result. ``hot_frequency`` only affects partitioning.
    """
    if not 8 <= length <= _WINDOWS_PER_CHUNK:
        raise ValueError(f"length must be from 8 to {_WINDOWS_PER_CHUNK}")
    texts = deduplicate_by_id(docs, "doc_id", "text")
    spans = _find_repeated_spans(texts, length, hot_frequency)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts.join(spans, "doc_id", "left"), _remove_spans, schema
    ).withColumn("text", sanitize_text("kept"))


@with_scratch_cleanup
def _find_repeated_spans(
    texts: DataFrame, length: int, hot_frequency: int
) -> DataFrame:
    """Return the sorted, unmerged ``spans`` of duplicate windows for each ``doc_id`` that has any."""
    cells = estimate_num_cells(texts, length // 3)
    key_source = KeySource(
        _RUN_DTYPE, partial(_split_runs_by_anchor, length=length), _hash_run_location
    )
    schema = "doc_id long, start long, windows long, bucket long, crowded boolean"
    runs = map_recurring_keys(
        texts,
        key_source,
        partial(_assign_buckets, hot_frequency=hot_frequency),
        schema,
        cells,
        hot_frequency,
    )
    texts_with_runs = texts.join(
        checkpoint_to_scratch(_collect_per_document(runs, "runs")), "doc_id"
    )
    schema = "doc_id long, start long, bucket long, crowded boolean, piece binary"
    segments = checkpoint_to_scratch(
        map_batches(texts_with_runs, partial(_extract_segments, length=length), schema)
    )

    first_occurrences = segments.groupBy("bucket", "crowded", "piece").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    bucket = (
        F.when(F.col("crowded"), F.xxhash64("piece"))
        .otherwise(F.col("bucket"))
        .alias("bucket")
    )
    distinct_segments = checkpoint_to_scratch(
        first_occurrences.select("first.*", bucket, "crowded", "piece")
    )
    segment_spans = segments.select(
        "doc_id", "start", (F.col("start") + F.length("piece")).alias("end")
    )
    duplicate_segment_spans = segment_spans.join(
        distinct_segments, ["doc_id", "start"], "anti"
    )

    find_duplicates = partial(_find_duplicates_in_buckets, length=length, cells=cells)
    bucket_results = checkpoint_to_scratch(
        map_groups(
            distinct_segments,
            "bucket",
            find_duplicates,
            f"{_SPAN_SCHEMA}, {PACKED_SCHEMA}",
            _TRANSFORM_BYTES,
        )
    )
    candidate_windows = bucket_results.filter("cell IS NOT NULL").select(
        "cell", "records"
    )
    cross_bucket_spans = map_groups(
        candidate_windows,
        "cell",
        partial(_find_duplicate_windows, length=length),
        _SPAN_SCHEMA,
        _TRANSFORM_BYTES,
    )
    within_bucket_spans = bucket_results.filter("cell IS NULL").select(
        *cross_bucket_spans.columns
    )
    return _collect_per_document(
        duplicate_segment_spans.union(within_bucket_spans).union(cross_bucket_spans),
        "spans",
    )


def _collect_per_document(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*df.columns[1:]))).alias(output_column)
    )


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor, with its hash in the high bits and its position in the low bits."""
    hashes = mix64(sliding_uint64(data)[:-7])
    anchor_length = 8
    while 6 * anchor_length <= length:
        hashes = mix64(hashes[:-anchor_length]) + hashes[anchor_length:]
        anchor_length = 2 * anchor_length
    rolling_min = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    num_candidates = length - anchor_length + 1
    num_compared = 1
    while step := min(num_compared, num_candidates - num_compared):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_compared = num_compared + step
    return rolling_min


def _split_runs_by_anchor(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split each document's windows into runs that share an anchor, and yield the runs keyed by anchor."""
    for row_slice in iter_slices(batch["text"], 8 << 20):
        if chunks := list(_iter_run_chunks(batch[row_slice], length)):
            keys, runs = zip(*chunks)
            yield np.concatenate(keys), np.concatenate(runs)


def _iter_run_chunks(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield anchor keys and runs in chunks that fit the CPU cache, regardless of document length."""
    (data, offsets), doc_ids = (
        to_ragged_bytes(batch["text"]),
        batch["doc_id"].to_numpy(),
    )
    boundaries = np.union1d(offsets, offsets - length + 1)
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        anchors = _compute_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1], length
        )
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        window_counts = np.diff(starts, append=len(anchors))
        keys = anchors[starts] >> _POSITION_BITS
        rows = np.searchsorted(offsets, chunk_start + starts, side="right") - 1
        in_bounds = chunk_start + starts + length <= offsets[rows + 1]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        keys = keys[in_bounds]
        rows = rows[in_bounds]

        # Periodic text repeats its anchor every few bytes. Two runs are enough to detect that, so merge the rest.
        bounds = find_run_offsets(keys, rows)
        group_starts = np.repeat(bounds[:-1], np.diff(bounds))
        block_ids = (starts - starts[group_starts]) // _PERIODIC_RUN
        first_indices = find_run_offsets(
            group_starts, starts == starts[group_starts], block_ids
        )[:-1]
        runs = np.empty(len(first_indices), _RUN_DTYPE)
        runs["doc_id"], runs["start"] = (
            doc_ids[rows[first_indices]],
            chunk_start + starts[first_indices] - offsets[rows[first_indices]],
        )
        runs["windows"] = np.add.reduceat(window_counts, first_indices)
        yield mix64(keys[first_indices]), runs


def _hash_run_location(runs: np.ndarray) -> np.ndarray:
    return mix64(mix64(runs["doc_id"]) + runs["start"] // _LOCALITY_BLOCK_BYTES).view(
        np.int64
    )


def _assign_buckets(
    runs: np.ndarray, frequencies: np.ndarray, homes: np.ndarray, hot_frequency: int
) -> Columns:
    buckets = np.where(
        frequencies <= _RARE_FREQUENCY, homes, mix64(homes ^ runs["key"]).view(np.int64)
    )
    run_columns = {name: runs[name] for name in ("doc_id", "start", "windows")}
    return {**run_columns, "bucket": buckets, "crowded": frequencies > hot_frequency}


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per struct field."""
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0))
    return rows, [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]


def _extract_segments(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Extract the bytes each run covers. Adjacent runs in a bucket form one segment unless their anchor is hot."""
    for row_slice in iter_slices(batch["text"]):
        data, offsets = to_ragged_bytes(batch["text"][row_slice])
        rows, (starts, window_counts, buckets, is_hot) = _flatten_struct_lists(
            batch["runs"][row_slice]
        )
        split_keys = np.where(is_hot, starts, -1)
        first_indices = find_run_offsets(
            rows, buckets, split_keys, starts - sizes_to_offsets(window_counts)[:-1]
        )[:-1]
        sizes = np.add.reduceat(window_counts, first_indices) + length - 1
        segment_bytes = data[
            expand_ranges(offsets[rows[first_indices]] + starts[first_indices], sizes)
        ]
        yield {
            "doc_id": batch["doc_id"][row_slice].take(rows[first_indices]),
            "start": starts[first_indices],
            "bucket": buckets[first_indices],
            "crowded": is_hot[first_indices],
            "piece": to_binary_array(segment_bytes, sizes_to_offsets(sizes)),
        }


def _window_dtype(length: int) -> np.dtype:
    return np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("window", f"V{length}")])


def _find_duplicates_in_buckets(
    pieces: pa.Table, length: int, cells: int
) -> Iterator[Columns]:
    """Yield duplicate spans within these buckets, then pack the remaining hot windows for the cross-bucket check."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = to_ragged_bytes(pieces["piece"])
    is_window_start = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= length
    )
    is_duplicate = find_repeat_starts(data, is_window_start, length)

    def locate_in_documents(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.searchsorted(offsets, positions, side="right") - 1
        return (
            pieces["doc_id"].to_numpy()[rows],
            pieces["start"].to_numpy()[rows] + positions - offsets[rows],
        )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    doc_ids, starts = locate_in_documents(run_starts)
    yield {
        "doc_id": doc_ids,
        "start": starts,
        "end": starts + run_ends - run_starts + length - 1,
    }

    candidate_starts = np.flatnonzero(
        is_window_start
        & ~is_duplicate
        & np.repeat(pieces["crowded"].to_numpy(), np.diff(offsets))
    )
    windows = np.empty(len(candidate_starts), _window_dtype(length))
    hashes = np.uint64(0)
    uint64_values = sliding_uint64(data)
    windows["doc_id"], windows["start"] = locate_in_documents(candidate_starts)
    windows["window"] = (
        sliding_window_view(data, length)[candidate_starts].view(f"V{length}").ravel()
    )
    for byte_offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes + uint64_values[candidate_starts + byte_offset])
    yield pack_records(hash_to_cell(hashes, cells * length), windows)


def _find_duplicate_windows(cell: pa.Table, length: int) -> Iterator[Columns]:
    windows = unpack_records(cell, _window_dtype(length))
    windows = windows.take(np.lexsort([windows["start"], windows["doc_id"]]))
    duplicates = np.delete(windows, np.unique(windows["window"], return_index=True)[1])
    yield {
        "doc_id": duplicates["doc_id"],
        "start": duplicates["start"],
        "end": duplicates["start"] + length,
    }


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Merge each document's spans and remove their bytes from its text."""
    for row_slice in iter_slices(batch["text"]):
        data, offsets = to_ragged_bytes(batch["text"][row_slice])
        rows, (starts, ends) = _flatten_struct_lists(batch["spans"][row_slice])
        starts = starts + offsets[rows]
        ends = ends + offsets[rows]
        group_ids = sizes_to_offsets(starts[1:] > np.maximum.accumulate(ends)[:-1])[
            : len(rows)
        ]
        first_indices = find_run_offsets(rows, group_ids)[:-1]
        rows = rows[first_indices]
        starts = starts[first_indices]
        ends = np.maximum.reduceat(ends, first_indices)
        alternating_segments = to_binary_array(
            data,
            np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]]),
        )
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield {
            "doc_id": batch["doc_id"][row_slice],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(removed_spans, span_offsets),
            "kept": to_binary_array(
                to_ragged_bytes(alternating_segments[::2])[0],
                offsets - sizes_to_offsets(ends - starts)[span_offsets],
            ),
        }
