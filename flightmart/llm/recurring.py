"""Find small keys, such as shingles, that occur more than once in a corpus.

Each document has hundreds of keys, so they are shuffled as packed records, with one row per batch and
cell (hash bucket). Hot keys that would overload a cell are detected first by sampling, and their records are
partitioned by document instead to avoid skew. Sampling only affects routing: no occurrences are lost.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    to_binary_array,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    to_ragged_bytes,
    find_run_offsets,
)
from flightmart.llm.tables import hash_fraction, task_count
from flightmart.llm.tasks import Columns, map_batches, map_groups

PACKED_SCHEMA = "cell long, records binary"
HOT = np.iinfo(np.int32).max

_KEYS_PER_CELL = 1 << 20
_SAMPLES_PER_HOT_KEY = 16
_MAX_HOT_KEYS = 1 << 21


@dataclass(frozen=True)
class KeySource:
    """``extract`` yields a batch's 64-bit keys, each with a ``dtype`` record containing a ``doc_id`` and an unset
    32-bit ``key``. ``place`` maps records to positions; a key's minimum position is its canonical position (``home``).
    """

    dtype: np.dtype
    extract: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]
    place: Callable[[np.ndarray], np.ndarray]


def estimate_num_cells(texts: DataFrame, bytes_per_key: int) -> int:
    """Estimate how many cells are needed for each cell's keys to fit in one task's memory."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = task_count(texts.sparkSession)
    return num_tasks * (total_bytes // (bytes_per_key * _KEYS_PER_CELL * num_tasks) + 1)


def hash_to_cell(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Map each 64-bit hash to a cell id using its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(cells) >> 32).view(np.int64)


def pack_records(cells: np.ndarray, records: np.ndarray) -> Columns:
    """Pack the records into one ``PACKED_SCHEMA`` row per cell."""
    order = np.argsort(
        cells.astype(np.min_scalar_type(cells.max(initial=0))), kind="stable"
    )
    cells = cells[order]
    offsets = find_run_offsets(cells)
    return {
        "cell": cells[offsets[:-1]],
        "records": to_binary_array(records.take(order), offsets),
    }


def unpack_records(rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack ``PACKED_SCHEMA`` rows into an array of ``dtype`` records."""
    return to_ragged_bytes(rows["records"])[0].view(dtype)


def map_recurring_keys(
    texts: DataFrame,
    source: KeySource,
    map_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], Columns],
    schema: str,
    cells: int,
    hot_frequency: int,
) -> DataFrame:
    """Apply ``map_fn(records, frequencies, canonical_positions)`` to all occurrences of recurring keys.

    All occurrences of a key share a frequency and canonical position. Keys seen roughly ``hot_frequency`` times or more
    get frequency ``HOT``. One key in a few thousand has a hash collision, so it may falsely appear to recur.
    """
    hot_keys_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_hot_keys(texts, source, hot_frequency)
    )

    def partition_records(batch: pa.RecordBatch) -> Iterator[Columns]:
        hot_keys, _ = hot_keys_broadcast.value
        for keys, records in source.extract(batch):
            records["key"], cell_ids = keys, hash_to_cell(keys, cells)
            if len(hot_keys):
                hot_key_indices = np.searchsorted(hot_keys[:-1], keys)
                hot_rows = np.flatnonzero(hot_keys[hot_key_indices] == keys)
                records["key"][hot_rows] = hot_key_indices[hot_rows]
                cell_ids[hot_rows] = cells + hash_to_cell(
                    mix64(records["doc_id"][hot_rows]), cells
                )
            yield pack_records(cell_ids, records)

    def process_cell(cell_rows: pa.Table) -> Iterator[Columns]:
        records = unpack_records(cell_rows, source.dtype)
        if cell_rows["cell"][0].as_py() >= cells:
            _, hot_key_positions = hot_keys_broadcast.value
            yield map_fn(
                records, np.full(len(records), HOT), hot_key_positions[records["key"]]
            )
            return
        indexed_keys = np.sort(
            records["key"].astype(np.int64) << 32 | np.arange(len(records))
        )
        offsets = find_run_offsets(indexed_keys >> 32)
        recurring_runs = np.flatnonzero(np.diff(offsets) > 1)
        counts = offsets[recurring_runs + 1] - offsets[recurring_runs]
        records = records.take(
            indexed_keys[expand_ranges(offsets[recurring_runs], counts)] & 0xFFFFFFFF
        )
        canonical_positions = np.minimum.reduceat(
            source.place(records), sizes_to_offsets(counts)[:-1]
        )
        yield map_fn(
            records, np.repeat(counts, counts), np.repeat(canonical_positions, counts)
        )

    return map_groups(
        map_batches(texts, partition_records, PACKED_SCHEMA),
        "cell",
        process_cell,
        schema,
    )


def _find_hot_keys(
    texts: DataFrame, source: KeySource, min_frequency: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot keys and their canonical positions, capped at 32 MB. Other keys are partitioned by hash."""

    def extract_key_positions(batch: pa.RecordBatch) -> Iterator[Columns]:
        for keys, records in source.extract(batch):
            yield {"key": keys.view(np.int64), "place": source.place(records)}

    sampled_df = texts.filter(
        hash_fraction("doc_id") * min_frequency < _SAMPLES_PER_HOT_KEY
    )
    grouped_by_key = map_batches(
        sampled_df, extract_key_positions, "key long, place long"
    ).groupBy("key")
    key_stats_df = grouped_by_key.agg(
        F.count("*").alias("n"), F.min("place").alias("home")
    )
    hot_keys_df = (
        key_stats_df.filter(F.col("n") >= min(min_frequency, _SAMPLES_PER_HOT_KEY))
        .orderBy(F.desc("n"))
        .limit(_MAX_HOT_KEYS)
    )
    keys, canonical_positions = (
        column.to_numpy()
        for column in hot_keys_df.select("key", "home").toArrow().columns
    )
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], canonical_positions[order]
