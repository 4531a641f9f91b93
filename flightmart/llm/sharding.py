"""Partition documents into size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by text hash and then id hash, which mixes the sources and colocates identical texts.
Splitters are found by iterating exact histograms over the narrow sort keys, so the texts are shuffled only once.
When a boundary must fall among rows with the same text and id, their keys are salted with a sequence number.
"""

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tables import checkpoint_to_scratch, task_count
from flightmart.sources.scratch import scratch_scope

ROW_OVERHEAD = 8

_PROBES_PER_BIN = 16
_PART_BYTES = 128 << 20
_MAX_PARTS = 8192


class _Bin(NamedTuple):
    """A histogram bin between two adjacent probes: minimum key, maximum key, row count and size in bytes."""

    first: int
    last: int
    rows: int
    size: int


class _Splitters(NamedTuple):
    """Partition boundaries as (key, preceding row count), and the skewed keys that prevent a balanced split."""

    cuts: list[tuple[int, int]]
    floods: set[int]


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based index within the shard.

    The size is the UTF-8 byte length of ``text`` (0 for null) plus 8. Each shard boundary deviates from its target
    by at most ``tolerance`` of a shard, or half the largest document. Identical texts share a shard unless that would
    exceed this bound. Null ids and duplicate rows are preserved, and are likewise split across shards when skewed.
    Small inputs may leave some shards empty. Existing columns with these three names are replaced.

    Shards are subdivided into partitions so that no task has to sort an entire shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sort_key = F.concat(
        *map(_format_key_field, (F.xxhash64(text), F.xxhash64("doc_id"), F.lit(0)))
    )
    # To avoid column name collisions, "slot" holds the sort key and "shard" the partition id until after the shuffle.
    keyed_df = docs.withColumns(
        {"size": F.octet_length(text).cast("long") + ROW_OVERHEAD, "slot": sort_key}
    )
    partitions_per_shard, (boundaries, skewed_keys) = _plan_parts(
        keyed_df, num_shards, tolerance
    )
    if skewed_keys:
        keyed_df = _salt_skewed_keys(keyed_df, skewed_keys)
        partitions_per_shard, (boundaries, _) = _plan_parts(
            keyed_df, num_shards, tolerance
        )

    row_offsets = [0, *(offset for _, offset in boundaries)]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    keyed_df = keyed_df.withColumn(
        "shard", _bisect_right(F.col("slot"), [splitter for splitter, _ in boundaries])
    )
    partition_id = F.col("shard")
    row_index = (
        F.row_number().over(Window.partitionBy(partition_id).orderBy("slot")) - 1
    )
    return keyed_df.repartitionById(
        num_shards * partitions_per_shard, partition_id
    ).withColumns(
        {
            "shard": F.floor(partition_id / partitions_per_shard).cast("int"),
            "slot": _string_array_literal(slot_offsets)[partition_id].cast("long")
            + row_index,
        }
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write :func:`assign_shards` output as Parquet, partitioned by shard. Each file holds consecutive slots."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _format_key_field(value: Column) -> Column:
    """Format one of the sort key's three 64-bit fields as zero-padded hexadecimal."""
    return F.lpad(F.hex(value), 16, "0")


def _salt_skewed_keys(keyed_df: DataFrame, skewed_keys: set[int]) -> DataFrame:
    """Salt each skewed key by setting its last field to a per-key sequence number starting at 1.

    Rows are numbered within each input partition, then offset by the key's row count in the preceding partitions.
    They are checkpointed first so that the numbering is deterministic across task retries.
    """
    is_skewed = F.col("slot").isin([f"{key:048X}" for key in skewed_keys])
    group_cols = ["slot", "task"]
    origin_cols = {
        "task": F.spark_partition_id(),
        "arrival": F.monotonically_increasing_id(),
    }
    skewed_df = checkpoint_to_scratch(
        keyed_df.filter(is_skewed)
        .select(F.struct("*").alias("row"), "slot")
        .withColumns(origin_cols)
    )
    row_offset = F.sum("count").over(
        Window.partitionBy("slot").orderBy("task")
    ) - F.col("count")
    with_offsets_df = skewed_df.join(
        skewed_df.groupBy(group_cols).count().withColumn("before", row_offset),
        group_cols,
    )
    salt = F.col("before") + F.row_number().over(
        Window.partitionBy(group_cols).orderBy("arrival")
    )
    salted_row = F.col("row").withField(
        "slot", F.concat(F.substring("slot", 1, 32), _format_key_field(salt))
    )
    return keyed_df.filter(~is_skewed).union(
        with_offsets_df.select(salted_row.alias("row")).select("row.*")
    )


def _plan_parts(
    keyed_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[int, _Splitters]:
    """Return the number of partitions per shard and the splitters between all partitions."""
    with scratch_scope():
        keys_df = checkpoint_to_scratch(
            keyed_df.select(F.col("slot").alias("key"), "size")
        )
        total_bytes, max_row_bytes = (
            value or 0 for value in keys_df.agg(F.sum("size"), F.max("size")).first()
        )
        desired_partitions = min(
            _MAX_PARTS,
            max(task_count(keyed_df.sparkSession), total_bytes // _PART_BYTES),
        )
        partitions_per_shard = -(-desired_partitions // num_shards)
        num_partitions = num_shards * partitions_per_shard
        target_offsets = [
            total_bytes * i // num_partitions for i in range(1, num_partitions)
        ]
        return partitions_per_shard, _find_splitters(
            keys_df,
            target_offsets,
            max(tolerance * total_bytes / num_shards, max_row_bytes / 2),
        )


def _find_splitters(
    keys_df: DataFrame, target_offsets: list[int], tolerance_bytes: float
) -> _Splitters:
    """Find a splitter key within ``tolerance_bytes`` of each target byte offset.

    Targets whose nearest boundary falls after the last row get no splitter.
    """
    probes = _evenly_spaced_probes(
        0, (1 << 64) - 1, _PROBES_PER_BIN * (len(target_offsets) + 1), shift=128
    )
    while bins := _histogram(keys_df, sorted(probes)):
        byte_offsets = list(accumulate((key_bin.size for key_bin in bins), initial=0))
        edges, probes, oversized_bins = [], set(), set()
        for target in target_offsets:
            bin_index = bisect_right(byte_offsets, target) - 1
            edges.append(
                min(
                    bin_index,
                    bin_index + 1,
                    key=lambda edge: abs(byte_offsets[edge] - target),
                )
            )
            probes.update(key_bin.first for key_bin in bins[bin_index : bin_index + 2])
            if abs(byte_offsets[edges[-1]] - target) > tolerance_bytes:
                oversized_bins.add(bins[bin_index])
        splittable_bins = [
            key_bin for key_bin in oversized_bins if key_bin.first < key_bin.last
        ]
        if not splittable_bins:
            row_offsets = list(
                accumulate((key_bin.rows for key_bin in bins), initial=0)
            )
            boundaries = [
                (bins[edge].first, row_offsets[edge])
                for edge in edges
                if edge < len(bins)
            ]
            return _Splitters(boundaries, {key_bin.first for key_bin in oversized_bins})
        probes.update(*map(_refine_probes, splittable_bins))
    return _Splitters([], set())


def _histogram(keys_df: DataFrame, probes: list[int]) -> list[_Bin]:
    """Return the non-empty bins in key order, at most ``len(probes) + 1`` of them."""
    bins_df = keys_df.groupBy(_bisect_right(F.col("key"), probes)).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return sorted(
        _Bin(int(min_key, 16), int(max_key, 16), num_rows, size)
        for _, min_key, max_key, num_rows, size in bins_df.collect()
    )


def _refine_probes(crowded: _Bin) -> set[int]:
    """Return probes that subdivide an oversized bin on the first key field that varies: text hash, id hash or salt."""
    shift = next(
        shift
        for shift in (128, 64, 0)
        if crowded.first >> shift < crowded.last >> shift
    )
    return _evenly_spaced_probes(
        crowded.first >> shift, crowded.last >> shift, _PROBES_PER_BIN, shift
    )


def _evenly_spaced_probes(first: int, last: int, count: int, shift: int) -> set[int]:
    return {
        (first + 1 + (last - first - 1) * step // count) << shift
        for step in range(count + 1)
    }


def _string_array_literal(values: list) -> Column:
    """Build a constant string array column, sending the values to the JVM as a single string."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def _bisect_right(key: Column, bounds: list[int]) -> Column:
    """Count how many of the ascending ``bounds`` are less than or equal to ``key``, using binary search."""
    if not bounds:
        return F.lit(0)
    hex_bounds = _string_array_literal([f"{bound:048X}" for bound in bounds])
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(hex_bounds, acc + step - 1) <= key, step).otherwise(0),
    )
