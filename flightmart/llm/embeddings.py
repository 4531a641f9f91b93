"""Exact clustering of near-duplicate embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, as do their
projections onto the leading principal axes. Sorting the vectors by grid cell on those axes gives a sequence whose
intervals have tight bounding boxes. Pairs of intervals are split recursively and pruned when their boxes are more
than epsilon apart: first by Spark joins, down to blocks that fit in a task, then within each task, down to a small
matrix product.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
    to_ragged_bytes,
    find_run_offsets,
    iter_slices,
)
from flightmart.llm.components import connected_components, union_links
from flightmart.llm.tables import (
    with_scratch_cleanup,
    deduplicate_by_id,
    checkpoint_to_scratch,
    task_count,
)
from flightmart.llm.tasks import Columns, map_batches, map_partitions, sum_arrays

_NUM_PRINCIPAL_AXES = 8
_FAN_OUT = 32
_LEAF_ROWS = 256
_MAX_FITTED_DIMENSIONS = 1024
_VALUES_PER_SLICE = 1 << 19
_ROUNDING_TOLERANCE = 1e-6
_PAYLOAD_COLUMNS = ("ids", "copies", "points", "units")


class _Block(NamedTuple):
    """A block of consecutive distinct vectors: their minimum ids, occurrence counts, projections and unit vectors."""

    ids: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, payload: pa.StructScalar) -> "_Block":
        ids, copies, points, units = (
            np.frombuffer(payload[name].as_buffer()) for name in _PAYLOAD_COLUMNS
        )
        return cls(
            ids.view(np.int64),
            copies.view(np.int64),
            points.reshape(-1, _NUM_PRINCIPAL_AXES),
            units.reshape(len(ids), -1),
        )


@with_scratch_cleanup
def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = 2048
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (its connected component's minimum id) and ``kept``.

    Two vectors are linked if they have the same ``label`` and dimension, and a cosine similarity of at least
    ``threshold`` in double precision. A vector is never linked if its label is null, if it is null, empty or all
    zeros, or if it contains a null or non-finite value. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the greatest label and vector. Other columns are ignored, and empty input gives an empty
    result. Matching pairs are counted but never emitted.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    deduplicated = deduplicate_by_id(embeddings, "vec_id", "label", "embedding")
    vectors = deduplicated.filter(is_valid).select(
        "vec_id", F.xxhash64("label", F.size(vector)).alias("sequence"), "embedding"
    )
    grouped = vectors.groupBy("sequence", "embedding")
    distinct_vectors = checkpoint_to_scratch(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    reach = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    blocks = _build_grid_ordered_blocks(
        distinct_vectors.withColumn("embedding", vector), reach, block_rows
    )
    left, right = (
        blocks.select(
            "sequence",
            F.col("block").alias(side),
            F.struct(*_PAYLOAD_COLUMNS).alias(f"{side}_content"),
        )
        for side in ("left", "right")
    )
    tiles = (
        _find_candidate_block_pairs(blocks, reach)
        .join(left, ["sequence", "left"])
        .join(right, ["sequence", "right"])
    )
    # Adaptive query execution over-partitions these joins. Coalesce to avoid one Python task and one file per tile.
    tiles = tiles.coalesce(task_count(embeddings.sparkSession))
    join_fn = partial(_join_blocks, threshold=threshold, reach=reach)
    edges = checkpoint_to_scratch(
        map_batches(tiles, join_fn, "left long, right long, links long")
    )

    link_counts = edges.groupBy(F.col("left").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = checkpoint_to_scratch(
        distinct_vectors.join(link_counts, "node", "left").join(
            connected_components(edges), "node", "left"
        )
    )
    members = vectors.join(nodes, ["sequence", "embedding"]).drop(
        "sequence", "embedding"
    )
    component_id = F.coalesce("component", "node", "vec_id")
    return (
        deduplicated.select("vec_id")
        .join(members, "vec_id", "left")
        .select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


def _normalize_vectors(vectors: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return the L2-normalized vectors as a binary array, and a matrix of their first ``width`` components."""
    values = vectors.flatten().to_numpy()
    sizes = pc.list_value_length(vectors).to_numpy()
    offsets = sizes_to_offsets(sizes)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), sizes)
    truncated = np.zeros((len(sizes), width))
    truncated[np.arange(width) < sizes[:, None]] = values[
        expand_ranges(offsets[:-1], np.minimum(sizes, width))
    ]
    return to_binary_array(values, offsets), truncated


def _fit_principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the leading eigenvectors of the covariance matrix of all unit vectors.

    The axes only affect pruning efficiency: any orthonormal axes would give an exact result.
    """

    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_slices(batch["embedding"], _VALUES_PER_SLICE):
            augmented = np.pad(
                _normalize_vectors(batch["embedding"][chunk], width)[1],
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            yield augmented.T @ augmented

    sums = sum_arrays(
        vectors.select("embedding"), compute_moments, (width + 1, width + 1)
    )
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :_NUM_PRINCIPAL_AXES]


def _build_grid_ordered_blocks(
    vectors: DataFrame, reach: float, block_rows: int
) -> DataFrame:
    """Sort each ``sequence`` by grid cell and split it into numbered blocks with bounding boxes (``low``, ``high``)."""
    num_vectors, max_dimension = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    width = min(max(max_dimension or 0, _NUM_PRINCIPAL_AXES), _MAX_FITTED_DIMENSIONS)
    axes = _fit_principal_axes(vectors, width)

    def project_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_slices(batch["embedding"], _VALUES_PER_SLICE):
            unit_vectors, truncated = _normalize_vectors(
                batch["embedding"][chunk], width
            )
            points = (truncated @ axes).ravel()
            offsets = np.arange(len(unit_vectors) + 1) * _NUM_PRINCIPAL_AXES
            yield {
                name: batch[name][chunk] for name in ("sequence", "node", "copies")
            } | {
                "cell": to_list_array(
                    np.floor(points / reach).astype(np.int32), offsets
                ),
                "points": to_binary_array(points, offsets),
                "units": unit_vectors,
            }

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_numbers = count()
        for batch in batches:
            run_offsets = find_run_offsets(batch["sequence"].to_numpy()).tolist()
            for run_start, run_end in zip(run_offsets, run_offsets[1:]):
                for start in range(run_start, run_end, block_rows):
                    yield _serialize_block(
                        batch[start : min(run_end, start + block_rows)],
                        next(block_numbers),
                    )

    schema = "sequence long, cell array<int>, node long, copies long, points binary, units binary"
    sort_keys = ("sequence", "cell", "node")
    num_partitions = min(
        task_count(vectors.sparkSession), num_vectors // block_rows + 1
    )
    sorted_vectors = (
        map_batches(vectors, project_batch, schema)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = (
        "sequence long, task long, number long, low array<double>, high array<double>, "
    )
    schema += ", ".join(f"{name} binary" for name in _PAYLOAD_COLUMNS)
    blocks = checkpoint_to_scratch(
        map_partitions(
            sorted_vectors.withColumn("task", F.spark_partition_id()),
            split_into_blocks,
            schema,
        )
    )
    stride = (blocks.agg(F.max("number")).first()[0] or 0) + 1
    return blocks.withColumn("block", F.col("task") * stride + F.col("number"))


def _serialize_block(batch: pa.RecordBatch, block_number: int) -> Columns:
    points = (
        to_ragged_bytes(batch["points"])[0]
        .view(np.float64)
        .reshape(-1, _NUM_PRINCIPAL_AXES)
    )
    payload = (
        batch["node"].to_numpy(),
        batch["copies"].to_numpy(),
        points,
        to_ragged_bytes(batch["units"])[0],
    )
    block_key = {
        "sequence": batch["sequence"][:1],
        "task": batch["task"][:1],
        "number": [block_number],
    }
    bounding_box = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
    return (
        block_key
        | bounding_box
        | {name: [values.tobytes()] for name, values in zip(_PAYLOAD_COLUMNS, payload)}
    )


def _find_candidate_block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) whose bounding boxes are at most ``reach`` (epsilon) apart.

    Pairs are found within each sequence by top-down pruning.
    """
    max_block_id = blocks.agg(F.max("block")).first()[0] or 0
    interval_size = next(
        _FAN_OUT**level for level in count() if _FAN_OUT**level > max_block_id
    )
    pairs = blocks.select(
        "sequence", F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    low, high = (
        [agg_fn(F.col(name)[axis]) for axis in range(_NUM_PRINCIPAL_AXES)]
        for agg_fn, name in ((F.min, "low"), (F.max, "high"))
    )
    gaps = [
        F.expr(
            f"greatest(0, left_low[{axis}] - right_high[{axis}], right_low[{axis}] - left_high[{axis}])"
        )
        for axis in range(_NUM_PRINCIPAL_AXES)
    ]
    while interval_size := interval_size // _FAN_OUT:
        interval = F.floor(F.col("block") / interval_size).alias("interval")
        boxes = blocks.groupBy("sequence", interval).agg(
            F.array(*low).alias("low"), F.array(*high).alias("high")
        )
        boxes = boxes.withColumn("parent", F.floor(F.col("interval") / _FAN_OUT))
        for side in ("left", "right"):
            child_boxes = boxes.toDF(
                "sequence", side, f"{side}_low", f"{side}_high", "parent"
            )
            pairs = (
                pairs.withColumnRenamed(side, "parent")
                .join(child_boxes, ["sequence", "parent"])
                .drop("parent")
            )
        within_epsilon = sum(gap * gap for gap in gaps) <= reach**2
        pairs = pairs.filter((F.col("left") <= F.col("right")) & within_epsilon).select(
            "sequence", "left", "right"
        )
    return pairs


def _iter_candidate_interval_pairs(
    left: _Block, right: _Block, is_self_join: bool, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf-sized interval pairs by halving the longer interval and pruning pairs more than ``reach`` apart."""
    stack = [(slice(0, len(left.ids)), slice(0, len(right.ids)))]
    while stack:
        left_slice, right_slice = stack.pop()
        left_points = left.points[left_slice]
        right_points = right.points[right_slice]
        gaps = np.maximum(
            left_points.min(axis=0) - right_points.max(axis=0),
            right_points.min(axis=0) - left_points.max(axis=0),
        ).clip(0)
        if gaps @ gaps > reach**2 or (
            is_self_join and left_slice.start >= right_slice.stop
        ):
            continue
        if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
            yield left_slice, right_slice
        elif len(left_points) >= len(right_points):
            stack += [(half, right_slice) for half in _split_interval(left_slice)]
        else:
            stack += [(left_slice, half) for half in _split_interval(right_slice)]


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _join_blocks(
    tiles: pa.RecordBatch, threshold: float, reach: float
) -> Iterator[Columns]:
    """For each block pair, yield the linked vectors (``left``), their union-find roots (``right``) and link counts."""
    for row in range(tiles.num_rows):
        left = _Block.of(tiles["left_content"][row])
        right = _Block.of(tiles["right_content"][row])
        is_self_join = tiles["left"][row].as_py() == tiles["right"][row].as_py()
        ids, right_offset = (
            (left.ids, 0)
            if is_self_join
            else (np.concatenate([left.ids, right.ids]), len(left.ids))
        )
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left_slice, right_slice in _iter_candidate_interval_pairs(
            left, right, is_self_join, reach
        ):
            adjacency = left.units[left_slice] @ right.units[right_slice].T >= threshold
            if is_self_join:
                adjacency = np.triu(adjacency, left_slice.start - right_slice.start + 1)
            if adjacency.any():
                link_counts[left_slice] += adjacency @ right.copies[right_slice]
                link_counts[right_offset:][right_slice] += (
                    left.copies[left_slice] @ adjacency
                )
                left_indices, right_indices = np.nonzero(adjacency)
                union_links(
                    roots,
                    left_indices + left_slice.start,
                    right_indices + right_slice.start + right_offset,
                )
        linked_indices = np.flatnonzero(link_counts)
        yield {
            "left": ids[linked_indices],
            "right": ids[roots[linked_indices]],
            "links": link_counts[linked_indices],
        }
