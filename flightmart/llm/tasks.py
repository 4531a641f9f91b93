"""Run Arrow and NumPy functions in Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.llm.arrays import (
    to_binary_array,
    chunk_by_size,
    to_ragged_bytes,
    find_run_offsets,
    iter_slices,
)
from flightmart.llm.tables import task_count
from flightmart.sources.files import FileSystemClient
from flightmart.sources.scratch import get_checkpoint_folder

type Columns = dict[str, np.ndarray | pa.Array | list]

_MIN_REDUCE_SLICE_SIZE = 1 << 15
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application. If it runs from a zip file, it is already shipped."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs_client = FileSystemClient(spark, get_checkpoint_folder(spark))
    folder, _ = fs_client.make_temporary_folder(
        get_checkpoint_folder(spark), "flightmart-code"
    )
    path = f"{folder}/flightmart-{uuid.uuid4().hex}.zip"
    fs_client.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. Columns missing from its output are null."""
    ship_package(df.sparkSession)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``func`` to one batch at a time."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = 1,
) -> DataFrame:
    """Apply ``func`` to the rows grouped by ``key``, a sequential id or a hash. Callers must bound the group size.

    Small groups are passed together, in key order, in chunks of up to about ``chunk_bytes``.
    """

    def apply_in_chunks(table: pa.Table) -> Iterator[Columns]:
        bounds = find_run_offsets(table[key].to_numpy())
        for group_slice in chunk_by_size(
            np.diff(bounds), max(1, chunk_bytes * table.num_rows // table.nbytes)
        ):
            yield from func(table[bounds[group_slice.start] : bounds[group_slice.stop]])

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            if last_group_start or (
                buffered and buffered[-1][key][-1] != batch[key][0]
            ):
                yield from apply_in_chunks(
                    pa.Table.from_batches([*buffered, batch[:last_group_start]])
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from apply_in_chunks(pa.Table.from_batches(buffered))

    num_partitions = task_count(df.sparkSession)
    partitioned_df = df.repartitionById(
        num_partitions, F.pmod(key, F.lit(num_partitions)).cast("int")
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(key), process_partition, schema
    )


def with_fields(
    df: DataFrame, source: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from ``source``, replacing existing columns with the same names."""
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter or column that uses it.
    struct_column = F.arrow_udf(compute_fields, return_type).asNondeterministic()(
        source
    )
    temp_name = return_type.names[0]
    return df.withColumn(temp_name, struct_column).withColumns(
        {name: F.col(temp_name)[name] for name in return_type.names}
    )


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[np.ndarray]], shape: tuple
) -> np.ndarray:
    """Collect the element-wise sum of all arrays that ``func`` produces from the batches.

    Each task computes a partial sum and each reducer merges one slice, so no process holds more than one array.
    """
    size = int(np.prod(shape))
    num_reducers = min(task_count(df.sparkSession), -(-size // _MIN_REDUCE_SLICE_SIZE))
    bounds = np.arange(num_reducers + 1) * size // num_reducers

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            for term in func(batch):
                total += term
        if total.any():
            yield {
                "part": np.arange(num_reducers),
                "values": to_binary_array(total.ravel(), bounds),
            }

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, values in zip(batch["part"].to_pylist(), batch["values"]):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    values.as_buffer()
                )
        yield {
            "part": list(totals),
            "values": [total.tobytes() for total in totals.values()],
        }

    schema = "part int, values binary"
    sums = map_partitions(
        map_partitions(df, sum_partition, schema).repartitionById(num_reducers, "part"),
        merge_partial_sums,
        schema,
    ).toArrow()
    if not sums.num_rows:
        return np.zeros(shape)
    return (
        to_ragged_bytes(sums.sort_by("part")["values"])[0]
        .view(np.float64)
        .reshape(shape)
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(num_rows, field.type)
        for field in arrow_schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
