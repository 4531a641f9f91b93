"""Read gzipped UTF-8 landing files as (file_name, line_no, line) rows, and restore files from those rows.

Gzip is not splittable, so each file must be decompressed by a single task and written by a single task.
All other work, notably parsing and compression, is distributed across the cluster.
"""

import gzip
from contextlib import suppress
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import map_storage_calls
from flightmart.schemas import LINES
from flightmart.sources.files import FileSystemClient, escape_glob

# A file of this size decompresses to roughly one typical input partition.
LARGE_FILE_BYTES = 16 * 2**20

# Number of consecutive lines kept together when a file is repartitioned.
LINES_PER_CHUNK = 4096

_NEVER_SPLIT_BYTES = 2**44

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 2**33

# Spark ignores files that start with '_' or '.', and detects gzip by extension. Archived file
# names that it would not read as gzip are hex-encoded on restore and marked with a suffix.
_SAFE_NAME_PATTERN = r"\A[^_./:][^/:]*\.gz\z"
_HEX_SUFFIX = ".hexname.gz"

_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")


def read_lines(
    spark: SparkSession,
    *paths: str,
    input_bytes: int | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read all lines, including blank ones, from the given files or directories, numbered from 1 per file.

    Lines stay in the task that decompresses them to avoid a shuffle, and small files are coalesced.
    A file that exceeds both ``large_file_bytes`` and the input size per core would cause a straggler
    task, so its lines are repartitioned first. Pass ``input_bytes`` if the total size is known.
    """
    text = _one_file_per_partition(spark).read.text(
        [escape_glob(path) for path in paths]
    )
    if input_bytes is None:
        input_bytes = sum(
            map_storage_calls(FileSystemClient(spark, paths[0]).size, paths)
        )
    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(cores, input_bytes // LARGE_FILE_BYTES)
    if input_bytes <= large_file_bytes:
        dfs = [_with_line_numbers(text).coalesce(num_tasks)]
    else:
        is_large = F.col("_metadata.file_size") > max(
            large_file_bytes, input_bytes // cores
        )
        repartitioned = _with_line_numbers(text.filter(is_large)).repartition(
            num_tasks, "file_name", _line_chunk_id()
        )
        dfs = [
            _with_line_numbers(text.filter(~is_large)).coalesce(num_tasks),
            repartitioned,
        ]
    # A union inherits the session of its first DataFrame, so this binds the result to the caller's session.
    return reduce(DataFrame.union, dfs, spark.createDataFrame([], LINES).limit(0))


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines to one gzip file per file_name so that a load can be replayed.

    Gzip members can be concatenated, so chunks of lines are compressed in parallel and the writer task
    only copies compressed bytes. Spark's text writer requires a separator after each chunk, so an empty
    member is used, which adds no text. Each file is committed atomically and never overwrites another.
    """

    def compress_chunk(chunk: pa.Table) -> pa.Table:
        text = "\n".join(chunk.sort_by("line_no")["line"].to_pylist()) + "\n"
        member = gzip.compress(text.encode(), compresslevel=1)
        return (
            chunk.select(["file_name", "run"])
            .slice(0, 1)
            .append_column("member", [[member]])
        )

    gzip_members = (
        lines.withColumn("run", _line_chunk_id())
        .groupBy("file_name", "run")
        .applyInArrow(compress_chunk, "file_name string, run bigint, member binary")
        .withColumn("file_name", _stored_name(F.col("file_name")))
    )
    fs = FileSystemClient(lines.sparkSession, output_dir)
    temp_dir, remove_temp_dir = fs.make_temporary_folder(output_dir, "_unfinished")
    (
        gzip_members.repartition("file_name")
        .sortWithinPartitions("file_name", "run")
        .select("file_name", F.col("member").cast("string"))
        .write.partitionBy("file_name")
        .options(encoding="ISO-8859-1", maxRecordsPerFile=0)
        .text(f"{temp_dir}/files", compression="none", lineSep=_EMPTY_GZIP_MEMBER)
    )

    def commit_file(uri: str) -> None:
        path = unquote(uri)
        fs.move(
            path,
            f"{output_dir}/{unquote(path.split('/')[-2].removeprefix('file_name='))}",
        )

    written = lines.sparkSession.read.text(
        f"{escape_glob(temp_dir)}/files", recursiveFileLookup=True
    )
    map_storage_calls(commit_file, written.inputFiles())
    remove_temp_dir()


def original_name(encoded_name: Column) -> Column:
    """A file's name as its lines carry it, given the percent-encoded one in Spark's ``_metadata.file_name``."""
    return (
        F.when(
            encoded_name.endswith(_HEX_SUFFIX),
            F.unhex(F.substring_index(encoded_name, ".", 1)).cast("string"),
        )
        .when(
            encoded_name.contains("%"),
            F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))),
        )
        .otherwise(encoded_name)
    )


def _one_file_per_partition(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured to read each file into its own single partition.

    A row's position in its partition then gives its line number, which Spark does not otherwise expose.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A second getOrCreate() leaves application-level keys in the config that cannot be set on a new session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", _NEVER_SPLIT_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", _NEVER_SPLIT_BYTES)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _with_line_numbers(text: DataFrame) -> DataFrame:
    return text.select(
        original_name(F.col("_metadata.file_name")).alias("file_name"),
        (F.monotonically_increasing_id() % _PARTITION_ID_STRIDE + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def _stored_name(name: Column) -> Column:
    is_safe = name.rlike(_SAFE_NAME_PATTERN) & ~name.endswith(_HEX_SUFFIX)
    return F.when(is_safe, name).otherwise(F.concat(F.hex(name), F.lit(_HEX_SUFFIX)))


def _line_chunk_id() -> Column:
    return F.floor(F.col("line_no") / LINES_PER_CHUNK)
