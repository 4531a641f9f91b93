"""List landing files with their line counts, uncompressed sizes and stored sizes."""

import codecs
import gzip
import io
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import map_storage_calls
from flightmart.operators.reshape import union_all
from flightmart.sources.files import FileSystemClient, escape_glob
from flightmart.sources.landing import original_name
from flightmart.sources.scratch import materialize

WHOLE_FILE_BYTES = 64 * 2**20

_BLOCK_BYTES = 2**16


def list_files(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Return one row per file in ``folder``, including empty files. ``text_bytes`` includes any byte-order mark.

    Files up to ``whole_file_bytes`` are read into memory to measure their decompressed size. Larger
    files are read line by line, assuming that every line ends with a line feed.
    """
    name = F.col("_metadata.file_name").alias("name")
    size = F.col("_metadata.file_size")
    binary_files = spark.read.load(escape_glob(folder), format="binaryFile")
    metadata_cols = [
        F.col("length").alias("file_bytes"),
        F.col("modificationTime").alias("modified_at"),
    ]
    metadata = materialize(binary_files.select(name, *metadata_cols))
    small_stats = _measure_decompressed(
        binary_files.filter(size <= whole_file_bytes).select(name, "content")
    )
    large_stats = (
        spark.read.text(escape_glob(folder), lineSep="\n")
        .filter(size > whole_file_bytes)
        .select(
            name,
            F.lit(1).alias("line_count"),
            (F.octet_length("value") + 1).alias("text_bytes"),
        )
    )
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(binary_files.inputFiles(), pa.string())})
    )
    small_files = metadata.filter(F.col("file_bytes") <= whole_file_bytes)
    unmatched = uris.join(
        small_files, F.substring_index("uri", "/", -1) == F.col("name"), "left_anti"
    ).collect()
    corrections = map_storage_calls(
        partial(_file_stats_corrections, FileSystemClient(spark, folder)),
        (row.uri for row in unmatched),
    )
    dfs = [
        metadata,
        small_stats,
        large_stats,
        *(
            [spark.createDataFrame(pa.Table.from_pylist(corrections))]
            if corrections
            else []
        ),
    ]
    counts = (
        F.zeroifnull(F.sum(column)).alias(column)
        for column in ("line_count", "text_bytes", "file_bytes")
    )
    file_stats = (
        union_all(dfs)
        .groupBy("name")
        .agg(*counts, F.max("modified_at").alias("modified_at"))
    )
    return file_stats.select(
        original_name(F.col("name")).alias("file_name"), *file_stats.columns[1:]
    )


def _measure_decompressed(files: DataFrame) -> DataFrame:
    def compute_file_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                raw = io.BytesIO(content.as_py())
                stream = gzip.open(raw) if name.endswith(".gz") else raw
                line_count, size, last_byte = 0, 0, b"\n"
                while block := stream.read(_BLOCK_BYTES):
                    line_count = line_count + block.count(b"\n")
                    size = size + len(block)
                    last_byte = block[-1:]
                rows.append(
                    {
                        "name": name,
                        "line_count": line_count + (last_byte != b"\n"),
                        "text_bytes": size,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows)

    return files.mapInArrow(
        compute_file_stats, "name string, line_count bigint, text_bytes bigint"
    )


def _file_stats_corrections(files: FileSystemClient, uri: str) -> dict:
    """Return a stats correction row, since Spark's readers skip empty files and strip the BOM from large ones."""
    path = unquote(uri)
    prefix = files.read(path, _BLOCK_BYTES)
    if path.endswith(".gz"):
        prefix = zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
            prefix, len(codecs.BOM_UTF8)
        )
    bom_size = len(codecs.BOM_UTF8) * prefix.startswith(codecs.BOM_UTF8)
    return {
        "name": uri.rpartition("/")[2],
        "text_bytes": bom_size,
        "modified_at": files.modified_at(path),
    }
