"""Store a tokenised corpus as binary files that give a trainer random access to any token.

Executors write the files (see :mod:`flightmart.llm.addressable_codes`) under names unique to each task attempt.
Only files listed in the ``manifest`` table are read, and Spark commits it last, so a lost executor does not affect
the result. The folder must be on storage that PyArrow can also access: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm.addressable_codes import CodeReader, write_codes
from flightmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunk_by_size,
    find_run_offsets,
    iter_slices,
)
from flightmart.llm.tables import (
    deduplicate_by_id,
    checkpoint_to_scratch,
    task_count,
    sanitize_text,
)
from flightmart.llm.tasks import Columns, map_batches, map_partitions
from flightmart.llm.word_encoder import WordEncoder
from flightmart.sources.files import FileSystemClient, escape_glob

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_docs long, n_tokens long"
_WORD_CACHE_SIZE = 650_000
_TOKENS_PER_READ = 1 << 19
_TOKENS_PER_PAGE = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Tokenise each document in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Null or empty text produces only the end id. Documents are never split, so a very long one makes a larger file.
    Rows with a null id are dropped, duplicate ids keep their greatest text, and other columns are ignored.
    Empty input gives an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark, folder)
    folder = fs_client.qualified(folder)
    if fs_client.matching(f"{escape_glob(folder)}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenised corpus")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        _TokenizerDefinition(
            FileSystemClient(spark, tokenizer_file).read_text(tokenizer_file)
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            for row_slice in iter_slices(batch["text"], tokens_per_file):
                token_ids, offsets = tokenizer_broadcast.value.encoder.encode(
                    batch["text"][row_slice]
                )
                terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                buffered.append(
                    (
                        np.array(batch["doc_id"][row_slice]),
                        np.diff(offsets) + 1,
                        terminated_ids,
                    )
                )
                if sum(len(tokens) for _, _, tokens in buffered) >= tokens_per_file:
                    yield _write_file(folder, *map(np.concatenate, zip(*buffered)))
                    buffered = []
        if buffered:
            yield _write_file(folder, *map(np.concatenate, zip(*buffered)))

    texts = deduplicate_by_id(docs, "doc_id", "text")
    sorted_texts = texts.repartitionByRange(
        task_count(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    manifest = checkpoint_to_scratch(
        map_partitions(
            sorted_texts.withColumn("text", sanitize_text()),
            write_partition,
            _MANIFEST_SCHEMA,
        )
    )
    # An unpartitioned window is safe here: there is only one row per file of millions of tokens.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    manifest.withColumn("start", cumulative_tokens - F.col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``first_doc_id``, ``n_docs``, ``n_tokens`` and ``start`` offset in the corpus."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{escape_glob(folder)}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``token_ids`` (little-endian int32, as binary)."""
    folder = FileSystemClient(spark, folder).qualified(folder)

    def read_files(batch: pa.RecordBatch) -> Iterator[Columns]:
        for entry in batch.to_pylist():
            filesystem, path = _resolve_filesystem(folder)
            with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
                reader = CodeReader(source)
                doc_ids, offsets = reader.documents()
                for doc_slice in chunk_by_size(np.diff(offsets), _TOKENS_PER_READ):
                    chunk_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
                    token_ids = reader.tokens(
                        int(chunk_offsets[0]), int(chunk_offsets[-1] - chunk_offsets[0])
                    )
                    yield {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["start"] + chunk_offsets[:-1],
                        "n_tokens": np.diff(chunk_offsets),
                        "token_ids": to_binary_array(
                            token_ids, chunk_offsets - chunk_offsets[0]
                        ),
                    }

    manifest = read_manifest(spark, folder).repartition(task_count(spark))
    return map_batches(
        manifest, read_files, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each corpus ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    folder = FileSystemClient(spark, folder).qualified(folder)

    def lookup_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        token_positions = batch["position"].to_numpy()
        file_starts = batch["start"].to_numpy()
        filesystem, path = _resolve_filesystem(folder)
        bounds = find_run_offsets(file_starts)
        for start_row, end_row in zip(bounds, bounds[1:]):
            with filesystem.open_input_file(
                f"{path}/{batch['file'][start_row].as_py()}"
            ) as source:
                reader = CodeReader(source)
                token_ids = [
                    reader.tokens(offset)[0]
                    for offset in (
                        token_positions[start_row:end_row] - file_starts[start_row]
                    ).tolist()
                ]
            yield {
                "position": token_positions[start_row:end_row],
                "token_id": token_ids,
            }

    position = F.col("position")
    start = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    pages = F.explode(
        F.sequence(F.floor(start / _TOKENS_PER_PAGE), F.floor(last / _TOKENS_PER_PAGE))
    )
    positions_with_files = (
        positions.select(
            position.cast("long"), F.floor(position / _TOKENS_PER_PAGE).alias("page")
        )
        .join(read_manifest(spark, folder).withColumn("page", pages), "page")
        .filter(position.between(start, last))
        .select("position", "file", "start")
    )
    return map_batches(
        positions_with_files.sortWithinPartitions("position"),
        lookup_batch,
        "position long, token_id long",
    )


@dataclass
class _TokenizerDefinition:
    """A tokenizer's JSON definition. Each worker builds the encoder once and frees it with the broadcast."""

    json: str

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(Tokenizer.from_str(self.json), _WORD_CACHE_SIZE)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_file(
    folder: str, doc_ids: np.ndarray, token_counts: np.ndarray, token_ids: np.ndarray
) -> Columns:
    filesystem, path = _resolve_filesystem(folder)
    file_name = f"{doc_ids[0]}-{uuid.uuid4().hex}.dac"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
        write_codes(sink, doc_ids, sizes_to_offsets(token_counts), token_ids)
    return {
        "file": [file_name],
        "first_doc_id": doc_ids[:1],
        "n_docs": [len(doc_ids)],
        "n_tokens": [len(token_ids)],
    }
