"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to bytes and text.

The tokenizers library merges characters, not bytes, so a lookup table maps each byte to a printable character.
The vocabulary of ranked byte strings is translated through that table, and decoding reverses the mapping.
"""

import base64
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from flightmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_ragged_bytes,
)
from flightmart.llm.tables import sanitize_text
from flightmart.llm.tasks import Columns, with_fields
from flightmart.llm.word_encoder import BYTE_CHARACTERS, WordEncoder
from flightmart.sources.files import FileSystemClient

# GPT-2 pattern: contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}
_ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``ranks`` has one line per token: its base64-encoded bytes and its rank (the token id)."""

    ranks: str
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` file. Only the driver needs access to it."""
        return cls(FileSystemClient(spark, path).read_text(path), pattern)

    @cached_property
    def codec(self) -> "_Codec":
        """The codec, built once per worker and freed with the broadcast when the worker moves on to other work."""
        return _Codec(self)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding or replacing the ``token_ids``, ``token_starts`` and ``token_ends`` columns.

    Offsets are in code points, end exclusive. If a character is split across tokens, each token's span
    includes it. Null or empty text yields no tokens, and special-token strings are treated as plain text.
    No shuffle or truncation occurs.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_fields(
        docs,
        sanitize_text(),
        lambda texts: vocab_bc.value.codec.encode(texts),
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, adding the exact bytes as ``decoded_bytes`` and the text as ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. A character
    truncated at either end becomes U+FFFD in the text, as does a null or unknown id. A null list decodes as empty.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.col("token_ids").try_cast("array<int>")
    decoded = with_fields(
        encoded,
        ids,
        lambda id_lists: vocab_bc.value.codec.decode(id_lists),
        _DECODED_SCHEMA,
    )
    return decoded.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = vocab_bc.value.codec.encode(texts)
        return encoded | vocab_bc.value.codec.decode(encoded["token_ids"])

    decoded = with_fields(
        docs,
        sanitize_text(),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
    )
    return decoded.withColumn("decoded_text", sanitize_text("decoded_bytes"))


class _Codec:
    def __init__(self, vocabulary: Vocabulary) -> None:
        lines = (line.rpartition(" ") for line in vocabulary.ranks.splitlines() if line)
        self._pattern = vocabulary.pattern
        self._ids = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_CHARACTERS): int(rank)
            for token, _, rank in lines
        }
        if sum(len(token) == 1 for token in self._ids) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_bytes = [_REPLACEMENT_BYTES] * (max(self._ids.values()) + 2)
        for token, rank in self._ids.items():
            token_bytes[rank] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        self._pieces = pa.array(token_bytes, pa.large_binary())
        self._lengths = pc.binary_length(self._pieces).to_numpy()

    @cached_property
    def _encoder(self) -> WordEncoder:
        """The encoder. Its merges are all token pairs that concatenate to another token, in that token's rank order."""
        merges = [
            (token[:split], token[split:])
            for token in sorted(self._ids, key=self._ids.get)
            for split in range(1, len(token))
            if token[:split] in self._ids and token[split:] in self._ids
        ]
        tokenizer = Tokenizer(models.BPE(self._ids, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return WordEncoder(tokenizer)

    def encode(self, texts: pa.Array) -> Columns:
        ids, offsets = self._encoder.encode(texts)
        data, text_offsets = to_ragged_bytes(texts)
        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        byte_offsets = sizes_to_offsets(self._lengths.take(ids))
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
        starts = char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts
        ends = char_offsets[byte_offsets[1:]] - text_starts
        return {
            "token_ids": to_list_array(ids, offsets),
            "token_starts": to_list_array(starts.astype(np.int32), offsets),
            "token_ends": to_list_array(ends.astype(np.int32), offsets),
        }

    def decode(self, id_lists: pa.Array) -> Columns:
        unknown_id = len(self._pieces) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        data, byte_offsets = to_ragged_bytes(self._pieces.take(ids))
        token_counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return {
            "decoded_bytes": to_binary_array(
                data, byte_offsets[sizes_to_offsets(token_counts)]
            )
        }
