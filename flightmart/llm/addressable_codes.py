"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant bits first. Level 0 holds the first chunk of every id, level 1
the second chunk of ids that have one, and so on. A continuation bitmap flags chunks that have a successor, and the
rank of a set bit is that successor's index. A rank directory gives access to any id in three small reads per level.

A file is a sequence of little-endian 64-bit words::

    magic, document count D, level count L
    L times: chunk width in bits, number of chunks
    D document ids, then D + 1 token offsets
    L times: the chunks, 64 // width per word; then, except for the last level,
             the bitmap and the number of set bits before each 512-bit block
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from flightmart.llm.arrays import sizes_to_offsets

MAGIC = int.from_bytes(b"TOKDAC01", "little")

_WORD = np.dtype("<u8")
_WORDS_PER_RANK = 8
_BITS_PER_CONTINUATION_FLAG = 1 + 1 / _WORDS_PER_RANK


def compute_chunk_widths(ids: np.ndarray) -> list[int]:
    """Compute the per-level chunk widths that minimize the encoded size, using dynamic programming."""
    bits = max(1, int(ids.max(initial=0)).bit_length())
    chunk_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {bits: (0, [])}
    for low in reversed(range(bits)):
        candidates = []
        for high in range(low + 1, bits + 1):
            bits_per_chunk = 64 / (64 // (high - low)) + _BITS_PER_CONTINUATION_FLAG * (
                high < bits
            )
            candidates.append(
                (
                    chunk_counts[low] * bits_per_chunk + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(candidates)
    return best[0][1]


def write_codes(
    sink: pa.NativeFile, doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray
) -> None:
    """Write a ragged array of per-document token ids as a single token file."""
    ids = ids.astype(np.uint32)
    widths = compute_chunk_widths(ids)
    header = [MAGIC, len(doc_ids), len(widths)]
    sections = [doc_ids, offsets]
    for level_no, width in enumerate(widths, start=1):
        header += [width, len(ids)]
        sections.append(_pack_bits(ids & (1 << width) - 1, width))
        if level_no < len(widths):
            has_next = ids >= 1 << width
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(ids) % 64)), bitorder="little"
            ).view(_WORD)
            sections += [
                bitmap,
                sizes_to_offsets(np.bitwise_count(bitmap))[:-1:_WORDS_PER_RANK],
            ]
            ids = ids[has_next] >> width
    for section in (np.array(header, _WORD), *sections):
        sink.write(section.astype(_WORD))


@dataclass(frozen=True)
class _Level:
    """A level's chunk width and the word offsets of its three sections."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class CodeReader:
    """Random-access reader for a token file. Reads only the words each request needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        magic, self._documents, n_levels = self._words(0, 3).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._index = 3 + 2 * n_levels
        self._levels: list[_Level] = []
        level_headers = self._words(3, 2 * n_levels).reshape(-1, 2).tolist()
        self.n_tokens = level_headers[0][1]
        word_offset = self._index + 2 * self._documents + 1
        for width, count in level_headers:
            sizes = [
                -(-count // per_word)
                for per_word in (64 // width, 64, 64 * _WORDS_PER_RANK)
            ]
            *starts, word_offset = accumulate(sizes, initial=word_offset)
            self._levels.append(_Level(width, *starts))

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their token offsets."""
        index = self._words(self._index, 2 * self._documents + 1).astype(np.int64)
        return index[: self._documents], index[self._documents :]

    def tokens(self, start: int, count: int = 1) -> np.ndarray:
        """Return ``count`` token ids from position ``start``, decoding only that range."""
        if not 0 <= start <= start + count <= self.n_tokens:
            raise IndexError(
                f"{count} tokens from {start} are not among {self.n_tokens}"
            )
        *lower_levels, (_, ids, _) = self._descend(start, count)
        for width, chunks, continued_indices in reversed(lower_levels):
            chunks[continued_indices] |= ids << width
            ids = chunks
        return ids

    def _descend(
        self, start: int, count: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each level's width, its chunks for the range, and the indices of those with a continuation bit set."""
        for level in self._levels:
            chunks = self._fields(level.chunks, level.width, start, count)
            continued_indices = np.flatnonzero(
                [] if level is self._levels[-1] else self._marks(level, start, count)
            )
            yield level.width, chunks, continued_indices
            if not len(continued_indices):
                return
            start = self._rank(level, start)
            count = len(continued_indices)

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, 64 * _WORDS_PER_RANK)
        block_rank = int(self._words(level.ranks + block, 1)[0])
        return block_rank + int(
            np.count_nonzero(self._marks(level, position - bit_offset, bit_offset))
        )

    def _marks(self, level: _Level, start: int, count: int) -> np.ndarray:
        first_word, bit_offset = divmod(start, 64)
        words = self._words(level.bitmap + first_word, -(-(bit_offset + count) // 64))
        return np.unpackbits(words.view(np.uint8), bitorder="little")[
            bit_offset : bit_offset + count
        ].view(bool)

    def _fields(
        self, section_offset: int, width: int, start: int, count: int
    ) -> np.ndarray:
        per_word = 64 // width
        first_word, first_slot = divmod(start, per_word)
        words = self._words(
            section_offset + first_word, -(-(first_slot + count) // per_word)
        )
        fields = np.empty((len(words), per_word), "<u4")
        for slot in range(per_word):
            fields[:, slot] = words >> slot * width & (1 << width) - 1
        return fields.ravel()[first_slot : first_slot + count]

    def _words(self, word_offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(8 * count, 8 * word_offset), _WORD, count
        )


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    per_word = 64 // width
    words = np.zeros(-(-len(chunks) // per_word), np.uint64)
    for slot in range(per_word):
        fields = chunks[slot::per_word].astype(np.uint64)
        words[: len(fields)] |= fields << slot * width
    return words
