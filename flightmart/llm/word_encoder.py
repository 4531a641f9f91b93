"""Encode batches of texts with the tokenizers library, tokenising each distinct word only once."""

import json
from collections.abc import Iterable, Sized
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from flightmart.llm.arrays import to_binary_array, sizes_to_offsets, to_ragged_bytes

# The byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest map to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_ALPHABET = pa.array(list(BYTE_CHARACTERS))
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 768
_SEPARATOR = "\0"


class WordEncoder:
    """Caching word-level encoder that returns the same ids as tokenising whole texts without special tokens.

    The tokenizer must itself split where :func:`_word_bounds` does, and must not treat the start of a text
    specially. Byte-level and end-of-word BPE tokenizers meet both requirements. The first ``cache_size`` distinct
    words, which include the frequent ones, are cached across calls at about 150 bytes each.
    """

    def __init__(self, tokenizer: Tokenizer, cache_size: int = 400_000) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._pattern = _plain_split_pattern(tokenizer)
        self._reserved = [
            _SEPARATOR,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
        self._known: dict[str, bytes] = {}
        self._remembered = cache_size
        sample_text = "It's  a trial,\n of 12 words.\nAnd so.. \tÉté - «ok» "
        if (
            self.encode(pa.array([sample_text]))[0].tolist()
            != tokenizer.encode(sample_text, add_special_tokens=False).ids
        ):
            raise ValueError(
                "this tokenizer does not encode the words of a text independently"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array of values and offsets."""
        data, offsets = to_ragged_bytes(texts)
        bounds = _word_bounds(data, offsets)
        words = to_binary_array(data, bounds).dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(_decode_strings(words.dictionary)), pa.large_binary()
        )
        ids, byte_offsets = to_ragged_bytes(packed_ids.take(words.indices))
        return ids.view(np.int32), byte_offsets[np.searchsorted(bounds, offsets)] // 4

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        packed_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            uncached_words = [words[index] for index in indices]
            use_fast_path = self._pattern and not any(
                map("".join(uncached_words).__contains__, self._reserved)
            )
            encoded = to_binary_array(
                *(self._by_model if use_fast_path else self._by_pipeline)(
                    uncached_words
                )
            )
            for index, ids in zip(
                indices, encoded.to_numpy(zero_copy_only=False).tolist()
            ):
                packed_ids[index] = ids
            if len(self._known) < self._remembered:
                self._known |= {
                    word: packed_ids[i]
                    for word, i in zip(uncached_words, indices)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                }
        return packed_ids

    def _by_pipeline(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )

    def _by_model(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the same ids as :meth:`_by_pipeline`, running each step over all words to skip offset alignment."""
        if (normalizer := self._tokenizer.normalizer) is not None:
            words = normalizer.normalize_str(_SEPARATOR.join(words)).split(_SEPARATOR)
        pretokens = list(map(self._pattern.findall, words))
        dictionary_array = pa.array(
            chain.from_iterable(pretokens), pa.string()
        ).dictionary_encode()
        data, offsets = to_ragged_bytes(dictionary_array.dictionary)
        characters, byte_offsets = to_ragged_bytes(_ALPHABET.take(data))
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                _decode_strings(to_binary_array(characters, byte_offsets[offsets])),
            )
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        ids, byte_offsets = to_ragged_bytes(
            to_binary_array(ids, _offsets(tokens)).take(dictionary_array.indices)
        )
        return ids.view(np.int32), byte_offsets[_offsets(pretokens)] // 4


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split before a space next to visible ASCII, before a word's trailing comma or period, and after a newline."""
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    middle = data[1:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (middle == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-2] |= (
        ((middle == ord(",")) | (middle == ord(".")))
        & is_letter[:-2]
        & (data[2:] <= ord(" "))
    )
    is_boundary[2:-1] |= (middle == ord("\n")) & is_visible[:-2] & is_letter[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _plain_split_pattern(tokenizer: Tokenizer) -> regex.Pattern | None:
    """Return the split regex if the pre-tokenizer only maps its matches to the byte-level alphabet, else ``None``."""
    match json.loads(tokenizer.to_str())["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if not any(
            token.normalized for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return regex.compile(pattern)
    return None


def _decode_strings(binary_array: pa.Array) -> list[str]:
    return binary_array.view(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _offsets(rows: Iterable[Sized]) -> np.ndarray:
    return sizes_to_offsets(np.fromiter(map(len, rows), np.int64))
