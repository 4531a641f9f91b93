import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from flightmart.llm import byte_bpe, queries
from tests.llm.corpus import collect_by_id, documents, generate_text, read_sample_texts

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x1c\x85\xa0　'.,!1٣²aZéß中😀",
    "'s",
    "'ll",
    "the",
    "aaaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_bpe.Vocabulary.read(spark, queries.vocabulary_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def other_library(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, vocabulary.ranks.splitlines())
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)]


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, other_library
):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a" * 5000,
        generate_text(250_000, 0, "south"),
        *generate_random_texts(2000),
    ]
    encoded_df = byte_bpe.encode(documents(spark, texts, partitions=1), vocabulary)
    actual = collect_by_id(
        byte_bpe.decode(encoded_df, vocabulary), "token_ids", "decoded_text"
    )
    assert actual == {
        i: (other_library.encode_ordinary(text or ""), text or "")
        for i, text in enumerate(texts)
    }


def test_offsets_match_huggingface_tokenizers(spark):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    vocab = byte_bpe.Vocabulary.read(
        spark, queries.vocabulary_path("byte_bpe_50k.tiktoken")
    )
    texts = generate_random_texts(300)
    actual = collect_by_id(
        byte_bpe.encode(documents(spark, texts, partitions=1), vocab),
        "token_starts",
        "token_ends",
    )
    assert [list(zip(*actual[i])) for i in range(len(texts))] == [
        encoding.offsets for encoding in tokenizer.encode_batch(texts)
    ]


def test_decode_handles_split_characters_and_invalid_ids(
    spark, vocabulary, other_library
):
    lead_id, continuation_id = (
        other_library.encode_single_token(bytes([byte])) for byte in "é".encode()
    )
    token_id_lists = [[lead_id, continuation_id], [lead_id], [None, -1, 10**6], None]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    actual = collect_by_id(
        byte_bpe.decode(encoded_df, vocabulary), "decoded_bytes", "decoded_text"
    )
    assert actual == {
        0: ("é".encode(), "é"),
        1: (b"\xc3", "�"),
        2: ("���".encode(), "���"),
        3: (b"", ""),
    }


def test_empty_input(spark, vocabulary):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, sample_dir, other_library
):
    def compute_expected_row(text):
        ids = other_library.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_id(
        queries.byte_bpe_round_trip(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_expected_row(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
