import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmart.llm import queries
from flightmart.llm.addressable_codes import (
    CodeReader,
    compute_chunk_widths,
    write_codes,
)
from flightmart.llm.token_files import (
    read_manifest,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from flightmart.llm.word_encoder import WordEncoder
from tests.llm.corpus import collect_by_id, documents, generate_text, read_sample_texts

TOKENIZER_FILE = str(Path(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def encode_with_eos(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def serialize_token_ids(ids):
    sink = pa.BufferOutputStream()
    write_codes(sink, np.array([-5]), np.array([0, len(ids)]), np.array(ids))
    return sink.getvalue()


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, (1 << bits) - 1)),
        min_size=1,
    ),
    st.data(),
)
def test_arbitrary_token_ranges_round_trip(ids, data):
    ids *= 30
    reader = CodeReader(pa.BufferReader(serialize_token_ids(ids)))
    start = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - start))
    assert reader.tokens(start, count).tolist() == ids[start : start + count]
    assert [part.tolist() for part in reader.documents()] == [[-5], [0, len(ids)]]


def test_single_token_lookup_reads_few_bytes_of_compressed_file():
    class ByteCountingSource:
        bytes_read = 0

        def read_at(self, size, offset):
            self.bytes_read += size
            return content[offset : offset + size]

    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000)
    content = serialize_token_ids(ids)
    source = ByteCountingSource()
    reader = CodeReader(source)
    assert len(compute_chunk_widths(ids)) > 2 and len(content) < len(ids)
    for position in [0, 511, 512, int(ids[150_000:].argmax()) + 150_000, len(ids) - 1]:
        source.bytes_read = 0
        assert reader.tokens(position)[0] == ids[
            position
        ] and source.bytes_read < 100 * len(compute_chunk_widths(ids))
    with pytest.raises(IndexError):
        reader.tokens(len(ids))


@settings(deadline=None)
@given(
    st.lists(st.text(" \n\t\xa0aΣé́'s1.😀") | st.just("a<|endoftext|> b"), min_size=1)
)
def test_word_encoder_matches_full_text_tokenization(texts):
    ids, offsets = WordEncoder(TOKENIZER).encode(pa.array(texts))
    assert [[*part, 1] for part in np.split(ids, offsets[1:-1])] == [
        encode_with_eos(text) for text in texts
    ]


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, small_batches):
    texts = {
        9: generate_text(60_000, 0),
        -3: None,
        4: "",
        5: "Grüße 😀",
        **{20 + n: generate_text(n, n) for n in range(120)},
    }
    output_dir = str(tmp_path / "token files")
    docs = documents(spark, [*texts.values(), "no id", "Also 5"], [*texts, None, 5])
    write_token_files(docs, output_dir, TOKENIZER_FILE, end_id=1, tokens_per_file=500)
    Path(output_dir, "0-left-by-a-lost-executor.dac").write_bytes(b"cut sho")
    actual = collect_by_id(
        read_token_files(spark, output_dir), "start", "n_tokens", "token_ids"
    )
    stream = []
    for doc_id in sorted(texts):
        ids = encode_with_eos(texts[doc_id])
        assert actual.pop(doc_id) == (
            len(stream),
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        stream += ids
    assert not actual and read_manifest(spark, output_dir).count() > 10

    valid_positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, -1, len(stream), None]})
    )
    assert collect_by_id(lookup_tokens(positions_df, output_dir), "token_id") == {
        position: stream[position] for position in valid_positions
    }
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, TOKENIZER_FILE, end_id=1)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_FILE, end_id=1)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_matches_reference_tokenization(spark, sample_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(read_sample_texts(sample_dir).items()):
        ids = np.array(encode_with_eos(text), "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    assert (
        collect_by_id(
            queries.token_files(spark, sample_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
