import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm import queries
from flightmart.llm.burrows_wheeler import compute_bounded_lcp, sort_rotations
from flightmart.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    replace_random_words,
    read_sample_texts,
)


def deduplicate_brute_force(texts, length):
    """Return the removed spans and retained bytes per document ID, tracking previously seen byte windows in a set."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = [tuple(span) for span in spans], np.frombuffer(
            data, np.uint8
        )[~duplicate_mask].tobytes()
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_bounded_lcp_matches_brute_force(pattern, repeats, limit):
    text = np.array(pattern * repeats + pattern[:-1], np.uint8)
    suffix_array = sort_rotations(text, limit)
    rotations = [
        np.resize(np.roll(text, -start), limit).tobytes() for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert compute_bounded_lcp(text[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(("length", "hot_frequency"), [(100, 4096), (100, 6), (20, 40)])
def test_matches_brute_force(spark, small_batches, length, hot_frequency):
    rng = random.Random(length)
    original = generate_text(300, 0, "east")
    passage = generate_text(40, 1)
    line = generate_text(12, 2)
    at_threshold = generate_text(50, 3)[:length]
    below_threshold = generate_text(50, 4)[: length - 1]
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        "q" * length,
        "z" * (length + 1),
        "ab" * 40_000,
        "è😀" * 30,
        passage[:60],
        passage[60:],
    ]
    texts += [original] * 40 + [
        replace_random_words(original, 3, seed) for seed in range(40)
    ]
    texts += [
        f"{generate_text(i % 30, i)} {passage} {generate_text(20, 1000 + i)} {line} {generate_text(20, i)}"
        for i in range(10, 90)
    ]
    texts += [generate_text(20_000, 5) + original + generate_text(900, 5)]
    texts += ["".join(rng.choices("01", [20, 1], k=400)) for _ in range(20)]
    ids = rng.sample(range(-500, 500), len(texts))
    result_df = remove_repeated_substrings(
        documents(spark, texts, ids), length, hot_frequency
    )
    assert collect_by_id(result_df, "removed", "kept") == deduplicate_brute_force(
        dict(zip(ids, texts)), length
    )


def test_handles_null_ids_duplicate_ids_and_split_utf8_characters(spark):
    shared_prefix = generate_text(30, 0)
    docs_df = documents(
        spark,
        [shared_prefix, f"{shared_prefix}é", f"{shared_prefix}é", f"{shared_prefix}è!"],
        [None, 1, 1, 2],
    )
    assert collect_by_id(remove_repeated_substrings(docs_df), "text") == {
        1: f"{shared_prefix}é",
        2: "�!",
    }


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in deduplicate_brute_force(
            read_sample_texts(sample_dir), 100
        ).items()
    }
    assert (
        collect_by_id(
            queries.repeated_substrings(spark, sample_dir),
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
