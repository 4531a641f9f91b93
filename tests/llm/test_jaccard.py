import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightmart.llm import queries
from flightmart.llm.divide_skip import InvertedList, divide_skip
from flightmart.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.failures import fail_first_task_attempt
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    replace_random_words,
    read_sample_texts,
)
from tests.llm.graphs import find_connected_components

SORTED_SET_STRATEGY = st.sets(st.integers(0, 25), min_size=1).map(sorted)


def build_similarity_graph(texts, percent=75, width=5):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return shingles, edges


def cluster_brute_force(texts, percent=75, width=5):
    shingles, edges = build_similarity_graph(texts, percent, width)
    return {
        doc_id: (len(shingles[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    }


def make_numbered_text(start, count, prefix):
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


@given(
    st.lists(
        st.builds(InvertedList, SORTED_SET_STRATEGY, st.integers(1, 9)), min_size=1
    ),
    st.integers(1, 30),
    SORTED_SET_STRATEGY,
)
def test_divide_skip_matches_naive_counting(inverted_lists, threshold, candidates):
    weights = Counter()
    for members, weight in inverted_lists:
        weights.update(dict.fromkeys(members, weight))
    expected = [
        (member, weights[member])
        for member in candidates
        if weights[member] >= threshold
    ]
    assert list(divide_skip(inverted_lists, threshold, candidates)) == expected


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"tile_docs": 6, "hot_frequency": 30},
        {"percent": 50, "width": 2, "tile_docs": 16},
    ],
    ids=str,
)
def test_matches_brute_force(spark, small_batches, options):
    original = generate_text(120, 0)
    passage = generate_text(60, 1)
    long_text = generate_text(50_000, 2)
    texts = [None, None, "", " \t\n", " ", "One", "oNE\x0b", "É", "é"]
    texts += ["a b c d", "a  b c\td", "a b c", "x " * 9, "x " * 5]
    texts += [
        "no\xa0break here",
        "no break here",
        long_text,
        replace_random_words(long_text, 500, 0),
    ]
    texts += [
        make_numbered_text(0, 7, "at"),
        make_numbered_text(0, 8, "at"),
        make_numbered_text(0, 78, "under"),
        make_numbered_text(0, 103, "under"),
    ]
    texts += [make_numbered_text(10 * step, 100, "chain") for step in range(25)]
    texts += [original] * 30 + [
        replace_random_words(original, 1 + seed % 5, seed) for seed in range(90)
    ]
    texts += [
        f"{passage} {generate_text(6 + seed % 16, seed)}" for seed in range(100, 150)
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    actual = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts, ids), **options),
        "n_shingles",
        "component_id",
    )
    assert actual == cluster_brute_force(
        dict(zip(ids, texts)), options.get("percent", 75), options.get("width", 5)
    )


def test_counts_each_link_once_despite_task_retries(spark):
    texts = [
        None,
        "",
        *[generate_text(120, 0)] * 5,
        *(make_numbered_text(5 * step, 100, "chain") for step in range(20)),
    ]
    texts += [
        replace_random_words(generate_text(120, 0), 1 + seed % 4, seed % 50)
        for seed in range(110)
    ]
    degrees = Counter(
        node
        for edge in build_similarity_graph(dict(enumerate(texts)))[1]
        for node in edge
    )
    result_df = count_links(
        fail_first_task_attempt(documents(spark, texts)), tile_docs=16
    )
    assert collect_by_id(result_df, "n_links") == {
        doc_id: degrees[doc_id] for doc_id in range(len(texts))
    }


def test_deduplication_keeps_one_id_per_group_and_preserves_columns(spark):
    text = generate_text(100, 0)
    docs_df = documents(
        spark,
        [text, text, replace_random_words(text, 1, 0), text, None, None],
        [1, 1, 2, None, 3, 4],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and Counter(
        row.doc_id for row in deduped_df.collect()
    ) == {1: 2, None: 1, 3: 1, 4: 1}


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    texts = read_sample_texts(sample_dir)
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == cluster_brute_force(texts)
    degrees = Counter(
        node for edge in build_similarity_graph(texts)[1] for node in edge
    )
    assert (
        collect_by_id(result_df, "n_links")
        == {doc_id: degrees[doc_id] for doc_id in texts}
        and degrees
    )
