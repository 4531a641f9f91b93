import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightmart.llm import queries
from flightmart.llm.arrays import sizes_to_offsets, make_segment_summer
from flightmart.llm.decontamination import (
    DecontaminationConfig,
    common_subsequence_length,
    decontaminate,
    find_contamination,
)
from flightmart.llm.latent import Passages, count_terms, fit_latent_space, split_words
from tests.compare import rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    replace_random_words,
    read_sample_table,
    read_sample_texts,
)


def make_benchmark_df(spark, texts, **columns):
    return documents(spark, texts, **columns).withColumnRenamed("doc_id", "item_id")


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    assert common_subsequence_length(left, right) == row[-1]


@given(st.lists(st.text("aB1é한の山川，。“« ."), min_size=1))
def test_splits_text_into_alphanumeric_runs_and_single_ideographs(texts):
    expected = [re.findall("[山川]|[ab1é한の]+", text.lower()) for text in texts]
    hashes, offsets = split_words(pa.array(texts))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    words = [word for doc_words in expected for word in doc_words]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.lists(st.integers(0, 5))), st.sampled_from([1, 300]))
def test_segment_sum_handles_any_segment_size(segments, repeats):
    vectors, segments = np.arange(18.0).reshape(6, 3) ** 2, [
        indices * repeats for indices in segments
    ]
    sum_segments = make_segment_summer(
        np.array(sum(segments, []), int),
        sizes_to_offsets(np.array(list(map(len, segments)), int)),
    )
    assert sum_segments(vectors).tolist() == [
        vectors[indices].sum(axis=0).tolist() for indices in segments
    ]


def test_randomized_svd_retains_nearly_as_much_energy_as_exact_svd(spark):
    texts = [
        generate_text(16, seed % 12) + " " + generate_text(3, seed)
        for seed in range(150)
    ]
    docs_df = documents(spark, texts).selectExpr("text", "1D AS weight")
    passages = Passages(pa.array(texts))
    counts = count_terms(docs_df)
    terms = np.unique(passages.halves)[1:]
    assert counts[0] == 300 and counts[terms].tolist() == [
        np.sum(passages.halves == term) for term in terms
    ]
    matrix = (passages.halves.reshape(150, -1, 1) == terms).sum(axis=1) * (
        1 + np.log(301 / (1 + counts[terms]))
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    optimal_energy = np.sum(np.linalg.svd(matrix / norms, compute_uv=False)[:12] ** 2)
    retained_energy = np.sum(
        (fit_latent_space(docs_df, terms, counts, rank=12).project(passages) / norms)
        ** 2
    )
    assert 0.99 * optimal_energy < retained_energy < 1.001 * optimal_energy


def test_cosines_match_exact_svd_of_entire_large_corpus(spark, small_batches):
    """Use a synthetic vocabulary small enough for the randomized SVD to be exact."""
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(18)]
    item = " ".join(vocabulary[:13])
    texts = [
        f"{item} {' '.join(rng.choices(vocabulary[13:], k=count))}"
        for count in range(1, 11)
    ]
    texts += [
        " ".join(rng.choices(rng.sample(vocabulary, 4), k=rng.randint(0, 8000)))
        for _ in range(200)
    ]
    corpus = Passages(pa.array(texts))
    benchmark = Passages(pa.array([item]))
    terms = np.unique(corpus.halves)[1:]
    idf = 1 + np.log(
        (1 + len(corpus.halves)) / (1 + np.bincount(corpus.halves.ravel())[terms])
    )

    def compute_tf_idf(passages):
        halves = (passages.halves[:, :, None] == terms).sum(axis=1) * idf
        return halves[passages.first_halves[:, None] + np.arange(2)]

    half_pairs = np.vstack([compute_tf_idf(benchmark), compute_tf_idf(corpus)])
    matrix = half_pairs.sum(axis=1)
    weighted = matrix / np.linalg.norm(half_pairs, axis=(1, 2))[:, None]
    weighted[1:] /= np.sqrt(len(corpus.halves))
    vectors = matrix[:11] @ np.linalg.svd(weighted, full_matrices=False).Vh[:4].T
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[1:] @ vectors[0] / norms[0] / np.maximum(norms[1:], norms[0])
    matches_df = find_contamination(
        documents(spark, [*texts, None, ""]),
        make_benchmark_df(spark, [item]),
        DecontaminationConfig(rank=4),
    )
    assert collect_by_id(matches_df, "cosine") == pytest.approx(
        dict(enumerate(cosines)), abs=1e-4
    )


def test_recall_of_injected_copies_and_paraphrases(spark, sample_dir):
    """Sample benchmark items and surrounding text from the generated corpus so both share its word frequencies."""
    rng = random.Random(0)
    diverse_docs = [
        text.split()
        for text in read_sample_texts(sample_dir).values()
        if len(set(text.split()[:200])) > 120
    ]
    items = [
        " ".join(rng.sample(rng.choice(diverse_docs), rng.randint(15, 60)))
        for _ in range(600)
    ]
    contexts = [
        [
            " ".join(rng.sample(rng.choice(diverse_docs), rng.randint(0, 90)))
            for _ in "ab"
        ]
        for _ in range(900)
    ]

    def paraphrase(item):
        *question, third_last, second_last, last = item.split()
        return " ".join(
            [
                replace_random_words(" ".join(question), len(question) * 3 // 10, 0),
                third_last,
                second_last,
                last,
            ]
        )

    injected = [
        *(item.upper() for item in items[:300]),
        *map(paraphrase, items[300:]),
        *[""] * 300,
    ]
    docs_df = documents(
        spark,
        [
            f"{prefix} {leak} {suffix}"
            for (prefix, suffix), leak in zip(contexts, injected)
        ],
    )
    matches = {
        (row.doc_id, row.item_id)
        for row in find_contamination(
            docs_df, make_benchmark_df(spark, items)
        ).collect()
    }
    assert all(doc_id == item_id for doc_id, item_id in matches)
    assert sum(doc_id < 300 for doc_id, _ in matches) == 300
    assert sum(doc_id >= 300 for doc_id, _ in matches) >= 0.95 * 300


def test_paraphrases_require_matching_answer_across_blocks(spark, small_batches):
    question = generate_text(30, 0)
    duplicate_item = generate_text(30, 1, "east")
    long_item = generate_text(400, 2, "south")
    benchmark_df = make_benchmark_df(
        spark,
        [question, duplicate_item, duplicate_item, long_item, None, "", "ka"],
        answer=["Blue Whale", *[None] * 6],
    )
    texts = [
        f"{replace_random_words(question, 10, 0)} It is the “blue whale”.",
        f"{replace_random_words(question, 10, 0)} It is the grey heron.",
        f"{generate_text(200_000, 3)} {duplicate_item.replace(' ', ', ')}",
        " ".join(long_item.split()[200:240]),
        " ".join(question.split()[:6]) + " " + generate_text(50, 4, "south"),
        *[None, "", "ka"],
    ]
    matches_df = find_contamination(
        documents(spark, texts), benchmark_df, DecontaminationConfig(block_bytes=2000)
    )
    assert rows(matches_df, "doc_id", "item_id") == [(0, 0), (2, 1), (2, 2), (3, 3)]
    assert rows(matches_df.filter("kind = 'paraphrase'"), "doc_id") == [(0,)]


def test_item_without_answer_matches_despite_reworded_ending(spark):
    """The benchmark items and their paraphrases are synthetic."""
    items = [generate_text(24, seed, "south") for seed in range(20)]
    paraphrases = [
        replace_random_words(item.rpartition(" ")[0], 6, seed) + " otherwise"
        for seed, item in enumerate(items)
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(i, i)} {leak} {generate_text(40, i)}"
            for i, leak in enumerate(paraphrases + [""])
        ],
    )
    matches_df = find_contamination(docs_df, make_benchmark_df(spark, items))
    assert set(rows(matches_df, "doc_id", "item_id")) == {(i, i) for i in range(20)}


def test_scattered_stopwords_do_not_match_as_paraphrase(spark):
    stopwords = "the to a of is was that in it and".split()
    item = f"{' '.join(stopwords)} {generate_text(8, 0, 'south')}"
    texts = [
        " ".join(
            f"{word} {generate_text(3, 10 * i + position)}"
            for position, word in enumerate(stopwords)
        )
        for i in range(30)
    ]
    matches_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [item]),
        DecontaminationConfig(min_cosine=0),
    )
    assert matches_df.collect() == []


def test_13_gram_overlap_matches_as_copy_at_any_offset(spark):
    item_words = generate_text(100, 0, "south").split()
    texts = [
        f"{generate_text(i * 7 % 50, i)} {' '.join(item_words[i : i + 13])} {generate_text(i % 3 * 20, i)}"
        for i in range(88)
    ]
    texts += [" ".join(item_words[:12]), " ".join(item_words[12:24])]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [" ".join(item_words)])
    )
    assert set(rows(matches_df, "doc_id", "kind")) == {(i, "copy") for i in range(88)}


def test_short_items_require_full_question_and_answer_match(spark):
    """The questions and answers are synthetic."""
    questions = [
        "Which animal is the largest?",
        "Name three rivers of Peru",
        "Ephemeral",
        "ka",
    ]
    benchmark_df = make_benchmark_df(
        spark, questions, answer=["blue whale", None, "short-lived", None]
    )
    texts = [
        f"{generate_text(45, 0)} which animal is the LARGEST: the blue whale {generate_text(30, 1)}",
        "Which animal is the largest? The grey heron.",
        f"{generate_text(27, 2)} name three rivers of Peru",
        "Name three long rivers of Peru",
        f"{generate_text(15, 3)} ephemeral means short-lived",
        "ka",
    ]
    with pytest.warns(UserWarning, match=r"not searched: \['ka'\]"):
        matches_df = find_contamination(documents(spark, texts), benchmark_df)
    assert rows(matches_df, "doc_id", "item_id", "kind") == [
        (0, 0, "copy"),
        (2, 1, "copy"),
        (4, 2, "copy"),
    ]


def test_finds_items_in_text_without_spaces(spark):
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + rank) for rank in range(3000)]

    def sample_ideographs(count):
        return "".join(
            rng.choices(alphabet, [1 / (rank + 3) for rank in range(3000)], k=count)
        )

    items = [sample_ideographs(40) for _ in range(40)]
    copies = [f"「{item[:20]}，{item[20:]}」" for item in items[:20]]
    paraphrases = [
        item[:8] + sample_ideographs(5) + item[13:25] + sample_ideographs(4) + item[29:]
        for item in items[20:]
    ]
    docs_df = documents(
        spark,
        [
            sample_ideographs(150) + leak + sample_ideographs(70)
            for leak in copies + paraphrases + [""] * 200
        ],
    )
    matches_df = find_contamination(docs_df, make_benchmark_df(spark, items))
    assert rows(matches_df, "doc_id", "item_id") == [(i, i) for i in range(40)]


def test_decontaminate_preserves_clean_rows_and_handles_empty_inputs(spark):
    item = generate_text(20, 0)
    docs_df = documents(
        spark,
        [item, item, item, None, generate_text(20, 1), generate_text(20, 1)],
        [0, 0, None, 1, 2, 2],
    )
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, [item]))
    assert sorted(clean_df.collect()) == docs_df.filter("doc_id > 0").collect()
    assert decontaminate(docs_df, make_benchmark_df(spark, [])).count() == 6
    assert (
        decontaminate(documents(spark, []), make_benchmark_df(spark, [item])).count()
        == 0
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    items = {
        row["item_id"]: normalize_text(row["text"])
        for row in read_sample_table(sample_dir, "benchmark")
    }
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in texts.items()
    }
    actual = collect_by_id(
        queries.benchmark_leaks(spark, sample_dir), "matches.item_id"
    )
    assert actual == expected and any(expected.values())
