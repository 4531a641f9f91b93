import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightmart.llm import queries
from flightmart.llm.embeddings import find_near_duplicate_vectors
from tests.llm.corpus import collect_by_id, read_sample_table
from tests.llm.graphs import find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def deduplicate_brute_force(rows, threshold=0.98):
    vector_groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and any(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            vector_groups[label, len(vector)][vec_id] = np.array(vector) / math.hypot(
                *vector
            )
    for unit_vectors in vector_groups.values():
        ids, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        edges += [
            (ids[i], ids[j])
            for i, j in np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))
        ]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components([row[0] for row in rows], edges)
    return {
        vec_id: (degrees[vec_id], component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    }


@pytest.mark.parametrize("block_rows", [2048, 12])
def test_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    labeled_vectors = [(vector, 0) for vector in rng.normal(size=(900, 4)).tolist()]
    labeled_vectors += [
        (vector, 1) for vector in (1 + 0.14 * rng.normal(size=(150, 20))).tolist()
    ]
    labeled_vectors += [([1.0] * 20, 1)] * 100 + [
        ([3.0] * 20, 1),
        ([1.0] * 20, 2),
        ([1.0] * 21, 1),
    ]
    labeled_vectors += [
        ([1e200, 1e200], 3),
        ([1e-200, 1e-200], 3),
        ([-1.0, -1.0], 3),
        ([0.0, 1.0], 3),
        ([-0.0, 1.0], 3),
    ]
    labeled_vectors += [
        (invalid, 3)
        for invalid in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [1.0, math.nan],
            [math.inf, 1.0],
        )
    ] * 2
    labeled_vectors += [([1.0, 1.0], None)] * 2
    rows = [
        (vec_id, *row)
        for vec_id, row in zip(
            (rng.permutation(len(labeled_vectors)) - 9).tolist(), labeled_vectors
        )
    ]
    input_df = spark.createDataFrame([*rows, rows[0], (None, [1.0] * 20, 1)], SCHEMA)
    input_df = input_df.selectExpr("*", "0 AS kept", "0 AS node", "0 AS sequence")
    result_df = find_near_duplicate_vectors(input_df.coalesce(2), block_rows=block_rows)
    assert collect_by_id(
        result_df, "n_links", "component_id", "kept"
    ) == deduplicate_brute_force(rows)


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], SCHEMA).coalesce(1)
        ).collect()
        == []
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_table(sample_dir, "embeddings")
    ]
    result_df = queries.embedding_duplicates(spark, sample_dir)
    assert collect_by_id(
        result_df, "n_links", "component_id", "kept"
    ) == deduplicate_brute_force(rows)
