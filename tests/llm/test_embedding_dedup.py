import math

import numpy as np
import pyarrow as pa

from tests.llm import brute_force
from tests.llm.builders import (
    sort_rows,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from viewtally.llm.embedding_dedup import (
    MIN_COSINE,
    IndexSettings,
    find_near_duplicate_vectors,
)
from viewtally.llm.multi_index import MultiIndex
from viewtally.llm.queries import embedding_dedup


def make_vectors_df(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def compute_brute_force_result(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= MIN_COSINE)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = brute_force.find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, degree, roots[i], roots[i] == i)
        for i, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = compute_brute_force_result(
        read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert sort_rows(embedding_dedup(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_traversal_visits_cells_in_distance_order():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 7))
    index = MultiIndex.train(vectors, 6, rng)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    cells_by_distance = np.argsort(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    assert (index.nearest_cells(vectors, 36) == cells_by_distance).all()
    assert (index.nearest_cells(vectors, 4) == cells_by_distance[:, :4]).all()
    assert index.steps_to(vectors[0], cells_by_distance[0]).tolist() == list(
        range(1, 37)
    )


def test_recall_of_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2000, 64))
    vectors = np.vstack(
        [originals, originals + 0.38 * rng.normal(size=originals.shape)]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    expected_degrees = np.array(
        [degree for _, degree, _, _ in compute_brute_force_result(rows)]
    )
    actual_degrees = np.array(
        [
            row.n_links
            for row in sorted(
                find_near_duplicate_vectors(make_vectors_df(spark, rows)).collect()
            )
        ]
    )
    assert 1000 < expected_degrees.sum() < 3500
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.98 * expected_degrees.sum()


def test_tiling_dense_cluster_counts_each_edge_once(spark, without_broadcasts):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            1 + 0.3 * rng.normal(size=(400, 16)),
            rng.normal(size=(300, 16)),
            np.ones((50, 16)),
        ]
    )
    rows = [(vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors)]
    settings = IndexSettings(
        target_recall=1, recall_queries=750, tile_components=64 * 16
    )
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), settings=settings
    )
    assert sort_rows(result_df.collect()) == sort_rows(compute_brute_force_result(rows))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    isolated_rows = [
        *[
            (100 + 2 * i + copy, vector, 1)
            for i, vector in enumerate(invalid_vectors)
            for copy in (0, 1)
        ],
        *[(vec_id, [1.0, 0.0], None) for vec_id in (120, 121)],
        (122, [1.0, 0.0], 2),
        (123, [1.0, 0.0, 0.0], 1),
        (124, [1.0], 1),
        (125, [1.0] * 50_000, 1),
    ]
    duplicate_rows = [
        (7, [1.0, 0.0], 1),
        (7, [1.0, 0.0], 1),
        (8, [1e200, 0.0], 1),
        (None, [1e-200, -0.0], 1),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*isolated_rows, *duplicate_rows, (None, [0.0, 1.0], 1)])
    )
    assert sort_rows(
        find_near_duplicate_vectors(vectors_df, min_cosine=1).collect()
    ) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
        + [
            (7, 3, 7, True),
            (7, 3, 7, True),
            (8, 3, 7, False),
            (None, 3, 7, False),
            (None, 0, None, True),
        ]
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []
