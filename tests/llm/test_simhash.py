import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.builders import (
    make_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    generate_text,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from viewtally.llm.queries import simhash_dedup
from viewtally.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
    find_spanning_edges,
)


def expected_groups(rows):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = brute_force.find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_query_matches_brute_force_on_sample_and_near_duplicate_chain(
    spark, sample_dir, tmp_path
):
    words = generate_text(1, 700).split()
    chain = [
        (-step, " ".join(words[3 * step : 3 * step + 400])) for step in range(1, 100)
    ]
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text") + chain
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = expected_groups(rows)
    assert (
        len({root for _, _, root in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 20
    )
    assert sort_rows(simhash_dedup(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "ONE\x0btwo", "a b c d", "É é\u00a0x y\x1cz Z", "a a a a a b"],
)
def test_fingerprints_of_short_texts_and_tied_bits(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("distance", range(8))
def test_every_near_duplicate_pair_passes_filter_in_a_shared_bucket(distance):
    rng = random.Random(distance)
    ring_filter = PigeonringFilter(distance)
    sampled_flips = (rng.sample(range(64), distance) for _ in range(40_000))
    bit_flips = combinations(range(64), distance) if distance <= 3 else sampled_flips
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    is_found = np.zeros(len(differences), bool)
    for start, mask in ring_filter.keys():
        candidates = ring_filter.survivors(
            differences, np.full(len(differences), start)
        )
        is_found[candidates] |= differences[candidates] & np.uint64(mask) == 0
    assert is_found.all()


def test_longer_chains_prune_bucket_false_positives():
    ring_filter = PigeonringFilter(3)
    start, mask = ring_filter.keys()[0]
    differences = np.random.default_rng(0).integers(
        0, 2**64, 100_000, np.uint64
    ) & ~np.uint64(mask)
    assert (
        len(ring_filter.survivors(differences, np.full(len(differences), start))) < 20
    )


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, without_broadcasts
):
    rng = random.Random(0)
    base_hash = rng.getrandbits(64)
    nearby_hashes = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(700)
    }
    fingerprints = [value - 2**63 for value in nearby_hashes]
    edges_df = find_spanning_edges(
        table(spark, [(value,) for value in fingerprints], fingerprint=pa.int64()),
        3,
        max_bucket=50,
    )
    expected = brute_force.find_hamming_components(fingerprints, 3)
    assert 10 < len(set(expected.values())) < 600
    assert (
        brute_force.find_connected_components(fingerprints, edges_df.collect())
        == expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (5, None),
        (4, ""),
        (7, long_text),
        (6, f"{long_text} more"),
        (8, generate_text(2, 50)),
        (8, generate_text(2, 50)),
        (None, generate_text(2, 50).upper()),
        (8, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    expected = [
        (5, 4),
        (4, 4),
        (7, 6),
        (6, 6),
        (8, 8),
        (8, 8),
        (None, 8),
        (8, 8),
        (None, None),
    ]
    assert sort_rows(groups) == sort_rows(expected)
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert sort_rows(row[:2] for row in deduplicated) == sort_rows(
        rows[i] for i in (1, 3, 4, 7, 8)
    )
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
