import random
from collections import Counter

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
from viewtally.llm.decontamination import (
    MAX_ITEMS_PER_SHINGLE,
    _sketch_items,
    drop_contaminated,
    find_contamination,
)
from viewtally.llm.queries import benchmark_decontamination


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force.contamination(
        docs, read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert expected
    assert sort_rows(
        benchmark_decontamination(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_finds_all_matches_near_threshold_in_every_size_partition(
    spark, without_broadcasts
):
    rng = random.Random(1)
    items = [
        (length, generate_text(length, length))
        for length in (1, 3, 5, 6, 9, 12, 13, 20, 21, 36, 37, 70, 300)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        n_copied = round(len(words) * rng.uniform(0.75, 1))
        start = rng.randint(0, len(words) - n_copied)
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(1000 + doc_id, rng.choice([0, 40])),
                        *words[start : start + n_copied],
                    ]
                ),
            )
        )
    expected = brute_force.contamination(docs, items)
    assert 100 < len(expected) < 280
    matches_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert sort_rows(matches_df.collect()) == sort_rows(expected)


def test_items_per_shingle_is_capped_for_shared_template(spark):
    items_df = make_benchmark_df(
        spark,
        [(i, f"{generate_text(0, 30)} {generate_text(i, 12)}") for i in range(1, 200)],
    )
    items_per_shingle = Counter(
        min_hash
        for item in _sketch_items(items_df, 5, 0.8).collect()
        for min_hash in item.minima
    )
    assert max(items_per_shingle.values()) <= MAX_ITEMS_PER_SHINGLE


def test_finds_all_matches_regardless_of_template_fraction(spark):
    template = generate_text(0, 30)
    items = [
        (length, f"{template} {generate_text(length, length)}") for length in range(20)
    ]
    docs = [
        (0, template),
        *[(i, " ".join(text.split()[: 30 + i // 2])) for i, text in items[1:]],
    ]
    expected = brute_force.contamination(docs, items)
    assert sorted(row[1] for row in expected if row[0] == 0) == [*range(7)]
    matches_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert sort_rows(matches_df.collect()) == sort_rows(expected)


def test_edge_case_rows(spark):
    words = generate_text(1, 14).split()
    item = " ".join(words)
    docs = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(2, 100_000)} {item.upper().replace(' ', ', ')}"),
        (4, " ".join(words[:12])),
        (5, " ".join(words[:11])),
        (6, item),
        (6, item),
        (6, "another text under the same id"),
        (None, f"{' '.join(words[:9])} {generate_text(3, 500)} {' '.join(words[5:])}"),
        (None, "clean"),
    ]
    items_df = with_conflicting_columns(
        make_benchmark_df(spark, [(None, item), (None, item), (8, None), (9, " ... ")])
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))

    matches = (
        find_contamination(docs_df, items_df)
        .select("doc_id", "item_id", "containment")
        .collect()
    )
    assert sort_rows(matches) == sort_rows(
        [(3, None, 1.0), (4, None, 0.8), (6, None, 1.0), (None, None, 1.0)]
    )
    clean_rows = drop_contaminated(docs_df, items_df).collect()
    assert sort_rows(row[:2] for row in clean_rows) == sort_rows(
        docs[i] for i in (0, 1, 4, 7, 9)
    )
    assert preserves_conflicting_columns(clean_rows)


def test_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        sort_rows(
            drop_contaminated(
                make_documents_df(spark, rows), make_benchmark_df(spark, [])
            ).collect()
        )
        == rows
    )


def test_rejects_zero_min_containment(spark):
    with pytest.raises(ValueError):
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, []),
            min_containment=0,
        )
