import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.builders import (
    make_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from viewtally.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from viewtally.llm.queries import substring_dedup
from viewtally.llm.substring_dedup import remove_repeats


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words := len(brute_force.split_words(text)),
            n_words - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for (doc_id, text), retained_words in zip(
            docs,
            brute_force.remove_duplicate_substrings([text for _, text in docs], 35),
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert sort_rows(substring_dedup(spark, sample_dir).collect()) == sort_rows(
        expected
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=25), st.booleans()), min_size=1
    ),
    st.integers(1, 7),
)
def test_matching_statistics_and_intervals_match_brute_force(passages, min_length):
    joined = "".join(f"{passage} " for passage, _ in passages)
    corpus = joined + " ".join(
        passage for passage, is_duplicated in passages if is_duplicated
    )
    symbols = np.unique(list(joined), return_inverse=True)[1]
    index = FMIndex(
        symbols,
        np.repeat(
            [is_duplicated for _, is_duplicated in passages],
            [len(passage) + 1 for passage, _ in passages],
        ),
    )

    def is_repeated(substring):
        return " " not in substring and corpus.find(substring) != corpus.rfind(
            substring
        )

    ends = np.flatnonzero(symbols != SEPARATOR) + 1
    lengths = [
        sum(is_repeated(joined[start:end]) for start in range(end)) for end in ends
    ]
    assert index.matching_statistics(symbols, ends).tolist() == lengths
    covered = {
        position
        for bounds in zip(*index.repeated_intervals(symbols, min_length))
        for position in range(*bounds)
    }
    assert covered == {
        i
        for end, n in zip(ends, lengths)
        if n >= min_length
        for i in range(end - n, end)
    }


def test_wavelet_tree_size_is_close_to_entropy():
    _, symbols, counts = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        WaveletTree(symbols).bits.size
        < entropy + len(symbols)
        < 0.6 * len(symbols) * np.log2(len(counts))
    )


@pytest.mark.parametrize("window", [2, 7])
def test_removes_all_repeats_when_skewed_anchors_are_split(
    spark, without_broadcasts, window
):
    rng = random.Random(window)
    shared_words = generate_text(0, 12).split()
    texts = [
        " ".join(
            [
                generate_text(seed, 9, vocabulary=30),
                *shared_words[: rng.randint(3, 12)],
                generate_text(-seed - 500, 9, vocabulary=300),
            ]
        )
        for seed in range(1, 120)
    ] + ["x " * window, "y " * (window + 1), "p q " * 40, "z " * 500]
    cleaned = (
        remove_repeats(
            make_documents_df(spark, enumerate(texts)), window, shard_passages=40
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        row.text.split() for row in cleaned
    ] == brute_force.remove_duplicate_substrings(texts, window)


def test_edge_case_rows(spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    long_text = generate_text(3, 200_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, f"one {short_passage}"),
        (3, f"{short_passage} two"),
        (None, f"\tbefore\n{passage.replace(' ', '  ')}\nafter "),
        (4, f"{long_text} {passage}"),
        (5, generate_text(4, 40)),
        (5, generate_text(4, 40)),
        (6, "again " * 100_000),
        (7, passage.upper()),
    ]
    cleaned = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in cleaned
    ) == sort_rows(
        [
            (1, None, 0, 0),
            (2, " \n", 0, 0),
            (*rows[2], 35, 0),
            (*rows[3], 35, 0),
            (None, "\tbefore\nafter ", 37, 35),
            (4, f"{long_text} ", 200_035, 35),
            (5, "", 40, 40),
            (5, "", 40, 40),
            (6, "", 100_000, 100_000),
            (*rows[9], 35, 0),
        ]
    )
    assert preserves_conflicting_columns(cleaned)


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
