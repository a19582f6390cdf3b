import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sha256
from tests.llm.builders import (
    make_documents_df,
    sort_rows,
    preserves_conflicting_columns,
    generate_text,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from viewtally.llm import bpe
from viewtally.llm.merge_replay import Vocabulary
from viewtally.llm.queries import bpe_round_trip
from viewtally.llm.word_table import SPLIT_PATTERN, WordTable

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'sa1!é日🙂",
    "  ",
    "'ll",
    "the",
    "aaaaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_query_matches_tiktoken(spark, sample_dir, expected_ids):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(bpe_round_trip(spark, sample_dir).collect()) == sort_rows(expected)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5)
)
def test_mixed_whitespace_and_unicode_encoding_matches_tiktoken(
    vocabulary, expected_ids, texts
):
    word_table = WordTable.of(pa.array(texts, pa.binary()))
    ids = word_table.spread(vocabulary.encode_words(word_table.words))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("lexicon_bytes", [0, bpe.LEXICON_BYTES])
def test_edge_case_rows(spark, vocabulary, expected_ids, lexicon_bytes):
    duplicate = (None, "the same row")
    rows = [
        (1, None),
        (2, ""),
        duplicate,
        (3, "a" * 20_001),
        (3, generate_text(1, 200_000)),
        (4, "ab" * 5000),
        duplicate,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    decoded = bpe.decode(
        bpe.encode(docs_df, vocabulary, lexicon_bytes=lexicon_bytes), vocabulary
    ).collect()
    assert [row.token_ids for row in decoded] == [
        expected_ids(text or "") for _, text in rows
    ]
    assert [row.decoded.decode() for row in decoded] == [text or "" for _, text in rows]
    assert preserves_conflicting_columns(decoded)


def test_decode_skips_null_token_ids(spark, vocabulary, expected_ids):
    tokens_df = table(
        spark,
        [(None,), ([],), ([None, *expected_ids("word")],)],
        token_ids=pa.list_(pa.int32()),
    )
    assert [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()] == [
        b"",
        b"",
        b"word",
    ]


def test_empty_input(spark, vocabulary):
    assert (
        bpe.encode(make_documents_df(spark, []), vocabulary, round_trip=True).collect()
        == []
    )


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="not an order of merges"):
        Vocabulary(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
        )
