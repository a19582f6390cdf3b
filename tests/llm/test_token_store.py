import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.builders import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from viewtally.llm import tables
from viewtally.llm.queries import token_output
from viewtally.llm.token_store import CorruptStoreError, TokenStore
from viewtally.sources.folders import Folder


def expected_ids(tokenizer_file, texts, end_id=0):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def test_query_matches_tokenizer_output(spark, sample_dir, tokenizer_file):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_ids = expected_ids(tokenizer_file, texts)
    checksums = [zlib.crc32(np.array(row, "<u4").tobytes()) for row in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert sorted(map(tuple, token_output(spark, sample_dir).collect())) == list(
        expected
    )


def test_store_supports_random_access_and_dictionary_improves_compression(
    spark, sample_dir, tokenizer_file, tmp_path
):
    store = TokenStore(spark, tmp_path)
    store.write(tables.documents(spark, sample_dir), tokenizer_file, end_id=0)
    short_doc_tokens = {
        row.doc_id: row.token_ids for row in store.read(col("n_tokens") < 300).collect()
    }
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)

    bytes_with_dict = bytes_without_dict = 0
    for entry in store.index().filter(col("doc_id").isin(*short_doc_tokens)).collect():
        with open(tmp_path / "frames" / entry.file, "rb") as file:
            serialized = decompressor.decompress(
                os.pread(file.fileno(), entry.length, entry.offset)
            )
        assert (
            np.frombuffer(serialized, "<u2").tolist() == short_doc_tokens[entry.doc_id]
        )
        bytes_with_dict += entry.length
        bytes_without_dict += len(
            zstandard.ZstdCompressor(write_checksum=True).compress(serialized)
        )
    assert bytes_with_dict < 0.9 * bytes_without_dict


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows(spark, tmp_path, name, end_id):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    mixed_whitespace_text = "It's  a\u00a0 \n\n test <|endoftext|>\r\n日本 \u3000 "
    rows = [
        (9, generate_text(1, 50_000)),
        (-1, None),
        (3, ""),
        (None, mixed_whitespace_text),
        (5, "twice"),
        (5, "twice"),
        (5, "other"),
    ]
    store = TokenStore(spark, tmp_path / "a folder")
    store.write(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer_file, end_id
    )

    stored_rows = sorted(store.read().collect(), key=lambda row: row.start)
    expected = zip(
        [doc_id for doc_id, _ in rows],
        expected_ids(tokenizer_file, [text for _, text in rows], end_id),
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in stored_rows) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [None, -1, 3, 5, 5, 5, 9]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.token_ids) for row in stored_rows[:-1]), initial=0)
    )


def test_empty_store_rejects_overwrite_and_mismatched_dictionary(
    spark, tokenizer_file, tmp_path
):
    store = TokenStore(spark, tmp_path)
    store.write(make_documents_df(spark, []), tokenizer_file, end_id=0)
    assert store.read().collect() == []
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, []), tokenizer_file, end_id=0)

    Folder(spark, tmp_path).move("dictionary.zstd", "original.zstd")
    Folder(spark, tmp_path).publish_bytes("dictionary.zstd", b"a made-up dictionary")
    with pytest.raises(CorruptStoreError):
        store.read()
