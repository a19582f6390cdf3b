import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.builders import generate_text, table, with_conflicting_columns
from viewtally.llm import bpe, tables
from viewtally.workspace import staged

NUMBER, TEXT = pa.int64(), pa.string()
FOOTER = generate_text(900, 6, vocabulary=200)
BENCHMARK_ITEM = generate_text(901, 20, vocabulary=200)


def generate_clean_text(seed):
    return generate_text(seed, 300, vocabulary=200)


def make_corpus_df(spark, docs):
    rows = [
        (doc_id, text, None, "site" if doc_id else None, len(text) if text else None)
        for doc_id, text in docs
    ]
    return table(
        spark, rows, doc_id=NUMBER, text=TEXT, lang=TEXT, source=TEXT, n_chars=NUMBER
    )


def write_corpus(spark, output_dir, docs, labels, benchmark_items):
    for name, df in {
        "documents": make_corpus_df(spark, docs),
        "labels": table(
            spark, labels, doc_id=NUMBER, quality=pa.int32(), toxic=pa.int32()
        ),
        "benchmark": table(spark, benchmark_items, item_id=NUMBER, text=TEXT),
    }.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    # The low-quality and toxic documents are synthetic test data.
    clean = [(i, f"{generate_clean_text(i)}\n{FOOTER}") for i in range(1, 41)]
    low_quality = [
        (i, generate_clean_text(i).replace(" ", "!! ")) for i in range(100, 120)
    ]
    toxic = [(i, generate_clean_text(i) + " nincompoop" * 12) for i in range(200, 220)]
    labels = [
        (i, *flags)
        for docs, flags in ((clean, (1, 0)), (low_quality, (0, 0)), (toxic, (1, 1)))
        for i, _ in docs[2:]
    ]
    duplicates = [
        clean[0],
        (300, generate_clean_text(2)),
        (301, generate_clean_text(3).replace(" ", "  ")),
    ]
    contaminated = [(302, f"{generate_clean_text(302)} {BENCHMARK_ITEM}")]
    edge_cases = [
        (400, None),
        (None, generate_clean_text(401)),
        (402, generate_text(402, 100_000, vocabulary=200)),
    ]
    all_docs = clean + low_quality + toxic + duplicates + contaminated + edge_cases
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        all_docs,
        labels,
        [(1, BENCHMARK_ITEM), (2, None)],
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, vocabulary):
    docs_df = tables.documents(spark, corpus_dir)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        docs_df = staged(stage(spark, with_conflicting_columns(docs_df), corpus_dir))
        rows_by_stage[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id or 0)

    ids = {name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()}
    assert (
        ids["quality_classifier"]
        == ids["line_dedup"]
        == [None, 1, *range(1, 41), 300, 301, 302, 402]
    )
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text)
        for row in rows_by_stage["line_dedup"]
    )
    assert ids["simhash_near_dedup"] == [None, *range(1, 41), 302, 402]
    assert (
        ids["benchmark_decontamination"]
        == ids["bpe_encoding"]
        == [None, *range(1, 41), 402]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in rows_by_stage["bpe_encoding"]
    )
    assert bpe.decode(
        docs_df.filter("doc_id = 7"), vocabulary
    ).first().decoded.decode() == generate_clean_text(7)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4]),
        ("bpe_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus_dir, name, kept):
    duplicate = (3, generate_clean_text(3))
    contaminated = (None, f"{generate_clean_text(5)} {BENCHMARK_ITEM}")
    docs_df = make_corpus_df(
        spark,
        [
            (1, None),
            (2, ""),
            duplicate,
            duplicate,
            (4, generate_text(4, 100_000, vocabulary=200)),
            contaminated,
        ],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs_df), corpus_dir
    )
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == kept


def test_pipeline_drops_bad_documents_and_retains_most_clean_ones(spark, sample_dir):
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_dir).select("doc_id").collect()
    }
    ratings = tables.ratings(spark, sample_dir).collect()
    clean_ids = {row.doc_id for row in ratings if row.grade == tables.CLEAN_GRADE}
    assert retained_ids & {row.doc_id for row in ratings} <= clean_ids
    assert len(retained_ids & clean_ids) > 0.85 * len(clean_ids)


def test_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
