import pyarrow as pa

from tests.llm import brute_force
from tests.llm.builders import (
    sort_rows,
    preserves_conflicting_columns,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from viewtally.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_boilerplate
from viewtally.llm.queries import line_dedup
from viewtally.session import session_settings


def make_pages_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), host=pa.string())


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    rows = line_dedup(spark, sample_dir).collect()
    expected = brute_force.remove_boilerplate(docs, MAX_RATIO, MIN_PAGES)
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(expected)
    assert sum(row.n_dropped_lines for row in rows) > 100


def test_line_frequency_is_computed_per_site(spark, without_broadcasts):
    small_site = [
        (i, f"menu\nsmall {i}" + "\nhalf" * (i < 2), "small") for i in range(4)
    ]
    large_site = [
        (10 + i, f"large {i}" + "\nmenu" * (5 if i < 4 else 0), "large")
        for i in range(10)
    ]
    rows = drop_boilerplate(
        make_pages_df(spark, small_site + large_site),
        "host",
        max_ratio=0.5,
        min_pages=2,
    ).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert [texts[i] for i in range(4)] == [
        "small 0\nhalf",
        "small 1\nhalf",
        "small 2",
        "small 3",
    ]
    assert all(texts[doc_id] == text for doc_id, text, _ in large_site)


def test_short_and_long_boilerplate_lists_match_brute_force(spark):
    menus = {
        length: "\n".join(f"entry {i}" for i in range(length))
        for length in (0, 1, 256, 257, 600)
    }
    rows = [
        (i, f"top {i}\n{menu}\n\nend {i}", f"site {length}")
        for length, menu in menus.items()
        for i in range(4)
    ]
    cleaned = (
        drop_boilerplate(make_pages_df(spark, rows), "host")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(cleaned) == sort_rows(
        brute_force.remove_boilerplate(rows, MAX_RATIO, MIN_PAGES)
    )


def test_text_is_not_shuffled_when_pages_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("viewtally.llm.frames.BROADCAST_BYTES", 1000)
    rows = [(i, f"menu\npage {i}", f"site {i % 3}") for i in range(2000)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = drop_boilerplate(make_pages_df(spark, rows), "host").select(
            "doc_id", "text"
        )
        cleaned_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert sort_rows(cleaned_df.collect()) == sort_rows(
            (i, f"page {i}") for i in range(2000)
        )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "footer\r\n\nown\n", None),
        (3, "  footer", None),
        (3, "  footer", None),
        (3, "  footer", "elsewhere"),
        (3, f"{long_text}\nfooter", None),
        *[(4, f"{long_text}\npage {i}", "mirror") for i in range(3)],
    ]
    cleaned = drop_boilerplate(
        with_conflicting_columns(make_pages_df(spark, rows)), "host"
    ).collect()
    assert sort_rows(
        (row.doc_id, row.text, len(row.dropped_lines)) for row in cleaned
    ) == sort_rows(
        [
            (1, None, 0),
            (2, "", 0),
            (None, "\nown\n", 1),
            (3, "", 1),
            (3, "", 1),
            (3, "  footer", 0),
            (3, long_text, 1),
            *[(4, f"page {i}", 100_000) for i in range(3)],
        ]
    )
    assert preserves_conflicting_columns(cleaned)


def test_empty_input(spark):
    assert drop_boilerplate(make_pages_df(spark, []), "host").collect() == []
