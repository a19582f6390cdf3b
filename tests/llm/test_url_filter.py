import random

import pyarrow as pa
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.builders import (
    sort_rows,
    preserves_conflicting_columns,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from viewtally.llm.bloom_cascade import BloomCascade
from viewtally.llm.queries import URL_RULES, url_filter
from viewtally.llm.url_filter import classify_urls, create_rule_table


def make_pages_df(spark, urls):
    return table(spark, [(url,) for url in urls], url=pa.string())


def extract_verdicts(rows):
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_query_matches_brute_force_without_joins_shuffles_or_udfs(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    classified_df = url_filter(spark, sample_dir)
    assert sort_rows(classified_df.collect()) == sort_rows(
        (page_id, *brute_force.classify_url(url, URL_RULES)) for page_id, url in pages
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )


def test_bloom_cascade_corrects_all_false_positives(spark):
    universe_df = spark.range(400_000).select(col("id").cast("string").alias("key"))
    is_member = col("key").endswith("77")
    cascade = BloomCascade(
        universe_df.filter(is_member), universe_df, min_level_bits=64
    )
    assert len(cascade.levels) >= 3
    assert universe_df.filter(cascade.contains(col("key")) != is_member).isEmpty()


def test_first_cascade_level_is_largest_for_large_universe(spark):
    universe_df = spark.range(2_000_000).select(col("id").alias("key"))
    is_member = col("key") < 50
    cascade = BloomCascade(
        universe_df.filter(is_member), universe_df, min_level_bits=64
    )
    assert (
        max(level.size for level in cascade.levels)
        == cascade.levels[0].size
        <= 4 * 16 * 50
    )
    assert universe_df.filter(cascade.contains(col("key")) != is_member).isEmpty()


def test_multi_pass_classification_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(2, 5))), "/" + "".join(
            rng.choices("xy/", k=4)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_host_and_path()[0],
            generate_host_and_path()[1][: rng.randint(0, 4)],
        )
        for _ in range(150)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(3000)]
    rules_df = table(
        spark, rules, verdict=pa.string(), host=pa.string(), path=pa.string()
    )
    classified = classify_urls(
        make_pages_df(spark, urls), rules_df, rules_per_pass=80
    ).collect()
    assert extract_verdicts(classified) == [
        brute_force.classify_url(url, rules) for url in urls
    ]


def test_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://WWW.Example.NET/en/a?b#c",
        "http://example.net/EN/",
        "http://example.net",
        "http://example.net?to=/en/",
        "http://notexample.net/en/",
        "http://planet/",
        "http://É.example.com:80/de/",
        "a?b://org/fr/://net/\n",
        f"http://{'a.' * 20_000}example.com/de/{'x' * 200_000}",
        "://",
        "://",
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, urls)).withColumns(
        {"host": lit(1), "rule": lit(2)}
    )
    invalid_rules = [
        (None, "planet", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "plan", "et/"),
    ]
    classified = classify_urls(
        pages_df,
        with_conflicting_columns(
            create_rule_table(spark, [*URL_RULES, *invalid_rules])
        ),
    ).collect()
    assert extract_verdicts(classified) == [
        brute_force.classify_url(url, URL_RULES) for url in urls
    ]
    assert preserves_conflicting_columns(classified)


def test_tie_break_prefers_longer_host_then_block_rule(spark):
    rules = [
        ("block", "org", "/ab"),
        ("allow", "a.org", "/"),
        ("allow", "com", None),
        ("block", "COM", ""),
    ]
    classified = classify_urls(
        make_pages_df(spark, ["http://a.org/abc", "http://a.com"]),
        create_rule_table(spark, rules),
    ).collect()
    assert [(row.rule, row.verdict) for row in classified] == [
        ("a.org/", "allow"),
        ("com", "block"),
    ]


def test_empty_inputs(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.net/"]),
        create_rule_table(spark, []),
        default="block",
    )
    assert extract_verdicts(classified_df.collect()) == [("a.net", "/", None, "block")]
