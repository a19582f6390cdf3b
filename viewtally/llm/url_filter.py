"""URL allowlist and blocklist filtering, using only Spark SQL functions and no join on the pages.

Each URL expands to a few candidate keys: every parent domain combined with every path prefix, at the depths and
lengths used by the rules. A Bloom filter cascade, whose universe is the keys of all pages, tests exactly which keys
are rules. A second cascade, whose universe is the rules, tests which of those are block rules.
"""

import math
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from viewtally.llm.bloom_cascade import BloomCascade
from viewtally.workspace import checkpoint_aggregate

# Filters for this many rules use about 20 MB per executor, or 60 MB with 100 billion distinct keys.
RULES_PER_PASS = 4_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a short list of (verdict, host, path) tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict:string,host:string,path:string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host``, ``path``, longest matching ``rule`` and ``verdict`` for each ``url``.

    Each rule has a ``verdict`` (allow or block), a ``host`` and a ``path``. It matches URLs on that host or any
    subdomain by path prefix. If no rule matches, ``rule`` is null and the verdict is ``default``. Rule sets larger
    than ``rules_per_pass`` are applied in multiple passes, with the same result.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path extends
    to ``?`` or ``#``, with no length limit. Null URLs, empty URLs and URLs without ``://`` get an empty host and path
    and match no rule. Ties in rule length go to the longer host, and a rule listed with both verdicts blocks. A null
    rule path is treated as empty; rules with no host or an unknown verdict are ignored. Duplicate rows are each
    classified, and empty input returns no rows. Other columns are preserved unless their names collide with the
    four added columns.
    """
    url = coalesce(col("url"), lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    result_df = pages.withColumns({"host": host, "path": path})

    rules = checkpoint_aggregate(_build_rule_keys(rules))
    num_rules, depths, lengths = rules.agg(
        count("*"), collect_set("depth"), collect_set("length")
    ).first()
    keys = _candidate_keys(col("host"), col("path"), depths, lengths)
    universe = result_df.select(explode(keys).alias("key"))

    num_passes = max(1, math.ceil(num_rules / rules_per_pass))
    for pass_idx in range(num_passes):
        best_match = _best_rule(
            keys,
            rules.filter(pmod(F.hash("key"), lit(num_passes)) == pass_idx),
            universe,
        )
        if pass_idx:
            result_df = checkpoint_aggregate(result_df)
            best_match = greatest(best_match, col("rule"))
        result_df = result_df.withColumn("rule", best_match)
    rule = col("rule")
    return result_df.withColumns(
        {"rule": rule["key"], "verdict": coalesce(rule["verdict"], lit(default))}
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the deduplicated valid rules as ``key``, ``depth`` (host label count), path ``length`` and ``blocks``."""
    host = _lower_ascii(col("host"))
    path = coalesce(col("path"), lit(""))
    is_valid = (
        host.rlike("^[^/]+$")
        & left(path, lit(1)).isin("", "/")
        & col("verdict").isin("allow", "block")
    )
    size_cols = size(split(host, r"\.")).alias("depth"), F.length(path).alias("length")
    is_blocked = bool_or(col("verdict") == "block").alias("blocks")
    return (
        rules.filter(is_valid)
        .groupBy(concat(host, path).alias("key"), *size_cols)
        .agg(is_blocked)
    )


def _candidate_keys(
    host: Column, path: Column, depths: list[int], lengths: list[int]
) -> Column:
    depths, lengths = (
        lit(sorted(values)).cast("array<int>") for values in (depths, lengths)
    )
    domains = transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
    prefixes = array_distinct(transform(lengths, lambda length: left(path, length)))
    return flatten(
        transform(
            array_distinct(domains),
            lambda domain: transform(prefixes, lambda p: concat(domain, p)),
        )
    )


def _best_rule(keys: Column, rules: DataFrame, universe: DataFrame) -> Column:
    """Return the highest-precedence rule that matches a URL's keys, as a struct that sorts by precedence."""
    rule_filter = BloomCascade(rules.select("key"), universe)
    block_filter = BloomCascade(
        rules.filter("blocks").select("key"), rules.select("key")
    )

    def to_rule_struct(key: Column) -> Column:
        return struct(
            F.length(key).alias("length"),
            F.length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            when(block_filter.contains(key), "block")
            .otherwise("allow")
            .alias("verdict"),
        )

    return array_max(transform(F.filter(keys, rule_filter.contains), to_rule_struct))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
