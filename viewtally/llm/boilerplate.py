"""Line deduplication based on per-site document frequency.

A menu or footer appears on a large fraction of one site's pages, even if it is rare across the corpus, whereas a
sentence quoted once by many sites is not boilerplate. Only line hashes are shuffled, and they are pre-aggregated
within each task, so very large sites and very common lines do not cause skew.

A site's boilerplate does not grow with its page count, so it is broadcast as a short lookup list and matched
without shuffling the pages. Sites with long lists fall back to joining their lines with the boilerplate, as do
all sites if the lookup table is too large to broadcast. Both strategies produce the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.llm.frames import (
    broadcast_if_small,
    fits_broadcast,
    row_key,
    get_unused_column_name,
    text_or_empty,
    join_lookup_table,
)
from viewtally.workspace import staged, staging

MAX_RATIO = 0.02
MIN_PAGES = 3

# The lookup list is scanned once per line of a page, so a join is cheaper above this length.
_MAX_BROADCAST_LINES_PER_SITE = 256
_LINE_WHITESPACE = " \t\x0b\x0c\r"


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages with the same ``host``.

    A line must also appear on at least ``min_pages`` pages, since every line exceeds the ratio on a very small site.
    Lines are split on line feeds and trimmed for comparison; blank lines are always kept. Every row is returned,
    with the zero-based indices of its removed lines in ``dropped_lines``.

    Null and empty texts are left unchanged and count as pages. Each duplicate row also counts as a page. A line
    counts once per page regardless of page length, and a line exactly at the threshold is kept. Pages with a null
    host form one site. IDs may be null or duplicated. Other columns pass through, except that an existing
    ``dropped_lines`` column is overwritten. Empty input produces empty output.
    """
    site_hash = xxhash64(host)
    page_key = struct(row_key().alias("row"), site_hash.alias("site"))
    lines = split(text_or_empty(), "\n")
    with staging(docs.sparkSession) as stage_temp:
        pages = stage_temp(
            docs.select(
                page_key.alias("key"), transform(lines, _hash_line).alias("lines")
            )
        )
        boilerplate = stage_temp(
            _find_boilerplate_lines(
                pages.select("key.site", "lines"), max_ratio, min_pages
            )
        )
        lookup = _build_broadcast_lookup(boilerplate)
        join_matches = staged(
            _match_lines_by_join(
                pages, stage_temp(boilerplate.join(lookup, "site", "left_anti"))
            )
        )

    lookup_column = get_unused_column_name(docs)
    dropped_indices = col("dropped_lines")
    docs_with_lookup = docs.join(
        lookup.select(struct("*").alias(lookup_column)),
        site_hash == col(lookup_column)["site"],
        "left",
    )
    lookup_indices = _match_lines_by_lookup(lines, col(lookup_column)["lines"])
    return (
        join_lookup_table(
            docs_with_lookup, page_key, join_matches, 112 + 4 * size(dropped_indices)
        )
        .withColumn(
            "dropped_lines",
            coalesce(dropped_indices, lookup_indices, array().cast("array<int>")),
        )
        .withColumn(
            "text",
            when(
                size(dropped_indices) > 0, _remove_lines(lines, dropped_indices)
            ).otherwise(col("text")),
        )
        .drop(lookup_column)
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    site_page_counts = pages.groupBy("site").agg(count("*").alias("site_pages"))
    return (
        pages.select("site", explode(array_distinct("lines")).alias("line"))
        .filter(col("line").isNotNull())
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
        .join(site_page_counts, "site")
        .filter(col("pages") / col("site_pages") > max_ratio)
        .select("site", "line")
    )


def _build_broadcast_lookup(boilerplate: DataFrame) -> DataFrame:
    """Build a broadcast lookup of ``lines`` by ``site`` for sites with little boilerplate; empty if too large."""
    sites = (
        boilerplate.groupBy("site")
        .count()
        .filter(col("count") <= _MAX_BROADCAST_LINES_PER_SITE)
    )
    lookup = (
        boilerplate.join(sites, "site", "left_semi")
        .groupBy("site")
        .agg(collect_list("line").alias("lines"))
    )
    return broadcast(
        staged(
            lookup if fits_broadcast(sites, 64 + 8 * col("count")) else lookup.limit(0)
        )
    )


def _match_lines_by_lookup(lines: Column, hashes: Column) -> Column:
    """Return the indices of lines whose hash is in ``hashes``, or null if ``hashes`` is null."""
    indices = transform(
        lines, lambda line, index: when(array_contains(hashes, _hash_line(line)), index)
    )
    return when(hashes.isNotNull(), array_compact(indices))


def _match_lines_by_join(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return ``key`` and ``dropped_lines`` for each page that contains any of the given boilerplate lines."""
    return (
        pages.select("key", "key.site", posexplode("lines").alias("number", "line"))
        .join(broadcast_if_small(boilerplate), ["site", "line"], "left_semi")
        .groupBy("key")
        .agg(array_sort(collect_set("number")).alias("dropped_lines"))
    )


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_LINE_WHITESPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _remove_lines(lines: Column, indices: Column) -> Column:
    """Drop lines at ``indices`` and rejoin the rest. The outer ``transform`` binds the array so text is split once."""

    def join_remaining_lines(line_array: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(line_array) - 1), indices
        )
        return array_join(
            transform(remaining_indices, lambda index: line_array[index]), "\n"
        )

    return transform(array(lines), join_remaining_lines)[0]
