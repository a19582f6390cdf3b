"""Data quality checks for archived views, the campaign list and the report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewtally.functions.times import MAX_DURATION, duration, has_plausible_duration
from viewtally.schemas import REPORT_COLUMNS, REPORT_KEY, VIEW_FIELDS
from viewtally.workspace import staged

_UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_ZERO_UUID = "00000000-0000-0000-0000-000000000000"


def find_network_mismatches(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each listed campaign, count the views whose reported network does not match the campaign list."""
    reported_networks = (
        views.filter(col("network_id").isNotNull())
        .groupBy("campaign_id", col("network_id").alias("view_network_id"))
        .agg(
            count("*").alias("claim_count"),
            F.min("start_timestamp").alias("first_start"),
            F.max("start_timestamp").alias("last_start"),
        )
        .withColumn(
            "campaign_views",
            F.sum("claim_count").over(Window.partitionBy("campaign_id")),
        )
    )
    listed_networks = campaigns.groupBy("campaign_id").agg(
        collect_set("network_id").alias("listed_networks")
    )
    return (
        reported_networks.join(listed_networks, "campaign_id")
        .filter(~array_contains("listed_networks", col("view_network_id")))
        .select(
            "campaign_id",
            "view_network_id",
            array_min("listed_networks").alias("listed_network_id"),
            col("claim_count").alias("mismatch_count"),
            (col("claim_count") / col("campaign_views")).alias("mismatch_share"),
            "first_start",
            "last_start",
        )
    )


def find_duplicate_ids(views: DataFrame) -> DataFrame:
    """Find duplicate view ids and classify each by ``kind``.

    The kind is ``repeat`` (identical rows), ``update`` (only the end time differs) or ``clash`` (different views).

    Most ids are unique, so id hashes are counted first and only rows with duplicate hashes are compared.
    Only counts and min/max values are kept per id, so even a hot key with a third of all rows is cheap.
    """
    hashed_views = views.filter(col("view_id").isNotNull()).withColumn(
        "id_hash", xxhash64("view_id")
    )
    duplicate_hashes = staged(
        hashed_views.groupBy("id_hash")
        .count()
        .filter(col("count") > 1)
        .select("id_hash")
    )
    identity_fields = [
        name for name in VIEW_FIELDS if name not in ("view_id", "end_timestamp")
    ]
    version_count = count("*")
    field_conflicts = [
        (F.min(name) != F.max(name)) | count(name).between(1, version_count - 1)
        for name in identity_fields
    ]
    kind = (
        when(version_count == 1, "repeat")
        .when(greatest(*field_conflicts), "clash")
        .otherwise("update")
    )
    return (
        hashed_views.join(duplicate_hashes, "id_hash", "left_semi")
        .groupBy(*VIEW_FIELDS)
        .count()
        .groupBy("view_id")
        .agg(
            F.sum("count").alias("row_count"),
            version_count.alias("version_count"),
            kind.alias("kind"),
        )
        .filter(col("row_count") > 1)
    )


def count_id_formats(views: DataFrame) -> DataFrame:
    """Count view ids by format for each reported network.

    Ids are compared without normalisation, so deduplication misses ``padded`` or ``upper_case``
    variants and merges distinct views with ``blank`` or ``zero`` ids.
    """
    view_id = col("view_id")
    id_format = (
        when(view_id.isNull(), "missing")
        .when(view_id == _ZERO_UUID, "zero")
        .when(view_id.rlike(rf"^{_UUID_PATTERN}\z"), "uuid")
        .when(view_id.rlike(rf"(?i)^{_UUID_PATTERN}\z"), "upper_case")
        .when(view_id.rlike(rf"(?i)^[ \t\r\n]*{_UUID_PATTERN}[ \t\r\n]*\z"), "padded")
        .when(view_id.rlike(r"[^ \t\r\n]"), "other")
        .otherwise("blank")
    )
    return (
        views.groupBy("network_id", id_format.alias("id_form"))
        .agg(count("*").alias("view_count"))
        .withColumn(
            "view_share",
            col("view_count")
            / F.sum("view_count").over(Window.partitionBy("network_id")),
        )
    )


def audit_duration_ranges(views: DataFrame) -> DataFrame:
    """Count durations outside the producers' range per campaign, and compute the mean with and without them."""
    seconds = duration()
    return views.groupBy("campaign_id").agg(
        count("*").alias("view_count"),
        count_if(seconds.isNull()).alias("unknown_count"),
        count_if(seconds < 0).alias("negative_count"),
        count_if(seconds == 0).alias("zero_count"),
        count_if(has_plausible_duration()).alias("in_range_count"),
        count_if(seconds > MAX_DURATION).alias("too_long_count"),
        avg(seconds).alias("avg_duration"),
        avg(when(has_plausible_duration(), seconds)).alias("avg_in_range"),
    )


def audit_campaign_list(campaigns: DataFrame, views: DataFrame) -> DataFrame:
    """Count each listed campaign's rows, networks and views, and the surplus views caused by join fan-out."""
    list_stats = campaigns.groupBy("campaign_id").agg(
        count("*").alias("list_rows"),
        count_distinct("network_id").alias("network_count"),
        count_if(col("network_id").isNull()).alias("rows_without_network"),
    )
    view_counts = views.groupBy("campaign_id").agg(count("*").alias("view_count"))
    return (
        list_stats.join(view_counts, "campaign_id", "left")
        .fillna(0, "view_count")
        .withColumn("surplus_count", col("view_count") * (col("list_rows") - 1))
    )


def propose_campaign_fixes(campaigns: DataFrame, views: DataFrame) -> DataFrame:
    """Propose the most frequently reported network for each campaign with a missing or inconsistent list entry.

    The ``problem`` is ``unlisted``, ``no_network``, ``several_networks``, or ``contradicted`` if
    the single listed network differs from the proposed one. Ties are broken by the lowest network id.
    """
    top_network = F.min(struct((-col("count")).alias("negated_count"), "network_id"))
    proposals = (
        views.filter(col("campaign_id").isNotNull() & col("network_id").isNotNull())
        .groupBy("campaign_id", "network_id")
        .count()
        .groupBy("campaign_id")
        .agg(
            top_network["network_id"].alias("proposed_network_id"),
            (-top_network["negated_count"]).alias("claim_count"),
            (-top_network["negated_count"] / F.sum("count")).alias("claim_share"),
        )
    )
    listed_networks = campaigns.groupBy("campaign_id").agg(
        count_distinct("network_id").alias("networks"),
        F.min("network_id").alias("listed_network_id"),
    )
    problem = (
        when(col("networks").isNull(), "unlisted")
        .when(col("networks") == 0, "no_network")
        .when(col("networks") > 1, "several_networks")
        .when(col("listed_network_id") != col("proposed_network_id"), "contradicted")
    )
    return (
        proposals.join(listed_networks, "campaign_id", "left")
        .select(
            "campaign_id",
            problem.alias("problem"),
            "proposed_network_id",
            "claim_count",
            "claim_share",
        )
        .filter(col("problem").isNotNull())
    )


def find_report_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the rows that differ between the stored and recomputed reports, with the metrics from both.

    A row missing from one side has a count of 0 and a null mean on that side.
    """

    def prefix_metrics(report: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "total_count": f"{prefix}_count",
            "avg_duration": f"{prefix}_avg_duration",
        }
        return report.select(*REPORT_COLUMNS).withColumnsRenamed(renames)

    # Union and group so that rows with a null network also match, which they would not in an equi-join.
    return (
        prefix_metrics(stored, "stored")
        .unionByName(prefix_metrics(recomputed, "true"), allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("stored_count", "true_count")
            ],
            *[
                F.max(name).alias(name)
                for name in ("stored_avg_duration", "true_avg_duration")
            ],
        )
        .filter(
            (col("stored_count") != col("true_count"))
            | ~col("stored_avg_duration").eqNullSafe(col("true_avg_duration"))
        )
    )
