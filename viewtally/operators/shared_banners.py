"""Pairwise overlaps and connected components of campaigns that share banners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
)

from viewtally.operators.components import connected_components
from viewtally.workspace import checkpoint_aggregate

_PAIR_SIDES = ("low", "high")


def compute_campaign_overlaps(views: DataFrame, block_size: int = 256) -> DataFrame:
    """Compute the Jaccard similarity of the banner sets for every pair of campaigns that share a banner.

    Each banner's campaigns are hashed into blocks of about ``block_size``. The block pairs are distributed across
    all tasks to avoid skew from banners shared by many campaigns. Identical block pairs from different banners are
    merged into one weighted row before being exploded into campaign pairs.
    """
    campaign_banners = checkpoint_aggregate(
        views.select("campaign_id", "banner_id").dropna().distinct()
    )
    banner_counts = (
        campaign_banners.groupBy("campaign_id").count().toDF("campaign_a", "banners_a")
    )
    shared_banners = (
        campaign_banners.groupBy("banner_id").count().filter(col("count") > 1)
    )
    block_pairs = (
        campaign_banners.join(
            shared_banners.select(
                "banner_id", ceil(col("count") / block_size).alias("blocks")
            ),
            "banner_id",
        )
        .groupBy(
            "banner_id",
            "blocks",
            pmod(F.hash("campaign_id"), col("blocks")).alias("block"),
        )
        .agg(sort_array(collect_list("campaign_id")).alias("members"))
        .repartition(_get_shuffle_partitions(views), "banner_id", "block")
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("banner_id", *_PAIR_SIDES)
        .agg(
            *[
                F.max(when(col("block") == col(side), col("members"))).alias(f"{side}s")
                for side in _PAIR_SIDES
            ]
        )
        .groupBy("lows", "highs")
        .agg(count("*").alias("banners"))
    )
    campaign_pairs = (
        # Block pairs are small but explode into many rows, so AQE must not coalesce their partitions by size.
        block_pairs.repartition(_get_shuffle_partitions(views), "lows", "highs")
        .select(
            "banners",
            (col("lows") == col("highs")).alias("within"),
            "highs",
            explode("lows").alias("one"),
        )
        .select("banners", "within", "one", explode("highs").alias("other"))
        .filter(~col("within") | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("campaign_a"),
            greatest("one", "other").alias("campaign_b"),
        )
        .agg(F.sum("banners").alias("shared_banners"))
    )
    jaccard = col("shared_banners") / (
        col("banners_a") + col("banners_b") - col("shared_banners")
    )
    return (
        campaign_pairs.join(banner_counts, "campaign_a")
        .join(banner_counts.toDF("campaign_b", "banners_b"), "campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            "shared_banners",
            "banners_a",
            "banners_b",
            jaccard.alias("overlap"),
        )
    )


def find_campaign_components(views: DataFrame) -> DataFrame:
    """Assign each campaign to its connected component (``family_id``) in the graph of shared banners.

    Linking each banner's campaigns to their minimum campaign id gives the same components as linking
    all pairs, with only one edge per campaign and banner.
    """
    campaign_banners = checkpoint_aggregate(
        views.filter(col("campaign_id").isNotNull())
        .groupBy("campaign_id", "banner_id")
        .count()
    )
    shared_banners = (
        campaign_banners.groupBy("banner_id")
        .agg(F.min("campaign_id").alias("lowest"), count("*").alias("campaigns"))
        .filter(col("campaigns") > 1)
    )
    components = connected_components(
        campaign_banners.join(shared_banners, "banner_id").select(
            "campaign_id", "lowest"
        )
    )
    members = (
        campaign_banners.groupBy("campaign_id")
        .agg(F.sum("count").alias("views"))
        .join(components.toDF("campaign_id", "root"), "campaign_id", "left")
        .withColumn("family_id", coalesce("root", "campaign_id"))
    )
    totals = members.groupBy("family_id").agg(
        count("*").alias("family_size"), F.sum("views").alias("family_views")
    )
    return members.join(totals, "family_id").select(
        "campaign_id", "family_id", "family_size", "family_views"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
