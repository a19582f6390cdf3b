"""Write the view archive and upsert views from the topic into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtally.functions.times import utc_date
from viewtally.operators.maintenance import get_latest_versions
from viewtally.schemas import VIEW_FIELDS
from viewtally.sources.stored_table import StoredTable
from viewtally.workspace import staging


def open_archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Open an archive partitioned by start date. ``merge_action`` records how each row was written."""
    return StoredTable(spark, path, ("start_date",))


def write_archive(views: DataFrame, path: str) -> StoredTable:
    """Write the initial load of an archive, with ``merge_action`` set to ``kept``."""
    table = open_archive_table(views.sparkSession, path)
    table.replace(_to_archive_rows(views.withColumn("merge_action", lit("kept"))))
    return table


def upsert(archive: StoredTable, topic_views: DataFrame) -> None:
    """Upsert the latest message for each ``view_id``, replacing all existing rows with that ID.

    Views identical to a previously upserted row are skipped, so a rerun changes no rows or files. Only affected
    date partitions are rewritten. Existing rows are joined only to distinct IDs, and no aggregation follows
    those joins, so Spark can split skewed join keys across tasks.
    """
    with staging(archive.spark) as stage:
        latest = stage(get_latest_versions(topic_views))
        matched = stage(archive.read().join(latest, "view_id", "left_semi"))
        changed = stage(
            latest.subtract(
                matched.filter(col("merge_action") != "kept").select(*VIEW_FIELDS)
            )
        )
        if changed.isEmpty():
            return
        replaced = stage(
            matched.select("view_id", "start_date")
            .distinct()
            .join(changed, "view_id", "left_semi")
        )
        updated_ids = replaced.select(
            "view_id", lit("updated").alias("merge_action")
        ).distinct()
        incoming = _to_archive_rows(
            changed.join(updated_ids, "view_id", "left").fillna(
                "inserted", "merge_action"
            )
        )

        affected_partitions = replaced.select("start_date").union(
            changed.select(utc_date("start_timestamp"))
        )
        unchanged = archive.read(partitions_of=affected_partitions).join(
            updated_ids, "view_id", "left_anti"
        )
        archive.replace_partitions(affected_partitions, unchanged.unionByName(incoming))


def _to_archive_rows(views: DataFrame) -> DataFrame:
    return views.select(
        *VIEW_FIELDS, "merge_action", utc_date("start_timestamp").alias("start_date")
    )
