"""Recover views from quarantined records."""

from pyspark.sql import DataFrame

from viewtally.operators.maintenance import POSITION_COLUMNS, repair_rejects
from viewtally.sources.stored_table import StoredTable


def recover(rejects: DataFrame, recovered: StoredTable, campaigns: DataFrame) -> None:
    """Repair rejected records where possible and append them to ``recovered``, skipping offsets it already contains.

    ``rejects`` is never modified, so it can be a quarantine table that a stream is still appending to.
    """
    if recovered.exists():
        rejects = rejects.join(recovered.read(), list(POSITION_COLUMNS), "left_anti")
    recovered.append(repair_rejects(rejects, campaigns))


def replay(
    quarantine: StoredTable, recovered: StoredTable, campaigns: DataFrame
) -> None:
    """Move repairable records from ``quarantine`` to ``recovered``, leaving the rest unchanged.

    Views are written to ``recovered`` before they are removed from the quarantine, so neither a crash
    between the two steps nor a rerun can lose or duplicate a view.
    """
    rejects = quarantine.read()
    recover(rejects, recovered, campaigns)
    quarantine.replace(
        rejects.join(recovered.read(), list(POSITION_COLUMNS), "left_anti")
    )
