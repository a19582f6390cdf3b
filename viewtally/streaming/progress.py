"""Log one line per micro-batch to monitor lag, state size and late views without the Spark UI."""

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StateOperatorProgress, StreamingQueryProgress

logger = logging.getLogger(__name__)

_DISK_BYTES = "rocksdbSstFileSize"


class ProgressLogger:
    """Logs a query's micro-batch progress if this module's logger is enabled for ``INFO``.

    Polls the query because a listener would only receive the last batch's event after a short job has ended.
    """

    def __init__(self, query: StreamingQuery):
        self._query, self._next_batch = query, 0

    def update(self) -> None:
        """Log the batches that have finished since the last call."""
        last_progress = (
            self._query.lastProgress if logger.isEnabledFor(logging.INFO) else None
        )
        if last_progress is None:
            return
        for progress in (
            self._query.recentProgress
            if last_progress.batchId > self._next_batch
            else [last_progress]
        ):
            # An idle query also reports progress, using the ID of the upcoming batch.
            if (
                progress.batchId >= self._next_batch
                and "addBatch" in progress.durationMs
            ):
                log_progress(progress)
                self._next_batch = progress.batchId + 1


def log_progress(progress: StreamingQueryProgress) -> None:
    """Log one micro-batch, as a warning if it dropped late rows. The late count is of aggregated rows, not views."""
    late_groups = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    uses_rocksdb = any(
        _DISK_BYTES in operator.customMetrics for operator in progress.stateOperators
    )
    logger.log(
        logging.WARNING if late_groups else logging.INFO,
        "%s batch=%d messages=%d seconds=%.1f state_mb=%.1f watermark=%s state_rows=%s late_groups=%d",
        progress.sink.description,
        progress.batchId,
        progress.numInputRows,
        progress.batchDuration / 1000,
        sum(map(_state_bytes, progress.stateOperators)) / 2**20,
        progress.eventTime.get("watermark", "none"),
        "uncounted" if uses_rocksdb and state_rows <= 0 else state_rows,
        late_groups,
    )


def _state_bytes(operator: StateOperatorProgress) -> int:
    return operator.memoryUsedBytes + operator.customMetrics.get(_DISK_BYTES, 0)
