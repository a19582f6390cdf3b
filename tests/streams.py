"""Test helpers for running streaming queries incrementally."""

from pathlib import Path

from tests.builders import append_rows, make_topic_rows, write_tables
from viewtally.sources import tables
from viewtally.streaming.running import supervise


class AppendableTopic:
    """A file-backed topic that tests can append messages to between runs."""

    def __init__(self, spark, data_dir):
        self.spark = spark
        self.data_dir = write_tables(data_dir)
        self._next_offset = 0

    def send(self, *payloads, arrival="00:00:00") -> None:
        rows = make_topic_rows(
            *[(arrival, payload) for payload in payloads],
            first_offset=self._next_offset,
        )
        append_rows(self.data_dir, "view_log", rows)
        self._next_offset += len(rows)

    def messages(self):
        return tables.messages(self.spark, self.data_dir, streaming=True)

    def views(self):
        return tables.topic_views(self.spark, self.data_dir, streaming=True)


def await_termination(query):
    """Wait for a self-terminating query and return it so callers can inspect its progress."""
    supervise(query)
    return query


def count_input_rows(query) -> int:
    return sum(progress.numInputRows for progress in query.recentProgress)


def get_state_row_counts(query) -> list[int]:
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def read_operator_state(spark, checkpoint_dir: str, operator_id: int):
    """Read a stateful operator's state store keys from the checkpoint."""
    return (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint_dir)
        .select("key.*")
    )


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest commit log entry to simulate a crash between writing and committing a batch."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
