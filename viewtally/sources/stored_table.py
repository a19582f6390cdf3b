"""Crash-safe writes to a plain Parquet directory, without data loss or duplicates.

The table path contains only current data, so any Parquet reader can open it. Overwriting in place would lose
rows if a job failed midway, and could not detect whether an additive merge had already been applied. Instead,
each change is fully staged next to the table, logged in a commit record, and then renamed into place::

    <path>/<partition directories>/part-*.parquet
    <path>.changes/<number>-<random>/new/    staged data, until it is moved into the table
    <path>.changes/<number>-<random>/old/    replaced directories, left for a retention job
    <path>.changes/latest/<number>.json      commit record with schema and notes; .pending until all moves finish

A job that fails before writing its commit record leaves the table unchanged. If it fails afterwards, the next job
to open the table completes the renames. Only one job may have a table open at a time; others read its path directly.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from viewtally.session import session_settings
from viewtally.sources.folders import Folder, escape_glob_path
from viewtally.workspace import create_empty_df

# Commit log of Spark's streaming file sink. When it is present, Spark readers ignore files that it does not list.
SINK_LOG = "_spark_metadata"

# Maximum number of partitions to read by explicit path. Above this, listing the table and pruning is cheaper.
MAX_NAMED_PARTITIONS = 2000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

Validator = Callable[[DataFrame], None]


class ChangeId(NamedTuple):
    """Idempotency key for a change: its origin and its sequence number within that origin."""

    origin: str
    number: int = 0


@dataclass(frozen=True)
class _CommitRecord:
    number: int = 0
    folder: str = ""
    # Overwrite scope: "table", "partitions" or "nothing" (append).
    replaces: str = "table"
    partition_by: Sequence[str] = ()
    schema: dict | None = None
    notes: dict = field(default_factory=dict)
    last_change: dict[str, int] = field(default_factory=dict)

    def file(self, extension: str) -> str:
        return f"latest/{self.number:010d}.{extension}"


class StoredTable:
    """A Parquet table at ``path``, with one directory level per ``partition_by`` column.

    Every write accepts three options. ``change`` skips the write if that change was already applied. ``verify``
    receives the staged rows and may raise to abort. ``notes`` is metadata stored with the table for later jobs.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = tuple(partition_by)
        self._changes_path = f"{self.path}.changes"
        self._folder, self._changes = Folder(spark, self.path), Folder(
            spark, self._changes_path
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit made through this class."""
        return self._latest().number > 0

    def has_applied(self, change: ChangeId) -> bool:
        """Return whether this change, or a later one from the same origin, has been committed."""
        return self.last_applied(change.origin) >= change.number

    def last_applied(self, origin: str) -> int:
        """Return the sequence number of the last change committed from ``origin``, or -1 if there is none."""
        return self._latest().last_change.get(origin, -1)

    def notes(self) -> dict:
        """Return the metadata accumulated since the last full overwrite."""
        return self._latest().notes

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the table, or only the partitions in ``partitions_of``. The result is valid until the next write.

        Small sets of partitions are read by explicit path, so the cost does not grow as partitions accumulate.
        """
        if (schema_json := self._latest().schema) is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(schema_json)
        if partitions_of is None:
            return read_partitions(self.spark, self.path, [""], schema)
        partitions_df = partitions_of.select(*self.partition_by).distinct()
        if (
            len(
                partition_rows := _cast_to_strings(partitions_df).take(
                    MAX_NAMED_PARTITIONS + 1
                )
            )
            <= MAX_NAMED_PARTITIONS
        ):
            return read_partitions(
                self.spark,
                self.path,
                [partition_folder(row.asDict()) for row in partition_rows],
                schema,
            )
        partition_key = struct(*self.partition_by)
        return self.read().join(
            partitions_df.select(partition_key.alias("wanted")),
            partition_key == col("wanted"),
            "left_semi",
        )

    def replace(self, df: DataFrame, **options) -> None:
        """Overwrite the whole table with ``df``. Raise if the directory is non-empty and is not a stored table."""
        if not self.exists() and self._folder.glob("*"):
            raise FileExistsError(
                f"{self.path} holds files that were not written as a stored table"
            )
        self._write(df, "table", **options)

    def replace_partitions(
        self, partitions_of: DataFrame, df: DataFrame, **options
    ) -> None:
        """Overwrite the partitions in ``partitions_of`` with ``df``, dropping those that receive no rows."""
        self._write(df, "partitions", partitions_of, **options)

    def append(self, df: DataFrame, **options) -> None:
        """Append ``df`` without rewriting existing data."""
        self._write(df, "nothing", **options)

    def superseded_folders(self) -> list[str]:
        """List directories of replaced data and aborted writes for a retention job. Safe to call at any time."""
        last_committed = max(
            map(_parse_sequence_number, self._changes.glob("latest/*.json")), default=0
        )
        return [
            f"{self._changes_path}/{name}"
            for name in self._changes.glob("[0-9]*")
            if _parse_sequence_number(name) <= last_committed
        ]

    def _write(
        self,
        df: DataFrame,
        overwrite_scope: str,
        partitions_of: DataFrame | None = None,
        *,
        change: ChangeId | None = None,
        verify: Validator | None = None,
        notes: Mapping | None = None,
    ) -> None:
        if change and self.has_applied(change):
            return
        previous_commit = self._latest()
        base_commit = _CommitRecord() if overwrite_scope == "table" else previous_commit
        commit = _CommitRecord(
            previous_commit.number + 1,
            f"{previous_commit.number + 1:010d}-{uuid.uuid4().hex}",
            overwrite_scope,
            self.partition_by,
            df.schema.jsonValue(),
            {**base_commit.notes, **(notes or {})},
            base_commit.last_change | dict([change] if change else []),
        )
        staging_path = f"{self._changes_path}/{commit.folder}/new"
        self._write_files(df, staging_path)
        if partitions_of is not None:
            self._write_replaced(commit, partitions_of, staging_path)
        if verify:
            verify(read_partitions(self.spark, staging_path, [""], df.schema))
        if self._latest().number != previous_commit.number:
            raise FileExistsError(f"Another job has changed {self.path} meanwhile")
        self._changes.publish_text(commit.file("pending"), json.dumps(asdict(commit)))
        self._move_into_place(commit)

    def _write_files(self, df: DataFrame, staging_path: str) -> None:
        if not self.partition_by:
            df.write.parquet(staging_path)
            return
        # Rebalancing writes one file per small partition while splitting large partitions across tasks.
        # Each file has a fixed creation cost, so limit coalescing to keep writing small partitions in parallel.
        with session_settings(
            df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"},
        ):
            df.hint("rebalance", *self.partition_by).write.partitionBy(
                *self.partition_by
            ).parquet(staging_path)

    def _write_replaced(
        self, commit: _CommitRecord, partitions_of: DataFrame, staging_path: str
    ) -> None:
        """Record which partitions the commit overwrites, and raise if any staged rows fall outside them."""
        partitions_df = _cast_to_strings(
            partitions_of.select(*self.partition_by)
        ).distinct()
        partitions_df.write.parquet(f"{self._changes_path}/{commit.folder}/replaced")
        staging_dir = Folder(self.spark, staging_path)
        expected_count = sum(map(staging_dir.has, self._replaced(commit)))
        if sum(1 for _ in staging_dir.walk(len(self.partition_by))) > expected_count:
            raise ValueError(
                f"Rows fall outside the partitions to replace in {self.path}"
            )

    def _replaced(self, commit: _CommitRecord) -> Iterable[str]:
        """Return the directories that a commit overwrites, fetching their names to the driver incrementally."""
        if commit.replaces != "partitions":
            return [""] if commit.replaces == "table" else []
        reader = self.spark.read.schema(
            ", ".join(f"{name} string" for name in commit.partition_by)
        )
        partitions_df = reader.parquet(
            escape_glob_path(f"{self._changes_path}/{commit.folder}/replaced")
        )
        return (
            partition_folder(row.asDict()) for row in partitions_df.toLocalIterator()
        )

    def _move_into_place(self, commit: _CommitRecord) -> None:
        """Apply a commit one directory at a time. Completed steps are detectable, so a retry can resume anywhere."""
        staging_dir, backup_dir = (
            Folder(self.spark, f"{self._changes_path}/{commit.folder}/{name}")
            for name in ("new", "old")
        )
        for name in self._replaced(commit):
            if not backup_dir.has(name):
                if self._folder.has(name):
                    self._folder.move(name, name, into=backup_dir)
                else:
                    backup_dir.create(name)
            if staging_dir.has(name):
                staging_dir.move(name, name, into=self._folder)
        if commit.replaces == "nothing":
            for name in staging_dir.walk(len(commit.partition_by) + 1):
                staging_dir.move(name, name, into=self._folder)
        if self._folder.has(SINK_LOG):
            self._folder.move(SINK_LOG, SINK_LOG, into=backup_dir)
        self._folder.create()

        self._changes.move(commit.file("pending"), commit.file("json"))
        for old_commit_file in self._changes.glob("latest/*.json")[:-1]:
            self._changes.move(old_commit_file, f"{commit.folder}/{old_commit_file}")

    def _latest(self) -> _CommitRecord:
        commit_files = self._changes.glob("latest/[0-9]*")
        if not commit_files:
            return _CommitRecord()
        commit = _CommitRecord(**json.loads(self._changes.read_text(commit_files[-1])))
        if commit_files[-1] == commit.file("pending"):
            self._move_into_place(commit)
        return commit


def partition_folder(partition_values: Mapping[str, object]) -> str:
    """Return the Hive-style relative path that Spark uses for these partition values."""

    def escape_value(value: object) -> str:
        return (
            _NULL_PARTITION
            if value in (None, "")
            else _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        )

    return "/".join(
        f"{name}={escape_value(value)}" for name, value in partition_values.items()
    )


def read_partitions(
    spark: SparkSession, path: str, partition_dirs: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories, skipping missing ones, without listing the rest of the table."""
    existing_dirs = filter(Folder(spark, path).has, partition_dirs)
    if not (paths := [escape_glob_path(f"{path}/{name}") for name in existing_dirs]):
        return create_empty_df(spark, schema)
    # By default Spark starts one listing task per directory.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    return df.select(*schema.fieldNames())


def _cast_to_strings(df: DataFrame) -> DataFrame:
    return df.select(*[col(name).cast("string") for name in df.columns])


def _parse_sequence_number(name: str) -> int:
    return int(re.search(r"\d+", name)[0])
