"""Directory operations on any Hadoop-compatible file system. Existing data is never deleted or overwritten."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory on HDFS, an object store or local disk. Names are relative paths; an empty name is its root."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(str(path))
        self._file_system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``hdfs`` or ``file``."""
        return self._file_system.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme even if the original path omitted it."""
        return self._file_system.makeQualified(self._root).toUri().toASCIIString()

    def is_a_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._file_system.isFile(self._root)

    def create(self, name: str = "") -> None:
        """Create the directory or a subdirectory if it does not exist, including missing parents."""
        self._file_system.mkdirs(self._child(name))

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._file_system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching ``pattern``, each with the same depth as the pattern."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def walk(self, depth: int, name: str = "") -> Iterator[str]:
        """Yield the non-hidden files and directories at ``depth``, listing one directory at a time."""
        if not depth:
            yield name
            return
        for child in self._file_system.listStatus(self._child(name)):
            if not (child_name := child.getPath().getName()).startswith(("_", ".")):
                yield from self.walk(depth - 1, f"{name}/{child_name}".lstrip("/"))

    def move(self, name: str, new_name: str, into: "Folder | None" = None) -> None:
        """Atomically rename a file or directory, optionally ``into`` another folder. The target must not exist."""
        target = (into or self)._child(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(target.toString())
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._child(name), target):
            raise OSError(
                f"Could not rename {self._child(name).toString()} to {target.toString()}"
            )

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = _temp_name()
        stream = self._file_system.create(self._child(temp_file), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_file, name)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 text file atomically."""
        self.publish_bytes(name, text.encode())

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it on exit."""
        temp_dir = self._child(f"scratch-{uuid.uuid4().hex}")
        self._file_system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._file_system.delete(temp_dir, True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root


class BatchFolderSink:
    """An idempotent, append-only ``foreachBatch`` sink that writes one Parquet directory per micro-batch.

    Spark retries a batch that it failed to commit. If the batch's directory already exists, the
    retry writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = Folder(spark, path)
        self._folder.create()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it has already been written."""
        if self._folder.has(f"batch_id={batch_id}"):
            # Force evaluation: a stateful query commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        staging_dir = _temp_name()
        df.write.parquet(f"{self._path}/{staging_dir}")
        self._folder.move(staging_dir, f"batch_id={batch_id}")

    def count(self) -> int:
        """Return the number of batches written."""
        return len(self._folder.glob("batch_id=*"))

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` partition column."""
        return self._spark.read.schema(f"{self._schema}, batch_id bigint").parquet(
            self._path
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._spark.read.schema(self._schema).parquet(
            f"{self._path}/batch_id={batch_id}"
        )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str, streaming: bool = False
) -> DataFrame:
    """Read a Parquet file or directory as a batch or stream, treating ``path`` as a literal rather than a glob."""
    escaped_path = escape_glob_path(path)
    if streaming and Folder(spark, path).is_a_file():
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        parent, separator, name = escaped_path.rpartition("/")
        escaped_path = f"{parent}{separator}{{{name}}}"
    return (
        (spark.readStream if streaming else spark.read)
        .schema(schema)
        .parquet(escaped_path)
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", str(path).rstrip("/"))


def _temp_name() -> str:
    """Return a unique name for in-progress output. Spark readers ignore it because of the leading underscore."""
    return f"_draft-{uuid.uuid4().hex}"
