"""On-disk token ID storage: one Zstandard frame per document, a shared compression dictionary and an offset index.

Documents are compressed individually so that any of them can be fetched with a single range read. The dictionary,
trained on serialized ID arrays, improves compression of short documents. The directory layout is::

    frames/<shard>-<random>.zst   concatenated frames, sorted by ascending doc_id
    index/                        Parquet: doc_id, start, n_tokens, file, offset, length
    dictionary.zstd
    manifest.json                 dictionary and tokenizer hashes, token ID dtype; written last

Each task attempt writes its own file, and the index only references files from attempts that Spark committed. A
lost executor can therefore leave an orphaned file, but never an incorrect or duplicate document.
"""

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from viewtally.llm.arrays import (
    get_bytes_and_offsets,
    get_list_lengths,
    to_list_array,
    lengths_to_offsets,
)
from viewtally.llm.frames import bounded_sample, text_or_empty
from viewtally.llm.word_table import WordTable
from viewtally.llm.workers import Columns, map_blocks, map_partitions
from viewtally.sources.folders import Folder, read_parquet
from viewtally.workspace import staging

DICTIONARY_BYTES = 112 << 10
DICTIONARY_SAMPLE = 2000
SHORT_TEXT_BYTES = 8192

_LEVEL = 3
_BLOCK_BYTES = 8 << 20
_WORDS_AT_ONCE = 512
_CACHED_WORDS = 1_000_000
_CACHED_WORD_BYTES = 32
_INDEX = "doc_id long, start long, n_tokens long, file string, offset long, length long"


class CorruptStoreError(RuntimeError):
    """Raised when the dictionary does not match the one used to compress the frames."""


class TokenStore:
    """A token store at ``path``, which must be accessible to executors through a PyArrow filesystem."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path)
        self._folder = Folder(spark, path)
        self._frames = Folder(spark, f"{path}/frames")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        sample_size: int = DICTIONARY_SAMPLE,
    ) -> None:
        """Tokenize each ``text``, append ``end_id`` and write the token IDs. Never overwrites an existing store.

        The tokenizer adds no special tokens and treats special token strings in the input as plain text. The
        dictionary is trained on the short texts in a sample of at most ``sample_size`` documents.

        A null or empty text is stored as just ``end_id``, and a long text is stored untruncated in one frame. Null
        document IDs sort first. Duplicate rows and rows that share an ID are all stored, ordered by text hash. Empty
        input produces an empty store. Other columns are ignored.
        """
        if self._folder.has("dictionary.zstd"):
            raise FileExistsError(f"There is already a token store in {self._path}")
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        serializer = _Serializer(definition, end_id)
        texts = docs.select(
            text_or_empty().cast("binary").alias("text"),
            col("doc_id").cast("long").alias("doc_id"),
        )
        sample = bounded_sample(texts, xxhash64("doc_id", "text"), sample_size)
        short_texts = (
            sample.filter(length("text") <= SHORT_TEXT_BYTES)
            .toArrow()["text"]
            .combine_chunks()
        )
        dictionary = _train_dictionary(serializer.serialize(short_texts))
        self._frames.create()
        self._folder.publish_bytes("dictionary.zstd", dictionary)

        sort_keys = col("doc_id"), xxhash64("text")
        broadcast_config = self._spark.sparkContext.broadcast(
            (definition, end_id, dictionary)
        )
        sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        with staging(self._spark) as scratch:
            write_shard = partial(_write_shard, self._frames.uri, broadcast_config)
            index_df = scratch(
                map_partitions(sorted_df, write_shard, _INDEX, _BLOCK_BYTES)
            )
            self._with_global_start(index_df).write.parquet(f"{self._path}/index")
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
            "id_type": serializer.id_type.str,
            "end_id": end_id,
        }
        self._folder.publish_text("manifest.json", json.dumps(manifest, indent=2))

    def index(self) -> DataFrame:
        """Return each document's frame location, ``n_tokens`` and ``start`` (its global token offset)."""
        return read_parquet(self._spark, f"{self._path}/index", _INDEX)

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``token_ids``, reading only frames whose index rows match ``condition``."""
        return self._read(condition, "token_ids array<int>", lambda ids: ids)

    def read_packed(self, condition: Column | None = None) -> DataFrame:
        """Like ``read``, but return ``packed_ids``: little-endian uint32 bytes, the format that trainers memory-map."""

        def pack(ids: pa.ListArray) -> list[bytes]:
            values = ids.flatten().to_numpy().astype("<u4")
            return [
                values[start:end].tobytes()
                for start, end in pairwise(lengths_to_offsets(get_list_lengths(ids)))
            ]

        return self._read(condition, "packed_ids binary", pack)

    def _read(
        self,
        condition: Column | None,
        field: str,
        convert: Callable[[pa.ListArray], pa.Array | list],
    ) -> DataFrame:
        manifest = json.loads(self._folder.read_text("manifest.json"))
        dictionary = self._folder.read_bytes("dictionary.zstd")
        frames_uri = self._frames.uri
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise CorruptStoreError(
                f"The dictionary in {self._path} does not have the hash that its manifest names"
            )

        def read_block(
            lengths: pa.Array,
            offsets: pa.Array,
            files: pa.Array,
            *passthrough_cols: pa.Array,
        ) -> Columns:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            frames = _read_frames(
                frames_uri,
                files.to_numpy(zero_copy_only=False),
                offsets.to_numpy(),
                lengths.to_numpy(),
            )
            ids = _deserialize_token_ids(
                [decompressor.decompress(frame) for frame in frames],
                np.dtype(manifest["id_type"]),
            )
            return [*passthrough_cols, convert(ids)]

        index_df = self.index() if condition is None else self.index().filter(condition)
        frame_locations = index_df.select("length", "offset", "file", "doc_id", "start")
        return map_blocks(
            frame_locations, read_block, f"doc_id long, start long, {field}"
        )

    def _with_global_start(self, index_df: DataFrame) -> DataFrame:
        """Offset ``start`` by the token count of all preceding shards. Collects one row per shard to the driver."""
        totals = sorted(index_df.groupBy("file").agg(F.sum("n_tokens")).collect())
        offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
        shards = {
            "file": pa.array([row.file for row in totals], pa.string()),
            "earlier": pa.array(offsets, pa.int64()),
        }
        joined_df = index_df.join(self._spark.createDataFrame(pa.table(shards)), "file")
        return joined_df.withColumn("start", col("start") + col("earlier")).select(
            *index_df.columns
        )


class _Serializer:
    """Tokenizes texts and serializes the IDs as uint16, or as uint32 if any ID needs it."""

    def __init__(self, definition: str, end_id: int):
        # Each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self.id_type = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._known_words: dict[bytes, bytes] = {}

    def serialize(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the serialized token IDs of each text, with ``end_id`` appended."""
        if not self._encodes_words_apart():
            return [
                ids + self._end for ids in self._encode(texts.to_pylist(), at_once=1)
            ]
        table = WordTable.of(texts)
        ids = table.spread(
            _deserialize_token_ids(
                self._word_ids(table.words.to_numpy(zero_copy_only=False)), self.id_type
            )
        )
        values = ids.flatten().to_numpy()
        return [
            values[start:end].tobytes() + self._end
            for start, end in pairwise(ids.offsets.to_numpy())
        ]

    def _encodes_words_apart(self) -> bool:
        """Return whether the tokenizer's only preprocessing is the standard byte-level regex split."""
        pre_tok = self._tokenizer.pre_tokenizer
        is_standard = (
            isinstance(pre_tok, pre_tokenizers.ByteLevel)
            and pre_tok.use_regex
            and not pre_tok.add_prefix_space
        )
        only_special = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return is_standard and only_special and self._tokenizer.normalizer is None

    def _word_ids(self, words: np.ndarray) -> list[bytes]:
        word_ids = list(map(self._known_words.get, words))
        cache_misses = [idx for idx, ids in enumerate(word_ids) if ids is None]
        for idx, word, ids in zip(
            cache_misses,
            words[cache_misses],
            self._encode(words[cache_misses], _WORDS_AT_ONCE),
        ):
            word_ids[idx] = ids
            if (
                len(self._known_words) < _CACHED_WORDS
                and len(word) <= _CACHED_WORD_BYTES
            ):
                self._known_words[word] = ids
        return word_ids

    def _encode(self, texts: Sequence[bytes], at_once: int) -> Iterator[bytes]:
        for start in range(0, len(texts), at_once):
            decoded = [
                text.decode(errors="replace") for text in texts[start : start + at_once]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.id_type).tobytes()


@lru_cache(maxsize=1)
def _get_worker_serializer(definition: str, end_id: int) -> _Serializer:
    """Return one serializer per Python worker, so that its word cache is reused across tasks."""
    return _Serializer(definition, end_id)


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on; fall back to a raw content dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _write_shard(
    folder: str, shared: Broadcast, blocks: Iterator[list[pa.Array]]
) -> Iterator[Columns]:
    """Write one partition's frames to a new file and yield their index rows, with ``start`` relative to that file."""
    if (first_block := next(blocks, None)) is None:
        return
    definition, end_id, dictionary = shared.value
    serializer = _get_worker_serializer(definition, end_id)
    compressor = zstandard.ZstdCompressor(
        _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    file_system, root = FileSystem.from_uri(folder)
    file_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.zst"
    tokens_written = 0
    with file_system.open_output_stream(
        f"{root}/{file_name}", compression=None
    ) as file:
        for texts, doc_ids in chain([first_block], blocks):
            serialized = serializer.serialize(texts)
            frames = [compressor.compress(ids) for ids in serialized]
            n_tokens = (
                np.array([len(ids) for ids in serialized])
                // serializer.id_type.itemsize
            )
            lengths = np.array([len(frame) for frame in frames])
            starts, offsets = tokens_written + lengths_to_offsets(
                n_tokens
            ), file.tell() + lengths_to_offsets(lengths)
            file.write(b"".join(frames))
            tokens_written = starts[-1]
            yield doc_ids, starts[:-1], n_tokens, [file_name] * len(frames), offsets[
                :-1
            ], lengths


def _read_frames(
    folder: str, files: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[memoryview]:
    """Yield the requested frames, coalescing contiguous frames into a single range read."""
    file_system, root = FileSystem.from_uri(folder)
    is_new_range = (files[1:] != files[:-1]) | (
        offsets[1:] != offsets[:-1] + lengths[:-1]
    )
    for start_idx, end_idx in pairwise(
        [0, *np.flatnonzero(is_new_range) + 1, len(files)]
    ):
        bounds = lengths_to_offsets(lengths[start_idx:end_idx])
        with file_system.open_input_file(f"{root}/{files[start_idx]}") as file:
            content = memoryview(file.read_at(bounds[-1], offsets[start_idx]))
        yield from (content[start:end] for start, end in pairwise(bounds))


def _deserialize_token_ids(serialized: list[bytes], id_type: np.dtype) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(pa.array(serialized, pa.large_binary()))
    return to_list_array(np.diff(offsets) // id_type.itemsize, data.view(id_type))
