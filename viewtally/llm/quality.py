"""Document quality scoring with an ordinal model, and selection by the probability of reaching a minimum grade.

The model is fitted on a bounded sample of the rated documents, with features computed in Spark. Documents are
then scored within their input partitions, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from viewtally.llm.arrays import to_binary_array, lengths_to_offsets
from viewtally.llm.frames import bounded_sample, broadcast_if_small, text_or_empty
from viewtally.llm.ordinal_regression import Features, OrdinalModel, TrainingSettings
from viewtally.llm.workers import Columns, with_computed_columns
from viewtally.workspace import staging

MAX_TRAINING_ROWS = 15_000
MAX_TRAINING_ENTRIES = 8_000_000

_FEATURE_ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])
_SAMPLE_PARTS = 8


def train_quality_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_entries: int = MAX_TRAINING_ENTRIES,
    settings: TrainingSettings = TrainingSettings(),
) -> OrdinalModel:
    """Train a model to predict the numeric ``grade`` from the full ``text``, joining the inputs on ``doc_id``.

    Sampling is hash-based, so it does not depend on partitioning. The sample is capped at ``max_rows`` ratings and
    ``max_entries`` feature entries (8 bytes each), regardless of text length.

    Ratings are excluded if they have a null id or grade, no matching document, or a text with no words. Identical
    ratings are deduplicated, while different ratings of the same document each count. Other columns are ignored.
    """

    def featurize(texts: pa.BinaryArray) -> Columns:
        counts, columns, values = Features.of(texts)
        entries = np.rec.fromarrays([columns, values], _FEATURE_ENTRY_DTYPE)
        return counts, to_binary_array(
            entries.view(np.uint8),
            lengths_to_offsets(counts) * _FEATURE_ENTRY_DTYPE.itemsize,
        )

    labels_df = ratings_df.select(
        "doc_id", col("grade").cast("double").alias("grade")
    ).dropna()
    sample_hash = xxhash64("doc_id", "grade")
    with staging(docs_df.sparkSession) as stage:
        matched_df = stage(
            labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi").distinct()
        )
        sample_df = stage(bounded_sample(matched_df, sample_hash, max_rows))
        texts_df = docs_df.select("doc_id", "text").join(
            broadcast_if_small(sample_df), "doc_id"
        )
        features_df = with_computed_columns(
            texts_df,
            text_or_empty().cast("binary"),
            featurize,
            "size int, entries binary",
        )
        examples_df = stage(
            features_df.select(
                xxhash64(sample_hash, "text").alias("draw"), "grade", "size", "entries"
            )
        )
        features, grades = _collect_training_sample(
            examples_df.filter(col("size") > 0), max_rows, max_entries
        )
    return OrdinalModel.fit(features, grades, settings)


def grade_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or higher, and an ``accepted`` flag.

    The ``min_probability`` threshold is inclusive. Null, empty and blank texts get the lowest grade with
    probability 1, and long texts are not truncated. A model trained on no ratings accepts every row and leaves both
    scores null. Rows are scored independently, so null ids and duplicate rows are allowed. Empty input gives empty
    output. Existing columns with the output names are replaced, and other columns pass through.
    """
    if not len(model.grades):
        null_score = lit(None).cast("double")
        return docs_df.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "accepted": lit(True),
            }
        )
    # The broadcast size is bounded: the model has at most one weight per hashed column.
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def grade_batch(texts: pa.BinaryArray) -> Columns:
        features = Features.of(texts)
        grades = broadcast_model.value.grades
        tail_probs = np.pad(
            broadcast_model.value.tail_probabilities(features), ((0, 0), (0, 1))
        )
        tail_probs[features.counts == 0, 1:] = 0
        min_grade_probs = tail_probs[:, np.searchsorted(grades, min_grade)]
        return (
            (tail_probs[:, :-1] - tail_probs[:, 1:]) @ grades,
            min_grade_probs,
            min_grade_probs >= min_probability,
        )

    schema = "expected_grade double, tail_probability double, accepted boolean"
    return with_computed_columns(
        docs_df, text_or_empty().cast("binary"), grade_batch, schema
    )


def _collect_training_sample(
    examples_df: DataFrame, max_rows: int, max_entries: int
) -> tuple[Features, np.ndarray]:
    """Collect the examples with the lowest sampling hashes (``draw``) that fit within both limits.

    Partitions are streamed to the driver to avoid holding a second copy of the sample in memory.
    """
    metadata = (
        examples_df.select("draw", "size", "grade")
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    offsets = lengths_to_offsets([example.size for example in metadata])
    offsets = offsets[offsets <= max_entries]
    metadata, entries = metadata[: len(offsets) - 1], np.empty(
        offsets[-1], _FEATURE_ENTRY_DTYPE
    )
    if metadata:
        slices_by_hash = {
            example.draw: slice(start, start + example.size)
            for example, start in zip(metadata, offsets)
        }
        sample_df = examples_df.filter(col("draw") <= metadata[-1].draw).dropDuplicates(
            ["draw"]
        )
        for row in sample_df.coalesce(_SAMPLE_PARTS).toLocalIterator():
            entries[slices_by_hash[row.draw]] = np.frombuffer(
                row.entries, _FEATURE_ENTRY_DTYPE
            )
    return Features(np.diff(offsets), entries["column"], entries["value"]), np.array(
        [example.grade for example in metadata]
    )
