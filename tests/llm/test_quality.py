import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tests.llm.builders import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from viewtally.llm import tables
from viewtally.llm.ordinal_regression import Features, OrdinalModel, TrainingSettings
from viewtally.llm.quality import grade_documents, train_quality_model
from viewtally.llm.queries import quality_classifier

# Synthetic marker words for grades 1, 3 and 5.
GRADE_MARKERS = {1: "dreadful", 3: "middling", 5: "splendid"}


def generate_rated_text(seed, grade, length=30):
    return f"{generate_text(seed, length, vocabulary=50)}{f' {GRADE_MARKERS[grade]}' * (length // 10)}"


def make_ratings_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), grade=pa.int32())


@pytest.fixture(scope="module")
def rated(spark):
    ratings = [
        (doc_id, random.Random(doc_id).choice([1, 3, 5])) for doc_id in range(120)
    ]
    docs = [(doc_id, generate_rated_text(doc_id, grade)) for doc_id, grade in ratings]
    docs_df = make_documents_df(
        spark, [*docs, docs[0], (None, "no id"), (500, None), (501, "unrated")]
    )
    return with_conflicting_columns(docs_df), make_ratings_df(
        spark, [*ratings, ratings[1], (None, 9), (500, 9), (501, None), (999, 9)]
    )


def test_held_out_accuracy(spark, large_sample_dir):
    docs_df = tables.documents(spark, large_sample_dir)
    ratings_df = tables.ratings(spark, large_sample_dir)
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    model = train_quality_model(docs_df.filter(~is_held_out), ratings_df)
    graded_df = grade_documents(
        docs_df.filter(is_held_out), model, tables.CLEAN_GRADE
    ).join(ratings_df, "doc_id")
    metrics_df = graded_df.groupBy("grade").agg(
        avg(col("accepted").cast("int")), avg("expected_grade")
    )
    (
        (_, junk_pass_rate, junk_grade),
        (_, toxic_pass_rate, toxic_grade),
        (_, clean_pass_rate, clean_grade),
    ) = sorted(metrics_df.collect())
    assert junk_pass_rate < 0.05 and toxic_pass_rate < 0.2 and clean_pass_rate > 0.99
    assert junk_grade < 0.4 < 0.7 < toxic_grade < 1.3 < 1.9 < clean_grade


def test_query_grades_every_document(spark, sample_dir):
    rows = quality_classifier(spark, sample_dir).collect()
    assert len(rows) == tables.documents(spark, sample_dir).count()
    assert all(
        row.accepted == (row.tail_probability >= 0.5) and 0 <= row.expected_grade <= 2
        for row in rows
    )


def test_fit_recovers_true_model():
    rng = np.random.default_rng(0)
    scores = np.array([2.0, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    feature_ids = rng.integers(0, 3, 6000)
    grades = np.searchsorted(thresholds, scores[feature_ids] + rng.logistic(size=6000))
    features = Features(np.ones(6000, int), feature_ids, np.ones(6000))
    model = OrdinalModel.fit(
        features, grades, TrainingSettings(learning_rate=2, shift_rate=0.5)
    )
    true_tail_probs = 1 / (1 + np.exp(thresholds - scores[feature_ids, None]))
    assert np.diff(model.thresholds) == pytest.approx(np.diff(thresholds), abs=0.2)
    assert (
        np.abs(model.tail_probabilities(features)[:, 1:] - true_tail_probs).mean()
        < 0.03
    )


def test_fit_is_robust_to_batch_order():
    rng = np.random.default_rng(1)
    feature_ids = rng.integers(0, 2, 4000)
    grades = np.searchsorted(
        [-1.0, 1.0], 3 * feature_ids - 1.5 + rng.logistic(size=4000)
    )
    features = Features(np.ones(4000, int), feature_ids, np.full(4000, 0.1))
    tail_probs = [
        OrdinalModel.fit(
            features, grades, TrainingSettings(seed=seed)
        ).tail_probabilities(features)
        for seed in range(4)
    ]
    assert np.ptp(tail_probs, axis=0).max() < 0.05


def test_edge_case_rows(spark, rated):
    model = train_quality_model(*rated)
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    top_grade_row = (None, generate_rated_text(1000, 5))
    rows = [
        (1, None),
        (2, " \n"),
        (3, generate_rated_text(1001, 1)),
        (4, generate_rated_text(1002, 3, 200_000)),
        top_grade_row,
        top_grade_row,
    ]
    graded = grade_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), model, min_grade=3
    ).collect()
    assert [round(row.expected_grade) for row in graded] == [1, 1, 1, 3, 5, 5]
    assert [row.accepted for row in graded] == [False, False, False, True, True, True]
    assert preserves_conflicting_columns(graded)
    assert (
        grade_documents(make_documents_df(spark, rows[:1]), model, 3, min_probability=0)
        .first()
        .accepted
    )
    assert grade_documents(make_documents_df(spark, []), model, 3).collect() == []


@pytest.mark.parametrize("bounds", [{"max_rows": 20}, {"max_entries": 1500}])
def test_training_sample_respects_size_limits(rated, monkeypatch, bounds):
    monkeypatch.setattr(
        OrdinalModel, "fit", lambda features, grades, training: features
    )
    sample = train_quality_model(*rated, **bounds)
    assert 10 < len(sample.counts) <= bounds.get("max_rows", 120)
    assert len(sample.columns) <= bounds.get("max_entries", len(sample.columns))


@pytest.mark.parametrize(
    "given, expected", [([], (None, None, True)), ([(1, 2)], (2.0, 0.0, False))]
)
def test_insufficient_training_data(spark, given, expected):
    docs_df = make_documents_df(spark, [(1, "some words")])
    model = train_quality_model(docs_df, make_ratings_df(spark, given))
    assert grade_documents(docs_df, model, min_grade=3).first()[2:] == expected
