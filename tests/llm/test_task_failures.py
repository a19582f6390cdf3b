"""Tests that results are unchanged when a partially completed task fails and is retried."""

from functools import partial

import pytest
from pyspark import TaskContext

from tests.llm import brute_force
from tests.llm.builders import make_documents_df, generate_text
from viewtally.llm import substring_dedup, token_store, workers
from viewtally.llm.token_store import TokenStore


@pytest.fixture
def unreliable_tasks(monkeypatch, tmp_path):
    """Fail the first attempt of each map_partitions task after it has produced its rows."""
    failure_marker = tmp_path / "a task failed"
    map_partitions = workers.map_partitions

    def fail_first_attempt(func, batches):
        yield from func(batches)
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("a failure that is made up for the test")

    def flaky_map_partitions(df, func, *args):
        return map_partitions(df, partial(fail_first_attempt, func), *args)

    for module in (workers, token_store):
        monkeypatch.setattr(module, "map_partitions", flaky_map_partitions)
    yield
    assert failure_marker.exists()


def test_token_store_ignores_files_from_failed_attempts(
    spark, unreliable_tasks, tokenizer_file, tmp_path
):
    store = TokenStore(spark, tmp_path / "store")
    store.write(
        make_documents_df(spark, [(doc_id, "the") for doc_id in range(50)]),
        tokenizer_file,
        end_id=0,
    )
    assert sorted(row[:2] for row in store.read().collect()) == [
        (doc_id, 2 * doc_id) for doc_id in range(50)
    ]
    assert (
        len(list((tmp_path / "store" / "frames").iterdir()))
        > store.index().select("file").distinct().count()
    )


def test_passages_from_retried_tasks_are_not_treated_as_duplicates(
    spark, unreliable_tasks
):
    texts = [
        f"{generate_text(seed, 60)} {generate_text(0, 30 + seed)} {generate_text(100 + seed, 60)}"
        for seed in range(1, 10)
    ]
    cleaned = substring_dedup.remove_repeats(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert [
        row.text.split() for row in sorted(cleaned)
    ] == brute_force.remove_duplicate_substrings(texts, 35)
