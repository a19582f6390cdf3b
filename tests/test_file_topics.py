"""Tests for file-backed topic sources."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import make_arrow_table, record, make_topic_rows
from viewtally.operators.records import accepted
from viewtally.sources.topics import JsonLinesFolder, StoredTopic
from viewtally.streaming.running import drain


@pytest.mark.parametrize("streaming", [False, True])
def test_missing_path_raises_instead_of_returning_empty_topic(
    spark, tmp_path, streaming
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        StoredTopic(str(tmp_path / "nowhere")).read(spark, streaming)


def test_single_file_with_glob_characters_in_name_can_be_streamed(spark, tmp_path):
    for name in ("a,b [1].parquet", "a", "b 1.parquet"):
        pq.write_table(
            make_arrow_table("view_log", make_topic_rows(("00:00", record()))),
            tmp_path / name,
        )
    topic = StoredTopic(str(tmp_path / "a,b [1].parquet"))
    assert (
        topic.read(spark).count()
        == drain(topic.read(spark, streaming=True)).count()
        == 1
    )


def test_embedded_and_trailing_carriage_returns_are_treated_as_whitespace(
    spark, tmp_path
):
    (tmp_path / "sender.log").write_bytes(
        f"{record()}\r\n".replace(", ", ",\r").encode() * 2
    )
    assert accepted(JsonLinesFolder(str(tmp_path)).read(spark)).count() == 2
