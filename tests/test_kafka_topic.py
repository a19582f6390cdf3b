"""Tests for Kafka reader and writer options, using a mocked connector and a dummy broker address."""

from argparse import ArgumentParser
from unittest.mock import Mock

import pytest

from tests.builders import utc_datetime, record
from tests.comparison import collect_sorted_rows
from viewtally.cli import options
from viewtally.sources import tables
from viewtally.sources.topics import KafkaTopic


def test_reads_from_earliest_offset_with_stored_topic_columns(spark, topic):
    topic.send(record())
    stored_df = tables.messages(spark, topic.data_dir)
    mock_spark = Mock(sparkContext=Mock(defaultParallelism=64))
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = stored_df.toDF(
        "partition", "offset", "timestamp", "key", "value"
    )

    messages = KafkaTopic("broker.invalid:9092").read(mock_spark, streaming=True)

    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "view_log",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "minPartitions": "64",
    }
    assert messages.columns == stored_df.columns
    assert collect_sorted_rows(messages) == [
        (0, 0, utc_datetime("00:00"), None, record().encode())
    ]


def test_reader_options_include_batch_limit_and_extra_options():
    topic = KafkaTopic("broker.invalid", max_messages_per_batch=5, options={"a": "b"})
    assert (
        topic.reader_options(1).items()
        >= {"maxOffsetsPerTrigger": "5", "a": "b"}.items()
    )


@pytest.mark.parametrize(
    ("flags", "fails"), [([], "true"), (["--allow-data-loss"], "false")]
)
def test_fails_on_data_loss_unless_allowed_by_cli_flag(flags, fails):
    options.source(parser := ArgumentParser())
    topic = options.get_topic(
        parser.parse_args(["--brokers", "broker.invalid:9092", *flags])
    )
    assert topic.reader_options(1)["failOnDataLoss"] == fails


def test_messages_are_published_to_configured_topic():
    mock_messages = Mock()
    KafkaTopic("broker.invalid:9092", "replayed").publish(mock_messages)
    mock_options = mock_messages.select.return_value.write.format.return_value.options
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "replayed",
    }
