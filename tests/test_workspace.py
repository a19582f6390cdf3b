from pathlib import Path
from unittest.mock import Mock

import pytest

from viewtally.session import session_settings
from viewtally.workspace import make_unique_path, get_checkpoint_dir, staged, staging


def make_mock_session(master: str, checkpoint_dir: str | None = None) -> Mock:
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert make_unique_path(spark, "run").startswith(
        checkpoint_dir
    ) and make_unique_path(spark, "run") != make_unique_path(spark, "run")
    assert all(checkpoint_dir in file for file in staged(spark.range(3)).inputFiles())


def test_staging_cleans_up_only_its_own_tables_after_failure(spark):
    unrelated_df = staged(spark.range(2))
    initial_paths = set(Path(get_checkpoint_dir(spark)).iterdir())
    with pytest.raises(KeyError), staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3
        raise KeyError
    assert (
        set(Path(get_checkpoint_dir(spark)).iterdir()) == initial_paths
        and unrelated_df.count() == 2
    )


def test_configured_checkpoint_dir_is_set_on_spark_context():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_checkpoint_dir(make_mock_session("local[2]")).startswith(str(tmp_path))


def test_session_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
