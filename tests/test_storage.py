"""Tests for the shared directory, marker files and session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import get_file_mtimes
from tillhouse import storage
from tillhouse.session import with_settings


def mock_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    spark = mock_session("yarn", "hdfs:///shared/")
    assert storage.get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(mock_session(master))


def test_shared_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(storage.get_shared_dir(mock_session("local[4]"))).parent == tmp_path


def test_write_marker_overwrites_previous_content(spark, tmp_path):
    location = str(tmp_path / "new folder" / "marker.json")
    assert storage.read_marker(spark, location) is None
    for content in ({"step": 1, "note": "é" * 1000}, {"step": 2}):
        storage.write_marker(spark, location, content)
        assert storage.read_marker(spark, location) == content


def test_move_creates_parent_dirs_and_does_not_overwrite(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).write_text(name)
    storage.move(spark, str(tmp_path / "first"), str(tmp_path / "out [1]/a/file"))
    with pytest.raises(OSError, match="could not move"):
        storage.move(spark, str(tmp_path / "second"), str(tmp_path / "out [1]/a/file"))
    assert set(get_file_mtimes(tmp_path)) == {"second", "out [1]/a/file"}
    assert (tmp_path / "out [1]/a/file").read_text() == "first"
    assert storage.find(spark, str(tmp_path / "out [1]"), "*/f*") == ["a/file"]


def test_job_settings_do_not_leak_into_shared_session(spark):
    df = spark.range(10).repartition("id")
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    assert with_settings(df, overrides).rdd.getNumPartitions() == 3
    assert [spark.conf.get(key) for key in overrides] == ["8", "true"]


def test_explicit_settings_override_library_defaults(spark):
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
