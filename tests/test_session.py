"""Tests for Spark session configuration and scratch storage."""

import pytest

from tillroll import scratch
from tillroll.session import (
    SHUFFLE_PARTITIONS,
    session_defaults,
    tune_shuffle_partitions,
)
from tillroll.sources.filesystem import Folder


@pytest.fixture
def session(spark):
    """Return an isolated session with the shuffle partition count unset."""
    isolated_session = spark.newSession()
    isolated_session.conf.unset(SHUFFLE_PARTITIONS)
    return isolated_session


@pytest.mark.parametrize(("terabytes", "width"), [(1, "16384"), (100, "100000")])
def test_shuffle_partitions_scale_with_input_size(session, terabytes, width):
    tune_shuffle_partitions(session, terabytes * 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS) == width


def test_explicit_session_settings_are_not_overridden(session):
    session.conf.set(SHUFFLE_PARTITIONS, "5")
    tune_shuffle_partitions(session, 2**40)
    with session_defaults(
        session, {SHUFFLE_PARTITIONS: "9", "spark.tillroll.trial": "on"}
    ):
        assert session.conf.get("spark.tillroll.trial") == "on"
    assert session.conf.get(SHUFFLE_PARTITIONS) == "5"
    assert session.conf.get("spark.tillroll.trial", None) is None


def test_input_size_supports_directories_and_globs(spark, tmp_path):
    (tmp_path / "day-1").mkdir()
    (tmp_path / "day-1" / "orders").write_text("abc")
    (tmp_path / "day-2").write_text("de")
    sizes = [
        Folder(spark, f"{tmp_path}/{name}").size()
        for name in ("day-1", "day-*", "absent")
    ]
    assert sizes == [3, 5, 0]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(session, tmp_path):
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = scratch.materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in name for name in files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "numbers")
