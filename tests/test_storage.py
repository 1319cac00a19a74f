"""Tests for materializing intermediate results in shared cluster storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ordermill import storage
from ordermill.errors import SettingsError


def create_mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.fixture
def outside_any_scope():
    token = storage._scratch_folder.set(None)
    yield
    storage._scratch_folder.reset(token)


def test_scratch_path_is_under_checkpoint_dir(outside_any_scope):
    session = create_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_scratch_path(session, "x").startswith(
        "hdfs:///shared/ordermill-x-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(outside_any_scope):
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(create_mock_cluster_session({}), "x")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = storage.materialize(spark.range(3), "outer")
    with storage.scratch_scope(spark):
        inner_df = storage.materialize(spark.range(3), "inner")
        inner_file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_ensure_materialized_reuses_materialized_dataframe(spark):
    materialized = storage.ensure_materialized(spark.range(3), "first")
    assert materialized.inputFiles()
    assert storage.ensure_materialized(materialized, "again") is materialized
    assert (
        storage.ensure_materialized(materialized.filter("id > 0"), "part").inputFiles()
        != materialized.inputFiles()
    )


def test_text_file_round_trip(spark, tmp_path):
    path = str(tmp_path / "new" / "note.txt")
    assert storage.read_text_file(spark, path) is None
    storage.write_text_file(spark, path, "first")
    storage.write_text_file(spark, path, "zweite Größe")
    assert storage.read_text_file(spark, path) == "zweite Größe"
