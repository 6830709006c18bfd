"""Test that scratch folders use the checkpoint directory and a run deletes only its own."""

from pathlib import Path

import pytest

from linestate.session import default_settings
from linestate.sources.folders import Folder, OwnFolder
from linestate.sources.scratch import create_scratch_folder, scratch_scope


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(create_scratch_folder(spark, "test")).parent == Path(checkpoint_dir)


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    before = create_scratch_folder(spark, "test")
    with scratch_scope():
        inside = create_scratch_folder(spark, "test")
    after = create_scratch_folder(spark, "test")
    assert [Folder(spark, path).exists() for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_creating_owned_folder_fails_if_path_exists(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        OwnFolder.make(Folder(spark, str(tmp_path)), "theirs")


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "99",
        )
    assert spark.conf.get(unset_key, None) is None
