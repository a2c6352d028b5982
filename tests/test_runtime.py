"""Tests for the shared scratch directory and session configuration."""

from __future__ import annotations

from unittest import mock

import pytest

from pixelkin.runtime import default_settings, materialize, get_shared_dir


def mock_session_without_shared_dir(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(9), "numbers").inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_mode_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_shared_dir(master))


def test_local_mode_sets_checkpoint_dir_automatically():
    session = mock_session_without_shared_dir("local[8]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None
