"""Tests for Spark session configuration, checkpoint directories and default output paths."""

from unittest.mock import Mock

import pytest

from gapscope import session
from gapscope.session import build_session, get_checkpoint_dir
from gapscope.sources.storage import Folder


def test_default_output_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (Folder.for_output(spark, None).path for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir") in first_path


def test_cluster_session_does_not_fall_back_to_local_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master, is_local",
    [("local[2]", True), ("local-cluster[2,1,512]", False), (None, False)],
)
def test_local_defaults_apply_only_in_local_mode(monkeypatch, master, is_local):
    monkeypatch.setattr(session, "SparkSession", Mock())
    build_session(master)
    spark_conf = session.SparkSession.builder.appName().config.call_args.kwargs["map"]
    assert (session.LOCAL_DEFAULTS.items() <= spark_conf.items()) == is_local
