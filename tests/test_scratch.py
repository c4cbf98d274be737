from pathlib import Path
from unittest import mock

import pytest
from opstally.scratch import materialize, get_shared_folder
from opstally.session import session_settings


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = master
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def test_local_session_reuses_fallback_folder_without_setting_checkpoint_dir():
    local_spark = mock.Mock()
    local_spark.sparkContext.master = "local[2]"
    local_spark.conf.get.return_value = (
        local_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    assert get_shared_folder(local_spark).path == get_shared_folder(local_spark).path
    local_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "some.flag": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("some.flag", None) is None
