from unittest.mock import Mock

import pytest

from millrace import SettingError, configure
from millrace.session import cached_coalesced, get_shared_dir, new_work_dir


def make_fake_session(master, conf):
    """Return a mock SparkSession with no checkpoint directory set."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(SettingError):
            get_shared_dir(make_fake_session(master, {}))


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_configure_applies_required_settings_and_preserves_user_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.shuffle.partitions", 3)
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"


def test_only_small_partitions_are_coalesced(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr("md5(string(id))")
    for partition_bytes, expected_partitions in ((10**6, 1), (100, 4)):
        with cached_coalesced(df, partition_bytes) as cached_df:
            assert cached_df.rdd.getNumPartitions() == expected_partitions
