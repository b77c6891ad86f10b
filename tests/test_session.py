"""Work folders come from the session's checkpoint directory."""

from __future__ import annotations

from daily_events.session import fresh_dir, scale_settings, work_root


def test_work_root_is_the_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-")


def test_scale_settings_enable_adaptive_execution():
    conf = scale_settings(1000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "1000"
