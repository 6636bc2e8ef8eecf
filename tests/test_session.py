"""Session helpers: the checkpoint root comes from the session, and each run
gets a folder of its own under it."""

from __future__ import annotations

from reviewlake import session


def test_checkpoint_root_is_the_sessions_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    root = session.checkpoint_root(spark)
    assert root.startswith(configured.rstrip("/")) or configured.rstrip("/") in root


def test_work_dirs_are_fresh_and_under_the_root(spark):
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a != b and a.startswith(session.checkpoint_root(spark).rstrip("/"))


def test_settings_carry_recommendations_and_overrides():
    options = session.settings(spark__sql__shuffle__partitions="7")
    assert options["spark.sql.adaptive.enabled"] == "true"
    assert options["spark.sql.shuffle.partitions"] == "7"
    assert options["spark.sql.session.timeZone"] == "UTC"
