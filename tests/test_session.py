"""Session helpers: scratch folders under the shared checkpoint folder, and pinned settings."""

from __future__ import annotations

from logloom.session import checkpoint_root, configure, new_work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root + "/") and b.startswith(root + "/") and a != b


def test_configure_pins_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
