"""Where jobs write: the workspace comes from the session's settings."""

from tidyline.session import WORKSPACE_CONF, catalog_location, fresh_path, workspace


def test_workspace_setting_wins_and_runs_get_new_folders(spark):
    base = workspace(spark)
    assert base == spark.conf.get(WORKSPACE_CONF)
    first, second = fresh_path(spark, "refined", "genre"), fresh_path(spark, "refined", "genre")
    assert first != second and first.startswith(base + "/refined/genre/")
    assert catalog_location(spark, "refined") == base + "/catalog/refined.db"


def test_checkpoint_folder_is_the_fallback(spark):
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    saved = spark.conf.get(WORKSPACE_CONF)
    try:
        spark.conf.unset(WORKSPACE_CONF)
        assert workspace(spark) == shared.rstrip("/") + "/tidyline"
    finally:
        spark.conf.set(WORKSPACE_CONF, saved)
