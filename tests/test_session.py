"""Session preparation keeps the user's own settings."""

from tidemark.plans import log_views
from tidemark.session import SKEW_JOIN_KEY, checkpoint_dir, prepare_session


def test_prepare_session_keeps_explicit_settings(spark, sf0001):
    spark.conf.set(SKEW_JOIN_KEY, "false")
    try:
        log_views.latest_per_key(spark, sf0001)
        assert spark.conf.get(SKEW_JOIN_KEY) == "false"
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.unset(SKEW_JOIN_KEY)
    prepare_session(spark)
    assert spark.conf.get(SKEW_JOIN_KEY) == "true"


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
