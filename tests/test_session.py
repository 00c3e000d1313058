from unittest.mock import patch

from pyspark.sql import SparkSession

from fieldmetrics.session import build_session
from tests.sessions import session_setting

SKEW_JOIN_CONF_KEY = "spark.sql.adaptive.skewJoin.enabled"


def test_explicit_settings_override_tuning_defaults(spark):
    existing_session = spark.newSession()
    existing_session.conf.set(SKEW_JOIN_CONF_KEY, "false")
    with patch.object(
        SparkSession.Builder, "getOrCreate", return_value=existing_session
    ):
        tuned_session = build_session()
    assert tuned_session.conf.get(SKEW_JOIN_CONF_KEY) == "false"
    assert (
        tuned_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    )


def test_session_setting_restores_conf_on_exit(spark):
    original_conf = spark.conf.getAll
    with session_setting(spark, SKEW_JOIN_CONF_KEY, "false"), session_setting(
        spark, "spark.sql.shuffle.partitions", "3"
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
