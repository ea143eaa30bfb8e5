"""Test the Spark session settings used by jobs."""

import pytest

from tillstream.session import BATCH_BYTES_SETTING, max_batch_bytes, default_settings


@pytest.mark.parametrize(
    ("text", "size"), [("512", 512), ("2k", 2_048), ("3GB", 3 * 2**30)]
)
def test_batch_size_accepts_unit_suffixes(spark, configure, text, size):
    configure(BATCH_BYTES_SETTING, text)
    assert max_batch_bytes(spark) == size


def test_session_uses_planning_defaults_unless_overridden(spark):
    assert spark.conf.get("spark.sql.artifact.isolation.enabled") == "false"
    assert spark.conf.get("spark.sql.codegen.cache.maxEntries") == "5000"


def test_invalid_batch_size_raises_value_error(spark, configure):
    configure(BATCH_BYTES_SETTING, "plenty")
    with pytest.raises(ValueError, match="plenty"):
        max_batch_bytes(spark)


def test_default_settings_preserve_overrides_and_are_unset_on_exit(spark, configure):
    configure("example.chosen", "own")
    with default_settings(
        spark, {"example.chosen": "default", "example.open": "default"}
    ):
        assert spark.conf.get("example.chosen") == "own"
        assert spark.conf.get("example.open") == "default"
    assert spark.conf.get("example.open", None) is None
