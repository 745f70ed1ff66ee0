import pytest

from reelcast.llm.steps import STEP_SETTINGS, as_step, stored

RELEASE, BATCH_BYTES = STEP_SETTINGS


def test_restores_session_config_after_last_overlapping_step_exits(spark):
    original_conf = spark.conf.getAll
    first_step = as_step(spark)
    second_step = as_step(spark)
    first_step.__enter__()
    with second_step:
        first_step.__exit__(None, None, None)
        assert {key: spark.conf.get(key) for key in STEP_SETTINGS} == STEP_SETTINGS
    with pytest.raises(Exception, match="broken"):
        stored(spark.range(1).selectExpr("string(raise_error('broken')) AS text"))
    assert spark.conf.getAll == original_conf


def test_preserves_explicit_session_config(spark):
    spark.conf.set(RELEASE, "false")
    try:
        with as_step(spark):
            assert (spark.conf.get(RELEASE), spark.conf.get(BATCH_BYTES)) == (
                "false",
                STEP_SETTINGS[BATCH_BYTES],
            )
        assert spark.conf.get(RELEASE, None) == "false"
    finally:
        spark.conf.unset(RELEASE)
