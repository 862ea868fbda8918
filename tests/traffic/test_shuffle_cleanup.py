"""Tests for shuffle file cleanup when jobs run concurrently in one Spark session."""

from threading import Event

from matinee.session import run_concurrently
from matinee.sources.scratch import SHUFFLE_CLEANUP_SETTING, temporary_tables


def test_shuffle_cleanup_stays_enabled_until_last_job_finishes(spark):
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    def short_job() -> None:
        with temporary_tables(spark):
            first_started.set()
            assert second_started.wait(60)
        first_finished.set()

    def long_job() -> str | None:
        assert first_started.wait(60)
        with temporary_tables(spark):
            second_started.set()
            assert first_finished.wait(60)
            return spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)

    assert run_concurrently(spark, short_job, long_job) == [None, "true"]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
