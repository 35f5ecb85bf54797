"""Reports on trade server clock offsets and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.datasets import CLOCK_POLLS
from tradelake.operators import clock
from tradelake.sources.feed import Feed


def clock_offset_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a server UTC offset sample and its status for each poll with a new tick."""
    return clock.offset_samples(Feed(spark, data_dir).current(CLOCK_POLLS))


def calibrate_server_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset or failure reason for each calibration attempt."""
    return clock.calibrate(Feed(spark, data_dir).current(CLOCK_POLLS)).drop(
        "last_sample"
    )


def clock_offset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a server's calibrated offset, with the detection time and the old and new values."""
    return clock.offset_changes(
        clock.calibrate(Feed(spark, data_dir).current(CLOCK_POLLS))
    )


def normalize_tick_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live ticks, with a corrected UTC timestamp where their calibration attempt succeeded."""
    polls = Feed(spark, data_dir).current(CLOCK_POLLS)
    ticks = clock.normalize_ticks(polls, clock.calibrate(polls))
    return ticks.select(
        "poll_seq",
        "server",
        "symbol",
        "raw_time",
        "time_utc",
        "offset_seconds",
        "clock_status",
    )
