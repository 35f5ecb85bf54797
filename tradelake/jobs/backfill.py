"""Backfill gaps in a bar store with late-arriving bars from the feed that earlier updates missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tradelake.datasets import RATES, SERIES_KEYS
from tradelake.functions.times import epoch_micros
from tradelake.operators.dedup import keep_latest
from tradelake.operators.gaps import join_within_gaps, find_gaps, repair_progress
from tradelake.operators.series import series_names
from tradelake.operators.validation import report_invalid_rows
from tradelake.sources.feed import Feed
from tradelake.sources.files import get_sidecar_path, export
from tradelake.sources.paths import PathName
from tradelake.sources.store import Store
from tradelake.staging import materialize


def backfill_gaps(feed: Feed, store: Store, path: PathName) -> DataFrame:
    """Insert the feed's bars that fall within the store's gaps, and export each gap's repair status.

    Existing bars are unchanged and new ones are added atomically, so an interrupted run is safe to retry. Series
    with an unknown interval are skipped and listed in a ``<name>.skipped`` sidecar next to the export.
    """
    table = store.table(RATES.name)
    timeframes = feed.timeframes()
    skipped_series = series_names(table.newest_times(SERIES_KEYS), timeframes).filter(
        isnull("granularity_seconds")
    )
    report_invalid_rows(
        skipped_series.select("series_name"),
        "series of unknown interval",
        path=get_sidecar_path(path, "skipped"),
    )

    interval = timeframes.seconds()
    gaps = materialize(find_gaps(table.read(), interval))
    backfill_bars = join_within_gaps(
        feed.read_checked(RATES), epoch_micros("time"), gaps, interval
    ).drop("gap_start")
    table.upsert(keep_latest(backfill_bars, RATES.key), RATES.key)
    return export(repair_progress(gaps, table.read(), interval), path)
