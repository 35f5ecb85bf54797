"""Tests for the time-ordered full history export."""

import pytest
from pyspark.sql.functions import asc_nulls_last

from tests.support import (
    BASE_EPOCH_SECONDS,
    at,
    write_feed_file,
    recording_writes,
    collect_sorted_tuples,
    values,
)
from tradelake.datasets import HISTORY_DEALS, RATES, TICKS
from tradelake.jobs.exports import export_history
from tradelake.operators.dedup import keep_latest
from tradelake.sources.files import with_export_row_number


def price(second: int, symbol: str | None = "A", millisecond: int = 0) -> dict:
    """Build a row that can be used as either a bar or a tick."""
    time_msc = (BASE_EPOCH_SECONDS + second) * 1_000 + millisecond
    return {
        "symbol": symbol,
        "timeframe": 1,
        "time": at(seconds=second),
        "time_msc": time_msc,
    }


UNIFORM_PRICE_ROWS = [
    price(n * 7 % 50 * 60, symbol, n % 3)
    for symbol in ("B", None, "", "A")
    for n in range(50)
]
ODD = [
    *UNIFORM_PRICE_ROWS[:20],
    {"symbol": "A"},
    {},
    {"symbol": "A"},
    *[{**price(60, "C"), "ingest_seq": 900}] * 2,
]


def export_and_compare(feed, output_dir, dataset, rows: list[dict]):
    """Assert the export matches the deduplicated, sorted input, and return it with the shuffle count."""
    write_feed_file(feed, dataset, rows)
    with recording_writes(feed.spark) as plans:
        exported_df = export_history(feed, output_dir, [dataset.name])[dataset.name]
    sort_columns = ["time", *(["time_msc"] if dataset == TICKS else []), "ingest_seq"]
    expected = (
        keep_latest(feed.read(dataset), dataset.key)
        .orderBy(*map(asc_nulls_last, sort_columns))
        .collect()
    )
    assert exported_df.columns == dataset.columns
    numbered_rows = collect_sorted_tuples(
        with_export_row_number(exported_df, "place"), "place", *dataset.columns
    )
    assert numbered_rows == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]
    return exported_df, plans[0].count("Exchange ")


@pytest.mark.parametrize("dataset", [RATES, TICKS], ids=["bars", "ticks"])
def test_prices_are_shuffled_once_despite_nulls_and_duplicates(feed, tmp_path, dataset):
    _, shuffle_count = export_and_compare(
        feed, tmp_path, dataset, UNIFORM_PRICE_ROWS + ODD
    )
    assert shuffle_count == 1


@pytest.mark.parametrize("dataset", [RATES, TICKS], ids=["bars", "ticks"])
def test_skewed_timestamp_is_split_across_files(feed, tmp_path, dataset):
    skewed_rows = [price(120, f"S{n % 400}") for n in range(500)]
    exported_df, shuffle_count = export_and_compare(
        feed, tmp_path, dataset, UNIFORM_PRICE_ROWS + ODD + skewed_rows
    )
    assert shuffle_count == 2
    assert (
        max(values(exported_df.groupBy("_metadata.file_path").count(), "count")) < 300
    )


def test_heavily_duplicated_feed_is_deduplicated_before_sorting(feed, tmp_path):
    _, shuffle_count = export_and_compare(feed, tmp_path, RATES, UNIFORM_PRICE_ROWS * 5)
    assert shuffle_count == 2


@pytest.mark.parametrize(
    ("dataset", "rows"),
    [
        (TICKS, [*UNIFORM_PRICE_ROWS, {**UNIFORM_PRICE_ROWS[0], "time": at(days=1)}]),
        (TICKS, [*UNIFORM_PRICE_ROWS, {**UNIFORM_PRICE_ROWS[0], "time": None}]),
        (
            HISTORY_DEALS,
            [
                {"ticket": ticket, "time": at(days=day)}
                for ticket, day in ((1, 0), (2, 1), (1, 2))
            ],
        ),
        (TICKS, []),
    ],
    ids=["moved tick", "tick that lost its time", "moved deal", "no rows"],
)
def test_only_current_versions_are_exported(feed, tmp_path, dataset, rows):
    export_and_compare(feed, tmp_path, dataset, rows)
