"""Exports and dashboard views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradelake.datasets import (
    HISTORY_DEALS,
    HISTORY_ORDERS,
    ORDER_SNAPSHOTS,
    POSITION_SNAPSHOTS,
    RATES,
    SNAPSHOT_RUNS,
    TICKS,
    Dataset,
)
from tradelake.functions.times import TimeLike, epoch_seconds
from tradelake.jobs import exports, publish, views
from tradelake.jobs.recording import flatten_record
from tradelake.operators.joins import union_with_label
from tradelake.operators.selection import filter_by_criteria
from tradelake.plans.defaults import DEAL_COLUMNS, ORDER, SYMBOL_GROUP
from tradelake.session import run_concurrently
from tradelake.sources.feed import Feed
from tradelake.sources.files import detect_format, export, with_export_row_number
from tradelake.sources.store import Store
from tradelake.staging import cached, make_scratch_path


def _make_export_path(spark: SparkSession, name: str) -> str:
    return f"{make_scratch_path(spark, 'export')}/{name}"


def export_rates_range(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = "2025-03-04",
    end: TimeLike = "2025-03-13",
) -> DataFrame:
    """Export the hourly bars in a date range as CSV."""
    return exports.export_rates(
        Feed(spark, data_dir), _make_export_path(spark, "rates.csv"), "H1", start, end
    )


def export_ticks_range(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = "2025-03-04",
    end: TimeLike = "2025-03-13",
) -> DataFrame:
    """Export the trade ticks in a date range as Parquet."""
    return exports.export_ticks(
        Feed(spark, data_dir),
        _make_export_path(spark, "ticks.parquet"),
        start,
        end,
        "TRADE",
    )


def export_orders_range(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = "2025-03-04",
    end: TimeLike = "2025-03-13",
) -> DataFrame:
    """Export the orders placed in a date range as JSON."""
    return exports.export_orders(
        Feed(spark, data_dir), _make_export_path(spark, "orders.json"), start, end
    ).select(*ORDER)


def export_deals_formats(
    spark: SparkSession,
    data_dir: str,
    group: str = SYMBOL_GROUP,
    names: Sequence[str] = ("deals.csv", "deals.JSON", "deals.pq"),
) -> DataFrame:
    """Export a symbol group's deals to each file in ``names`` and return the rows labelled with the detected format."""
    deals = filter_by_criteria(
        Feed(spark, data_dir).current(HISTORY_DEALS), group=group
    ).select(*DEAL_COLUMNS, "comment")

    def export_file(name: str) -> tuple[str, DataFrame]:
        return detect_format(name), export(deals, _make_export_path(spark, name))

    with cached(deals):
        exports_by_format = dict(run_concurrently(spark, export_file, names))
    return union_with_label(exports_by_format, "file_format").fillna({"comment": ""})


def export_history_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars, ticks, orders and deals in time order and return each row's position in the output files."""
    datasets = RATES, TICKS, HISTORY_ORDERS, HISTORY_DEALS
    names = [dataset.name for dataset in datasets]
    exports_by_dataset = exports.export_history(
        Feed(spark, data_dir), make_scratch_path(spark, "export"), names
    )

    def get_row_positions(dataset: Dataset) -> tuple[str, DataFrame]:
        time_col = (
            col("time_setup") if dataset == HISTORY_ORDERS else epoch_seconds("time")
        )
        numbered_df = with_export_row_number(
            exports_by_dataset[dataset.name], "row_position"
        )
        return dataset.name, numbered_df.select(
            "row_position", "ingest_seq", "symbol", time_col.alias("time")
        )

    return union_with_label(
        dict(run_concurrently(spark, get_row_positions, datasets)), "dataset"
    )


def export_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's status as CSV, serializing struct columns as JSON."""
    return exports.export_account_summary(
        Feed(spark, data_dir), _make_export_path(spark, "accounts.csv")
    )


def history_gap_report(
    spark: SparkSession, data_dir: str, min_gap: int = 1
) -> DataFrame:
    """Find the gaps in each series, based on its bar interval, and export them as Parquet."""
    feed = Feed(spark, data_dir)
    return exports.export_gaps(
        feed.read(RATES),
        _make_export_path(spark, "gaps.parquet"),
        feed.timeframes(),
        min_gap=min_gap,
    )


def build_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dashboard views directly over the feed and return each view's row count and time range."""
    feed = Feed(spark, data_dir)
    tables = {
        **{
            dataset.name: feed.current(dataset)
            for dataset in (RATES, TICKS, HISTORY_DEALS, HISTORY_ORDERS)
        },
        **{
            dataset.name: feed.read(dataset)
            for dataset in (SNAPSHOT_RUNS, POSITION_SNAPSHOTS, ORDER_SNAPSHOTS)
        },
        "account_snapshots": flatten_record(feed.read(SNAPSHOT_RUNS), "account"),
        "terminal_snapshots": flatten_record(feed.read(SNAPSHOT_RUNS), "terminal"),
    }
    return views.describe_views(
        spark,
        views.create_views(
            spark, tables, views.DASHBOARD_VIEWS, views.DASHBOARD_PREFIX
        ),
    )


def refresh_published_dashboards(
    spark: SparkSession, data_dir: str, moment: TimeLike = "2025-03-10"
) -> DataFrame:
    """Refresh the published dashboard views in two batches, split at ``moment``, and return their control totals."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    publish_path = make_scratch_path(spark, "published")
    publish.refresh_dashboards(feed, store, publish_path, before=moment)
    publish.refresh_dashboards(feed, store, publish_path, since=moment)
    publish.register_published_views(spark, publish_path)
    return views.control_totals(spark)


def market_panel(
    spark: SparkSession,
    data_dir: str,
    from_ms: int = 1_741_564_800_500,
    to_ms: int = 1_741_910_400_500,
) -> DataFrame:
    """Query the rates view for close, spread and tick volume over a dashboard's time range."""
    tables = {RATES.name: Feed(spark, data_dir).current(RATES)}
    views.create_views(
        spark, tables, {"rates": views.DASHBOARD_VIEWS["rates"]}, views.DASHBOARD_PREFIX
    )
    return views.market_panel(spark, from_ms, to_ms)
