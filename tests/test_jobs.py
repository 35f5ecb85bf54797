"""Tests for the collect, update and recording jobs, and the views over their output."""

import pytest

from tests.support import (
    BASE_EPOCH_SECONDS,
    at,
    write_feed_file,
    make_dataset_df,
    frame,
    collect_sorted_tuples,
    values,
)
from tradelake import MissingDataError, SchemaError, TableExistsError
from tradelake.datasets import (
    HISTORY_DEALS,
    HISTORY_ORDERS,
    ORDER_SNAPSHOTS,
    POSITION_SNAPSHOTS,
    RATES,
    SNAPSHOT_RUNS,
    SYMBOLS,
)
from tradelake.jobs import views
from tradelake.jobs.backfill import backfill_gaps
from tradelake.jobs.collect import collect_history
from tradelake.jobs.monitoring import UpdateLog
from tradelake.jobs.publish import register_published_views, refresh_dashboards
from tradelake.jobs.recording import record_snapshots
from tradelake.jobs.update import update_history
from tradelake.operators import cursors
from tradelake.operators.quotes import latest_metadata
from tradelake.operators.series import relative_spreads
from tradelake.sources.store import Table


def make_bar(
    minute: int, close: float, received_minute: int = 0, timeframe: int = 1
) -> dict:
    timestamps = {
        "time": at(minutes=minute),
        "received_at": at(minutes=received_minute),
    }
    return {"symbol": "A", "timeframe": timeframe, "close": close, **timestamps}


def deal(
    ticket: int,
    symbol: str,
    deal_type: int | None,
    hour: int,
    received_hour: int = 0,
    **fields,
) -> dict:
    timestamps = {"time": at(hours=hour), "received_at": at(hours=received_hour)}
    return {
        "ticket": ticket,
        "symbol": symbol,
        "type": deal_type,
        **timestamps,
        **fields,
    }


def fail_writes_with_column(monkeypatch, method_name: str, column: str) -> None:
    """Simulate a storage outage by making a ``Table`` write method fail for DataFrames containing ``column``."""
    original_method = getattr(Table, method_name)

    def failing_write(table, df, *args, **kwargs):
        if column in df.columns:
            raise OSError("storage is gone")
        return original_method(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, method_name, failing_write)


def test_collect_respects_write_mode(feed, store):
    write_feed_file(
        feed,
        RATES,
        [
            make_bar(0, 1.0),
            make_bar(0, 2.0),
            make_bar(0, 3.0, timeframe=5),
            make_bar(61, 4.0),
        ],
    )
    write_feed_file(
        feed,
        HISTORY_ORDERS,
        [{"ticket": 1, "symbol": "A", "time_setup": BASE_EPOCH_SECONDS}],
    )
    write_feed_file(feed, HISTORY_DEALS, [])
    args = (feed, store, ["A"], at(), at(hours=1))
    assert collect_history(*args, ["rates"]) == {"rates": 1}
    with pytest.raises(TableExistsError):
        collect_history(*args)
    assert list(store.read_all()) == ["rates"]
    assert collect_history(*args, if_exists="append") == {
        "rates": 1,
        "history_orders": 1,
        "history_deals": 0,
    }
    assert values(store.table("rates").read(), "close") == [2.0, 2.0]
    collect_history(*args, if_exists="replace")
    assert values(store.table("rates").read(), "close") == [2.0]
    assert values(store.table("history_orders").read(), "time_setup") == [at()]


@pytest.mark.parametrize(
    "mistake",
    [
        {"start": "soon"},
        {"end": at(days=-1)},
        {"timeframe": "M7"},
        {"tick_flags": "SOME"},
        {"datasets": ["news"]},
    ],
)
def test_collect_rejects_invalid_arguments_before_writing(feed, store, mistake):
    with pytest.raises(ValueError):
        collect_history(
            feed, store, **{"symbols": ["A"], "start": at(), "end": at(), **mistake}
        )
    assert not store.path.exists()


@pytest.mark.parametrize(
    "mistake", [{"symbols": []}, {"timeframes": ["M7"]}, {"lookback_hours": 0}]
)
def test_update_rejects_invalid_arguments_before_writing(feed, store, mistake):
    with pytest.raises(ValueError):
        update_history(feed, store, **{"symbols": ["A"], **mistake})
    assert not store.path.exists()


def test_update_upserts_forming_bar_and_skips_late_arrivals(feed, store):
    initial_bars = [make_bar(-61, 0.9), make_bar(0, 1.0), make_bar(1, 1.05)]
    write_feed_file(
        feed,
        RATES,
        [
            *initial_bars,
            make_bar(1, 1.1, 2),
            make_bar(2, 1.2, 2),
            make_bar(0, 9.9, 2),
            make_bar(0, 5.0, 2, timeframe=5),
        ],
    )
    catalogs = []
    for minute in (1, 2, 2):
        update_history(
            feed, store, ["A"], ["rates"], lookback_hours=1, end=at(minutes=minute)
        )
        catalogs.append(values(store.table("series_catalog").read(), "series_name"))
    assert values(store.table("rates").read(), "close") == [1.0, 1.1, 1.2, 5.0]
    assert catalogs[:2] == [["rate_A__1"], ["rate_A__M1_1", "rate_A__M5_5"]]


@pytest.mark.parametrize(
    ("events", "tickets"), [(True, [1, 2, 4, 5, 6]), (False, [1, 6])]
)
def test_account_events_use_separate_cursor(spark, feed, store, events, tickets):
    initial_deals = [deal(1, "A", 0, 5, entry=0, position_id=7), deal(2, "", 2, 1)]
    late_deals = [
        deal(3, "A", 0, 4, 9),
        deal(4, "A", 2, 2, 9),
        deal(5, "", None, 3, 9),
        deal(7, "B", 0, 8, 9),
    ]
    write_feed_file(
        feed,
        HISTORY_DEALS,
        [*initial_deals, *late_deals, deal(6, "A", 1, 8, 9, entry=1, position_id=7)],
    )
    for end in (at(hours=6), at(hours=10)):
        update_history(
            feed,
            store,
            "A",
            ["history_deals"],
            end=end,
            include_account_events=events,
            with_views=True,
        )
    assert values(store.table("history_deals").read(), "ticket") == tickets
    assert values(spark.table("cash_events"), "ticket") == ([2, 4] if events else [])
    assert collect_sorted_tuples(
        spark.table("positions_reconstructed"), "position_id", "deals_count"
    ) == [(7, 2)]


def test_failed_update_is_logged_and_can_be_retried(feed, store, monkeypatch):
    write_feed_file(feed, RATES, [make_bar(0, 1.0), make_bar(1, 1.1)])
    write_feed_file(feed, HISTORY_DEALS, [deal(1, "A", 0, 0)])
    kwargs = {
        "symbols": ["A"],
        "datasets": ["rates", "history_deals"],
        "end": at(hours=1),
        "count_stored": True,
    }
    assert UpdateLog(store).totals().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_with_column(patch, "upsert", "ticket")
        update_history(feed, store, **kwargs)
    assert values(
        UpdateLog(store).totals().filter("last_success IS NULL"), "dataset"
    ) == ["history_deals"]
    assert [record.rows_stored for record in update_history(feed, store, **kwargs)] == [
        2,
        1,
    ]
    totals = collect_sorted_tuples(
        UpdateLog(store).totals(), "dataset", "updates", "failures", "rows_written"
    )
    assert totals == [("history_deals", 2, 1, 1), ("rates", 2, 0, 3)]


def test_update_rejects_stored_bars_missing_key_column(spark, feed, store):
    store.table("rates").write(
        make_dataset_df(spark, RATES, [make_bar(0, 1.0)]).drop("timeframe")
    )
    with pytest.raises(SchemaError, match="timeframe"):
        update_history(feed, store, ["A"], ["rates"])


def test_cursors_fall_back_when_columns_are_missing(spark):
    stored_df = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [deal(1, "A", 0, 1), deal(2, "", 2, 2), deal(3, "", None, 3)],
    )
    requested_df = frame(spark, "symbol string", [("A",), ("B",)])
    fallback = at(hours=9)

    def get_start_hours(cursors_df) -> list[int]:
        return [start_time.hour for start_time in values(cursors_df, "start_time")]

    assert get_start_hours(
        cursors.series_cursors(stored_df, requested_df, fallback)
    ) == [1, 9]
    assert get_start_hours(
        cursors.series_cursors(stored_df.drop("symbol"), requested_df, fallback)
    ) == [3, 3]
    assert get_start_hours(
        cursors.series_cursors(stored_df.drop("time"), requested_df, fallback)
    ) == [9, 9]
    for drop_cols, expected_hour in (
        ((), 2),
        (("type",), 3),
        (("type", "symbol"), 9),
        (("time",), 9),
    ):
        assert get_start_hours(
            cursors.account_event_cursor(stored_df.drop(*drop_cols), fallback)
        ) == [expected_hour]


def test_late_arrival_summary_counts_late_bars_and_corrections_but_not_duplicates(
    spark,
):
    arrivals = [
        (0, 1.0),
        (5, 1.0),
        (5, 1.1),
        (2, 1.0),
        (0, 1.0),
        (4, 1.0),
        (6, 1.0),
        (4, 2.0),
        (4, 2.0),
        (4, 1.0),
    ]
    rates_df = make_dataset_df(
        spark,
        RATES,
        [make_bar(*arrival) for arrival in arrivals] + [make_bar(0, 1.0, timeframe=5)],
    )
    assert collect_sorted_tuples(
        cursors.summarize_late_arrivals(rates_df, ["timeframe"])
    ) == [(1, 5, 2, 2, 180.0), (5, 1, 0, 0, None)]


def test_read_between_prunes_day_partitions_after_backfill(feed, store):
    write_feed_file(
        feed, RATES, [make_bar(day * 1_440, float(day)) for day in range(4)]
    )
    update_history(
        feed,
        store,
        ["A"],
        ["rates"],
        lookback_hours=400,
        end=at(days=4),
        with_catalog=False,
    )
    for file in store.path.glob("rates/*/*/_day=2024-01-0[134]/*.parquet"):
        file.write_text(
            "made up for the test: unreadable, so that opening the file fails"
        )
    assert values(
        store.table("rates").read_between(at(days=1), at(hours=47)), "close"
    ) == [1.0]
    assert len(list(store.path.glob("rates/*/*/_day=2024-*"))) == 4


def test_backfill_only_fills_gaps_and_is_idempotent(spark, feed, store, tmp_path):
    stored_bars = [
        make_bar(0, 1.0),
        make_bar(5, 1.0),
        make_bar(400, 1.0),
        make_bar(0, 1.0, timeframe=45),
    ]
    store.table("rates").write(make_dataset_df(spark, RATES, stored_bars))
    late_bars = [
        make_bar(0, 9.0),
        make_bar(1, 9.0),
        {**make_bar(1, 2.0), "tick_volume": 7},
        make_bar(3, 3.0),
        make_bar(401, 9.0),
        make_bar(2, 9.0, 0, 5),
    ]
    write_feed_file(feed, RATES, stored_bars + late_bars)
    report_df = backfill_gaps(feed, store, tmp_path / "report.csv")
    assert collect_sorted_tuples(report_df) == [
        ("A", 1, at(minutes=1), 4, 2, 7, 2, 2),
        ("A", 1, at(minutes=6), 394, 0, 0, 1, 394),
    ]
    assert values(
        backfill_gaps(feed, store, tmp_path / "report.csv"), "bars_added"
    ) == [0, 0, 0]
    assert values(store.table("rates").read(), "close") == [
        1.0,
        1.0,
        1.0,
        1.0,
        2.0,
        3.0,
    ]
    assert collect_sorted_tuples(
        spark.read.csv(f"{tmp_path}/report.skipped.csv", header=True)
    ) == [("rate_A__45_45",)]


def test_invalid_symbol_is_stored_with_null_metadata(feed, store, caplog):
    metadata = [("A", 0, 0.1), ("A", 9, 0.5), ("ZERO", 0, 0.1), ("ZERO", 1, 0.0)]
    write_feed_file(
        feed,
        SYMBOLS,
        [
            {"symbol": s, "time": at(hours=h), "point": p, "digits": 1}
            for s, h, p in metadata
        ],
    )
    for _ in range(2):
        update_history(
            feed, store, ["A", "ZERO", "UNKNOWN"], ["symbols"], end=at(hours=2)
        )
    stored_rows = collect_sorted_tuples(
        store.table("symbols").read(), "symbol", "point", "digits"
    )
    assert stored_rows == [("A", 0.1, 1), ("UNKNOWN", None, None), ("ZERO", None, None)]
    assert "without usable metadata: UNKNOWN is the first of 2" in caplog.text


def test_relative_spreads_use_stored_bars_and_metadata(feed, store):
    write_feed_file(feed, SYMBOLS, [{"symbol": "A", "time": at(), "point": 0.5}])
    write_feed_file(feed, RATES, [{**make_bar(1, 4.0), "spread": 2}])
    update_history(
        feed, store, ["A"], ["rates", "symbols"], end=at(minutes=1), with_catalog=False
    )
    tables = store.read_all()
    assert values(
        relative_spreads(tables["rates"], tables["symbols"]), "relative_spread"
    ) == [0.25]
    assert values(latest_metadata(tables["symbols"]), "point") == [0.5]


@pytest.fixture
def polled(feed):
    run_fields = {
        "observed_at": 100,
        "login": 7,
        "account": {"balance": 5.0},
        "terminal": {"connected": True},
    }
    write_feed_file(
        feed,
        SNAPSHOT_RUNS,
        [
            {"run_id": 1, "status": "ok", **run_fields},
            {"run_id": 2, "status": "error", **run_fields},
        ],
    )
    write_feed_file(
        feed,
        POSITION_SNAPSHOTS,
        [
            {"run_id": n, "symbol": s}
            for n, s in ((1, "A"), (1, "B"), (2, "A"), (9, "A"))
        ],
    )
    write_feed_file(
        feed,
        ORDER_SNAPSHOTS,
        [{"run_id": 1, "symbol": "A", "time_setup": at(seconds=0.9)}],
    )
    return feed


def table_row_counts(store) -> list[int]:
    """Return the row counts of the account, order, position, run and terminal tables."""
    return [df.count() for df in store.read_all().values()]


def test_record_snapshots_filters_by_record_type_and_symbol(polled, store):
    assert record_snapshots(polled, store, ["A"], ["positions", "orders"]) == 2
    assert table_row_counts(store) == [0, 1, 2, 2, 0]
    assert collect_sorted_tuples(
        store.table("order_snapshots").read(), "login", "time_setup"
    ) == [(7, BASE_EPOCH_SECONDS)]
    with pytest.raises(ValueError, match="unknown record"):
        record_snapshots(polled, store, records=["deals"])


def test_run_is_committed_once_after_all_its_rows_are_written(
    polled, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_with_column(patch, "write", "connected")
        record_snapshots(polled, store)
    assert not store.table("snapshot_runs").exists()
    assert [record_snapshots(polled, store) for _ in range(2)] == [2, 0]
    assert table_row_counts(store) == [2, 1, 3, 2, 2]


def test_late_arriving_snapshot_rows_are_stored_once(polled, store):
    record_snapshots(polled, store)
    write_feed_file(
        polled, POSITION_SNAPSHOTS, [{"run_id": 1, "symbol": "A"}] * 2, first_seq=10
    )
    write_feed_file(
        polled, ORDER_SNAPSHOTS, [{"run_id": 2, "symbol": "A"}], first_seq=10
    )
    assert [record_snapshots(polled, store) for _ in range(2)] == [0, 0]
    assert table_row_counts(store) == [2, 2, 5, 2, 2]


def test_published_copy_includes_views_and_is_self_contained(
    spark, polled, store, tmp_path
):
    closing_deal = deal(1, "A", 0, 0, entry=1, profit=2.0)
    write_feed_file(
        polled,
        HISTORY_DEALS,
        [closing_deal, {**closing_deal, "received_at": at(hours=9), "profit": 3.0}],
    )
    reader_session, profits = spark.newSession(), []
    for window in ({"before": at(hours=9)}, {"since": at(hours=9)}):
        refresh_dashboards(
            polled, store, tmp_path / "copy", datasets=["history_deals"], **window
        )
        view_names = register_published_views(reader_session, tmp_path / "copy")
        profits += values(
            reader_session.sql("SELECT total_profit FROM dashboard_trade_stats"),
            "total_profit",
        )
    assert profits == [2.0, 3.0]
    assert values(reader_session.table("dashboard_position_snapshots"), "run_id") == [
        1,
        1,
    ]
    assert all(
        "/copy/copy-2/" in file
        for name in view_names
        for file in reader_session.table(name).inputFiles()
    )


def test_dashboard_views_put_time_column_first_and_exclude_failed_runs(
    spark, polled, store
):
    write_feed_file(
        polled,
        HISTORY_ORDERS,
        [{"ticket": 1, "symbol": "A", "time_setup": BASE_EPOCH_SECONDS}],
    )
    collect_history(polled, store, "A", at(), at(), ["history_orders"])
    record_snapshots(polled, store)
    view_names = views.create_dashboard_views(store)
    assert [spark.table(name).dtypes[0] for name in view_names] == [
        ("time", "bigint")
    ] * 5
    assert collect_sorted_tuples(
        spark.sql("SELECT time, time_setup FROM dashboard_history_orders")
    ) == [(BASE_EPOCH_SECONDS, at())]
    assert collect_sorted_tuples(
        spark.sql("SELECT time, run_id, balance FROM dashboard_account_snapshots")
    ) == [(100, 1, 5.0)]


def test_price_views_filter_by_start_time(spark, store):
    store.table("rates").write(
        make_dataset_df(spark, RATES, [make_bar(0, 1.0), make_bar(1, 2.0)])
    )
    assert views.create_dashboard_views(store, since=at(minutes=1)) == [
        "dashboard_rates"
    ]
    assert values(spark.table("dashboard_rates"), "close") == [2.0]


def test_series_views_are_queryable_by_name(spark, store):
    store.table("rates").write(
        make_dataset_df(
            spark,
            RATES,
            [make_bar(0, 1.0), {**make_bar(0, 2.0), "symbol": "#US.500`/x"}],
        )
    )
    views.create_series_views(store, ["rate_A__1", "rate_#US.500`/x__1"])
    assert collect_sorted_tuples(spark.sql("SELECT close FROM rate_A__1")) == [(1.0,)]
    assert collect_sorted_tuples(
        spark.sql("SELECT close FROM `rate_#US.500``/x__1`")
    ) == [(2.0,)]
    with pytest.raises(MissingDataError, match="not stored: rate_A__5"):
        views.create_series_views(store, ["rate_A__5"])


def test_view_is_dropped_when_required_columns_are_missing(spark, store, caplog):
    deals_df = make_dataset_df(
        spark, HISTORY_DEALS, [deal(1, "A", 0, 0, entry=1, profit=2.0)]
    )
    store.table("history_deals").write(deals_df)
    assert "dashboard_realized_pnl" in views.create_dashboard_views(store)
    store.table("history_deals").write(deals_df.drop("entry"), "replace")
    assert "dashboard_trade_stats" in views.create_dashboard_views(store)
    assert not spark.catalog.tableExists("dashboard_realized_pnl")
    assert (
        "skipping view realized_pnl: the deal table lacks required columns: entry"
        in caplog.text
    )
    assert "skipping view ticks: there is no table ticks" in caplog.text
