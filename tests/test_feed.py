import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    at,
    write_feed_file,
    make_dataset_df,
    collect_sorted_tuples,
    values,
)
from tradelake import Feed, MissingDataError, SchemaError
from tradelake.datasets import SNAPSHOT_RUNS, TICKS, TIMEFRAMES
from tradelake.sources.files import FORMATS, export
from tradelake.streaming import gauges
from tradelake.streaming.runner import await_all


@pytest.mark.parametrize("file_format", FORMATS)
def test_feed_reads_every_export_format(spark, store, tmp_path, file_format):
    feed = Feed(spark, tmp_path / "feed", file_format)
    rows = [
        {
            "run_id": 1,
            "login": 7,
            "account": {"balance": 5.0},
            "terminal": {"path": "C:\\é"},
        },
        {"run_id": 2},
    ]
    runs = make_dataset_df(spark, SNAPSHOT_RUNS, rows)
    export(runs, feed.path(SNAPSHOT_RUNS))
    assert collect_sorted_tuples(feed.read(SNAPSHOT_RUNS)) == collect_sorted_tuples(
        runs
    )
    await_all([gauges.start_account_gauges(feed.stream(SNAPSHOT_RUNS), store)])
    assert collect_sorted_tuples(
        store.table(gauges.ACCOUNT_GAUGES).read(), "login", "balance"
    ) == [(7, 5.0)]


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    (tmp_path / "timeframes.csv").write_text("granularity,timeframe\nM1,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        Feed(spark, tmp_path, "csv").timeframes()


def test_errors_name_missing_datasets_and_columns(spark, feed):
    with pytest.raises(MissingDataError, match="the feed has no .*ticks.parquet"):
        feed.read(TICKS)
    make_dataset_df(spark, TICKS, [{}]).drop("symbol", "ask").write.parquet(
        feed.path(TICKS)
    )
    with pytest.raises(SchemaError, match="ticks lacks required columns: ask, symbol"):
        feed.read_checked(TICKS)


def test_as_of_ignores_versions_received_after_cutoff(feed):
    write_feed_file(
        feed,
        TICKS,
        [
            {"symbol": "A", "time_msc": 0, "bid": n, "received_at": at(hours=n)}
            for n in (1, 2)
        ],
    )
    assert values(feed.current(TICKS), "bid") == [2]
    assert values(feed.as_of(at(hours=1)).current(TICKS), "bid") == [1]


def test_feed_timeframes_override_defaults(feed):
    assert feed.timeframes().resolve("h1") == 16385
    write_feed_file(feed, TIMEFRAMES, [{"timeframe": 7, "granularity": "M7"}])
    assert feed.timeframes().codes == [7]


@pytest.mark.parametrize(
    "folders",
    [
        ("", "delivery-1", "2024/01"),
        ("received_date=2024-01-01", "received_date=2024-01-02"),
        ("a=1", "late"),
    ],
)
def test_batch_and_stream_find_the_same_files(spark, feed, store, folders):
    for index, folder in enumerate(folders):
        ticks = make_dataset_df(
            spark, TICKS, [{"symbol": "A", "time_msc": index}], first_seq=index
        )
        ticks.write.mode("append").parquet(f"{feed.path(TICKS)}/{folder}")
    await_all([gauges.start_latest_quotes(feed.stream(TICKS), store)])
    assert values(store.table(gauges.LATEST_QUOTES).read(), "rows_seen") == [
        len(folders)
    ]
    assert values(feed.read_checked(TICKS), "time_msc") == list(range(len(folders)))


def test_read_prunes_earlier_received_date_partitions(spark, feed):
    for day in (1, 4, 5):
        make_dataset_df(spark, TICKS, [{"time_msc": day}]).write.parquet(
            f"{feed.path(TICKS)}/received_date=2024-01-0{day}"
        )
    assert values(feed.read(TICKS, about="2024-01-05T03:00"), "time_msc") == [4, 5]
