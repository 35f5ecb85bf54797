import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    BASE_EPOCH_SECONDS,
    at,
    frame,
    physical_plan,
    collect_sorted_tuples,
    values,
)
from tradelake import (
    ConcurrentWriteError,
    MissingDataError,
    SchemaError,
    Store,
    TableExistsError,
)
from tradelake.jobs.publish import publish, read_published
from tradelake.sources import store as store_module


def rows(spark, *records: tuple):
    return frame(spark, "ticket bigint, ingest_seq bigint, note string", records)


def test_write_modes(spark, store):
    table = store.table("deals")
    assert table.write(rows(spark, (1, 1, "a"))) == 1
    table.write(rows(spark, (1, 1, "a")), "append")
    with pytest.raises(TableExistsError):
        table.write(rows(spark, (2, 2, "b")), "fail")
    assert values(table.read(), "note") == ["a", "a"]
    table.write(rows(spark, (3, 3, "c")), "replace")
    assert values(table.read(), "note") == ["c"]


def test_keyed_writes_deduplicate_by_write_order_then_ingest_seq(spark, store):
    table = store.table("deals")
    table.write(
        rows(spark, (1, 9, "first"), (2, 2, "kept"), (2, 1, "stale"), (None, 3, "x")),
        "append",
        ["ticket"],
    )
    table.write(rows(spark, (1, 1, None), (None, 1, "y")), "append", ["ticket"])
    assert collect_sorted_tuples(table.read(), "ticket", "note") == [
        (None, "y"),
        (1, None),
        (2, "kept"),
    ]
    assert "Exchange hashpartitioning" not in physical_plan(table.read())


def test_invalid_table_operations_raise(spark, store):
    table = store.table("deals")
    deals_df = rows(spark, (1, 1, "a"))
    with pytest.raises(MissingDataError):
        table.read()
    table.write(deals_df, key=["ticket"])
    with pytest.raises(SchemaError, match="symbol"):
        table.write(deals_df, "append", ["symbol"])
    with pytest.raises(SchemaError, match="keyed by ticket"):
        table.upsert(deals_df, ["note"])
    with pytest.raises(SchemaError, match="cannot store note:int"):
        table.write(deals_df.withColumn("note", lit(1)), "append")
    with pytest.raises(ValueError, match="unknown write mode"):
        table.write(deals_df, "overwrite")
    with pytest.raises(ValueError, match="no table name"):
        store.table("../elsewhere")
    assert collect_sorted_tuples(table.read()) == [(1, 1, "a")]


def test_append_supports_schema_evolution(spark, store):
    store.table("deals").write(rows(spark, (1, 1, "a")))
    store.table("deals").write(
        frame(spark, "fee double, ticket bigint", [(0.5, 2)]), "append"
    )
    assert collect_sorted_tuples(store.table("deals").read()) == [
        (1, 1, "a", None),
        (2, None, None, 0.5),
    ]


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, store):
    table = store.table("deals")
    table.upsert(rows(spark, (1, 1, "old")), ["ticket"])
    snapshot_df = table.read()
    failing_col = (
        when(col("id") == 7, raise_error("executor lost"))
        .otherwise("partial")
        .alias("note")
    )
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(0, 8, 1, 8).select(col("id").alias("ticket"), failing_col),
            ["ticket"],
        )
    assert values(table.read(), "note") == ["old"]
    table.upsert(rows(spark, (1, 2, "new")), ["ticket"])
    assert (values(snapshot_df, "note"), values(table.read(), "note")) == (
        ["old"],
        ["new"],
    )


def test_concurrent_write_aborts_compaction_without_data_loss(
    spark, store, monkeypatch
):
    def write_with_concurrent_append(writer, path):
        monkeypatch.undo()
        writer.parquet(path)
        table.write(rows(spark, (2, 2, "meanwhile")), "append")

    table = store.table("deals")
    table.write(rows(spark, (1, 1, "first")))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert values(table.read(), "note") == ["first", "meanwhile"]


@pytest.mark.usefixtures("no_broadcasts")
def test_rows_below_min_upserted_key_bypass_join(spark, store):
    table = store.table("deals")
    table.upsert(
        rows(spark, (None, 1, "old"), (1, 1, "kept"), (7, 1, "old"), (8, 1, "kept")),
        ["ticket"],
    )
    table.upsert(
        rows(spark, (None, 2, "new"), (7, 2, "new"), (9, 2, "new")), ["ticket"]
    )
    assert collect_sorted_tuples(table.read(), "ticket", "note") == [
        (None, "new"),
        (1, "kept"),
        (7, "new"),
        (8, "kept"),
        (9, "new"),
    ]
    bypass_plan, join_plan = physical_plan(table.read()).split("SortMergeJoin")
    assert (
        "LessThan(ticket,7)" in bypass_plan
        and "GreaterThanOrEqual(ticket,7)" in join_plan
    )


def test_batch_merging_and_compaction_preserve_mixed_writes(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_BATCHES", 3)
    rng = random.Random(5)
    table = store.table("deals")
    expected = [(ticket, 0, "base") for ticket in range(20)]
    table.write(rows(spark, *expected))
    for step in range(1, 15):
        new_rows = [
            (ticket, step, "") for ticket in rng.sample(range(25), rng.randrange(5))
        ]
        if step % 3:
            deleted_keys = rng.sample(range(25), 2)
            table.upsert(
                rows(spark, *new_rows),
                ["ticket"],
                delete=frame(spark, "ticket bigint", zip(deleted_keys)),
            )
            expected = [
                row
                for row in expected
                if row[0] not in {*deleted_keys, *[new_row[0] for new_row in new_rows]}
            ]
        else:
            table.write(rows(spark, *new_rows), "append")
        expected += new_rows
        assert collect_sorted_tuples(table.read()) == sorted(expected)
        assert (
            len(
                {
                    re.search(r"_batch=\d+", file)[0]
                    for file in table.read().inputFiles()
                }
            )
            <= 3
        )
    table.compact()
    assert collect_sorted_tuples(table.read()) == sorted(expected)
    assert (
        len(table.unused_folders()) == len(list((store.path / "deals").iterdir())) - 1
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_read_between_prunes_day_partitions(spark, store):
    def make_deals_df(*records: tuple):
        return frame(
            spark,
            "ticket bigint, time timestamp_ntz",
            [(ticket, at(hours=hour)) for ticket, hour in records],
        )

    table = store.table("deals")
    table.write(
        make_deals_df((1, 0), (2, 25), (3, 26), (4, 47), (5, 50)), key=["ticket"]
    )
    table.upsert(make_deals_df((2, 70), (5, 30)), ["ticket"])
    for file in store.path.glob("deals/*/*/_day=2024-01-01/*.parquet"):
        file.write_text(
            "made up for the test: unreadable, so that opening the file fails"
        )
    assert values(table.read_between(at(hours=24), at(hours=30)), "ticket") == [3, 5]
    store.table("notes").write(rows(spark))
    with pytest.raises(SchemaError, match="not ordered by time"):
        store.table("notes").read_between(at(), at())


def test_upsert_writes_one_file_per_day_sorted_by_symbol_and_time(spark, store):
    ticks = [
        ("AB"[hour % 2], at(hours=hour))
        for hour in random.Random(2).sample(range(60), 60)
    ]
    store.table("ticks").upsert(
        frame(spark, "symbol string, time timestamp_ntz", ticks), ["symbol", "time"]
    )
    records_per_file = [
        pq.ParquetFile(file).read().to_pylist()
        for file in store.path.rglob("_day=*/*.parquet")
    ]
    keys_per_file = [
        [(row["symbol"], row["time"]) for row in records]
        for records in records_per_file
    ]
    assert sorted(map(len, keys_per_file)) == [12, 24, 24] and all(
        keys == sorted(keys) for keys in keys_per_file
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_newest_times_reads_summaries_that_reflect_every_write(spark, store):
    def collect_latest_times() -> list[tuple]:
        summaries_df = table.newest_times(["symbol"])
        assert all("/_newest/" in file for file in summaries_df.inputFiles())
        return collect_sorted_tuples(summaries_df.groupBy("symbol").max("time"))

    table = store.table("ticks")
    schema = "symbol string, time bigint"
    table.write(frame(spark, schema, [("A", 1), ("A", 5), ("B", 2)]))
    assert collect_latest_times() == [("A", 5), ("B", 2)]
    table.write(frame(spark, schema, [("A", 3), ("B", 4)]), "append")
    assert collect_latest_times() == [("A", 5), ("B", 4)]
    assert table.read().count() == 5
    table.write(frame(spark, schema, [("A", 0)]), "replace")
    assert collect_latest_times() == [("A", 0)]


def test_publish_is_atomic_across_tables(spark, store, tmp_path):
    def overwrite_tables(note: str) -> None:
        for name in ("deals", "orders"):
            store.table(name).write(rows(spark, (1, 1, note)), "replace")

    def read_published_notes() -> set[str]:
        return {
            note
            for df in read_published(spark, tmp_path / "copy").values()
            for note in values(df, "note")
        }

    def interrupt(table_name: str) -> None:
        raise InterruptedError(table_name)

    overwrite_tables("first")
    publish(store, tmp_path / "copy")
    overwrite_tables("second")
    with pytest.raises(InterruptedError):
        publish(store, tmp_path / "copy", on_copied=interrupt)
    assert read_published_notes() == {"first"}
    publish(store, tmp_path / "copy")
    assert read_published_notes() == {"second"}
    assert all(
        "/copy/" in file
        for file in read_published(spark, tmp_path / "copy")["deals"].inputFiles()
    )


def test_publish_requires_existing_store_and_external_target(spark, store, tmp_path):
    store.table("deals").write(rows(spark))
    for target in (store.path, f"file:{store.path}/", store.path / "inside"):
        with pytest.raises(ValueError, match="outside the store"):
            publish(store, target)
    with pytest.raises(MissingDataError, match="no store"):
        publish(Store(spark, tmp_path / "absent"), tmp_path / "copy")
    with pytest.raises(MissingDataError, match="nothing is published"):
        read_published(spark, tmp_path / "copy")


@pytest.mark.parametrize(
    ("name", "times", "is_shared"),
    [
        ("ticks", {"time timestamp_ntz": at(microseconds=7)}, True),
        ("ticks", {"time string": "2024-01-01T00:00:00"}, False),
        ("ticks", {"time timestamp_ntz": at(), "time_utc string": "other"}, False),
        ("history_orders", {"time_setup timestamp_ntz": at(microseconds=7)}, True),
    ],
)
def test_published_table_shares_files_with_lossless_view(
    spark, store, tmp_path, name, times, is_shared
):
    source_df = frame(
        spark,
        ", ".join(["symbol string", *times]),
        [("A", *times.values()), (None,) * (1 + len(times))],
    )
    store.table(name).write(source_df)
    copied_names = []
    publish(store, tmp_path / "copy", copied_names.append)
    published = read_published(spark, tmp_path / "copy")
    copied_df = published[name]
    view_df = published[f"dashboard_{name}"]
    assert copied_names == list(published) == [name, f"dashboard_{name}"]
    assert (copied_df.dtypes, collect_sorted_tuples(copied_df)) == (
        source_df.dtypes,
        collect_sorted_tuples(source_df),
    )
    assert values(view_df, "time") == [None, BASE_EPOCH_SECONDS]
    assert (set(copied_df.inputFiles()) == set(view_df.inputFiles())) == is_shared
    assert all(
        file.endswith(".zstd.parquet")
        for file in copied_df.inputFiles() + store.table(name).read().inputFiles()
    )


def test_table_is_published_when_its_view_is_skipped(spark, store, tmp_path):
    store.table("rates").write(frame(spark, "time timestamp_ntz", [(at(),)]))
    publish(store, tmp_path / "copy")
    published = read_published(spark, tmp_path / "copy")
    assert {name: collect_sorted_tuples(df) for name, df in published.items()} == {
        "rates": [(at(),)]
    }
