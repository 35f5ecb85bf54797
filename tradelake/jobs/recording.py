"""Record polled account state in five flat, append-only tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.types import StructType

from tradelake.arguments import require_choice
from tradelake.datasets import (
    ORDER_SNAPSHOTS,
    POSITION_SNAPSHOTS,
    SNAPSHOT_RUNS,
    VERSION_COLUMN,
)
from tradelake.functions.times import epoch_seconds
from tradelake.jobs.monitoring import UpdateLog
from tradelake.operators.joins import lookup, prune_to_ranges, union_with_label
from tradelake.operators.selection import Symbols, filter_symbols, materialize_symbols
from tradelake.session import run_concurrently
from tradelake.sources.feed import Feed
from tradelake.sources.store import Store
from tradelake.staging import cached

# Maps each record type that a run captures to its target table.
RECORD_TABLES = {
    "account": "account_snapshots",
    "positions": "position_snapshots",
    "orders": "order_snapshots",
    "terminal": "terminal_snapshots",
}

_SEPARATE_FEED_DATASETS = {"positions": POSITION_SNAPSHOTS, "orders": ORDER_SNAPSHOTS}

_SCHEMAS = {
    "snapshot_runs": "run_id bigint, observed_at bigint, status string, detail string, login bigint",
    "account_snapshots": """run_id bigint, login bigint, server string, currency string, balance double,
        equity double, margin double, margin_free double, margin_level double, profit double, leverage int""",
    "position_snapshots": """run_id bigint, login bigint, ticket bigint, position_id bigint, symbol string,
        time timestamp_ntz, type int, volume double, price_open double, sl double, tp double,
        price_current double, profit double, swap double, comment string, magic bigint, ingest_seq bigint""",
    "order_snapshots": """run_id bigint, login bigint, ticket bigint, symbol string, type int,
        volume_current double, price_open double, price_current double, state int, comment string,
        magic bigint, time_setup bigint, ingest_seq bigint""",
    "terminal_snapshots": """run_id bigint, login bigint, name string, connected boolean,
        community_account boolean, trade_allowed boolean, trade_expert boolean, path string,
        company string, language string""",
}


def record_snapshots(
    feed: Feed,
    store: Store,
    symbols: Symbols | None = None,
    records: Collection[str] = tuple(RECORD_TABLES),
) -> int:
    """Incrementally load the feed's snapshot runs into the store, and return the number of new runs.

    ``records`` selects which of the four record types to store, and ``symbols`` filters positions and orders.
    Run rows are written last, so a run is never visible before the rows already received for it. Each table skips
    existing rows, so an interrupted job is safe to retry and late-arriving rows are still appended.
    """
    return record_runs(feed.read(SNAPSHOT_RUNS), feed, store, symbols, records)


def record_runs(
    runs: DataFrame,
    feed: Feed,
    store: Store,
    symbols: Symbols | None,
    records: Collection[str],
) -> int:
    """Load only ``runs`` as ``record_snapshots`` would, reading their positions and orders from ``feed``."""
    for record_type in records:
        require_choice("record", record_type, RECORD_TABLES)
    run_table, symbols = SNAPSHOT_RUNS.name, materialize_symbols(symbols)
    with UpdateLog(store).track(run_table) as update, cached(runs):

        def append_records(record_type: str) -> None:
            table_name = RECORD_TABLES[record_type]
            if (
                record_type in records
                and (df := _read_record_rows(feed, runs, record_type, symbols))
                is not None
            ):
                _append(
                    store, table_name, _filter_new_rows(df, store, table_name, runs)
                )
            elif not store.table(table_name).exists():
                _append(store, table_name, runs.limit(0))

        run_concurrently(store.spark, append_records, RECORD_TABLES)
        update.rows_written = _append(
            store, run_table, _filter_new_rows(runs, store, run_table, runs)
        )
    return update.rows_written


def count_rows_per_run(store: Store) -> DataFrame:
    """Return every recorded run with its row count in each of the four record tables."""
    run_id_dfs = {
        name.replace("snapshots", "rows"): store.table(name).read().select("run_id")
        for name in RECORD_TABLES.values()
    }
    counts = (
        union_with_label(run_id_dfs, "kind")
        .groupBy("run_id")
        .agg(*[count_if(col("kind") == k).alias(k) for k in run_id_dfs])
    )
    runs = store.table(SNAPSHOT_RUNS.name).read().drop("detail")
    return runs.join(counts, "run_id", "left").fillna(0, list(run_id_dfs))


def flatten_record(runs: DataFrame, record_type: str) -> DataFrame:
    """Flatten the ``account`` or ``terminal`` struct into one row per run, skipping runs where it is null."""
    return runs.filter(isnotnull(record_type)).select(
        "run_id", "login", f"{record_type}.*"
    )


def _read_record_rows(
    feed: Feed, runs: DataFrame, record_type: str, symbols: Symbols | None
) -> DataFrame | None:
    """Read the rows of one record type for ``runs``, or return ``None`` if the feed has no such dataset yet."""
    if (dataset := _SEPARATE_FEED_DATASETS.get(record_type)) is None:
        return flatten_record(runs, record_type)
    if not feed.has(dataset):
        return None
    df = filter_symbols(prune_to_ranges(feed.read(dataset), runs, "run_id"), symbols)
    if dataset == ORDER_SNAPSHOTS:
        df = df.withColumn("time_setup", epoch_seconds("time_setup"))
    return lookup(df, runs.select("run_id", "login"), "run_id", "inner")


def _filter_new_rows(
    df: DataFrame, store: Store, table_name: str, runs: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` that are not yet in the table. All rows must belong to ``runs``.

    A run has many positions and orders, so their join key also includes the ingest sequence.
    """
    existing_df = store.table(table_name).read_if_exists()
    if existing_df is None:
        return df
    join_keys = [
        column for column in ("run_id", VERSION_COLUMN) if column in existing_df.columns
    ]
    return lookup(
        df,
        prune_to_ranges(existing_df, runs, "run_id").select(join_keys),
        join_keys,
        "left_anti",
    )


def _append(store: Store, table_name: str, df: DataFrame) -> int:
    """Conform ``df`` to the table's schema, filling missing columns with nulls, and append it."""
    columns = [
        (col(field.name) if field.name in df.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(_SCHEMAS[table_name])
    ]
    return store.table(table_name).write(df.select(columns), "append")
