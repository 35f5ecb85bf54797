"""SQL views over a store, for dashboards and ad hoc queries.

All views are session-scoped temporary views that reflect the store at the time they were created.
Recreate them after an update.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import IntegralType

from tradelake.datasets import HISTORY_DEALS, HISTORY_ORDERS, RATES, SERIES_KEYS, TICKS
from tradelake.errors import SchemaError
from tradelake.functions.numbers import finite_or_null, zero_if_null
from tradelake.functions.times import TimeLike, as_timestamp, epoch_seconds
from tradelake.operators import deals
from tradelake.operators.joins import union_with_label
from tradelake.operators.series import build_series_filters, series_names
from tradelake.operators.snapshots import snapshot_time_series
from tradelake.operators.validation import require_columns
from tradelake.sources.store import Store

logger = logging.getLogger(__name__)

DASHBOARD_PREFIX = "dashboard_"


class View(NamedTuple):
    """A view definition: its source ``tables`` and the function that builds the view from them."""

    tables: Sequence[str]
    build: Callable[..., DataFrame]


def time_series(rows: DataFrame, time_column: str = "time") -> DataFrame:
    """Format rows for dashboards: ``time`` first, in epoch seconds, then the other columns sorted by name.

    ``time_utc`` is the same instant as a timestamp. Range filters on it are pushed down below joins and shuffles.
    """
    require_columns(rows, [time_column])
    data_type = rows.schema[time_column].dataType
    timestamp = as_timestamp(time_column, data_type)
    seconds = (
        col(time_column)
        if isinstance(data_type, IntegralType)
        else epoch_seconds(timestamp)
    )
    return _reorder_columns(
        rows.withColumns({"time": seconds, "time_utc": timestamp}), "time"
    )


def _reorder_columns(rows: DataFrame, *leading_columns: str) -> DataFrame:
    return rows.select(
        *leading_columns, *sorted(set(rows.columns) - set(leading_columns))
    )


def _price_series_builder(*series_keys: str) -> Callable[[DataFrame], DataFrame]:
    def build(rows: DataFrame) -> DataFrame:
        require_columns(rows, series_keys)
        return time_series(rows)

    return build


def _symbol_pnl(ledger: DataFrame) -> DataFrame:
    output_columns = [
        name
        for name in ("time", "symbol", "profit", "volume", "price")
        if name in ledger.columns
    ]
    return time_series(deals.closing_deals(ledger).select(output_columns))


def _snapshots(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return _reorder_columns(snapshot_time_series(rows, runs), "time", "run_id")


DEAL_VIEWS = {
    "cash_events": View(["history_deals"], deals.cash_events),
    "positions_reconstructed": View(["history_deals"], deals.reconstruct_positions),
}

DASHBOARD_VIEWS = {
    "rates": View(["rates"], _price_series_builder("symbol", "timeframe")),
    "ticks": View(["ticks"], _price_series_builder("symbol")),
    "history_deals": View(["history_deals"], time_series),
    "history_orders": View(
        ["history_orders"], lambda orders: time_series(orders, "time_setup")
    ),
    "trade_deals": View(
        ["history_deals"], lambda ledger: time_series(deals.trade_deals(ledger))
    ),
    "cash_events": View(
        ["history_deals"], lambda ledger: time_series(deals.cash_events(ledger))
    ),
    "realized_pnl": View(["history_deals"], deals.realized_pnl),
    "symbol_pnl": View(["history_deals"], _symbol_pnl),
    "trade_stats": View(["history_deals"], deals.trade_stats),
    "account_snapshots": View(["account_snapshots", "snapshot_runs"], _snapshots),
    "position_snapshots": View(["position_snapshots", "snapshot_runs"], _snapshots),
    "order_snapshots": View(["order_snapshots", "snapshot_runs"], _snapshots),
    "terminal_snapshots": View(["terminal_snapshots", "snapshot_runs"], _snapshots),
}

# Column that ``control_totals`` sums for each view. Unlisted views default to ``profit``.
_CONTROL_MEASURES = {
    "rates": "tick_volume",
    "ticks": "volume",
    "history_orders": "volume_current",
    "order_snapshots": "volume_current",
    "realized_pnl": "deal_count",
    "trade_stats": "winning_deals",
    "account_snapshots": "equity",
    "terminal_snapshots": "connected",
}


def get_view_columns(name: str, df: DataFrame) -> list[str] | None:
    """Return the table's column names in its dashboard view, or None unless the view preserves all rows and values."""
    time_fields = [
        (column, dtype)
        for column, dtype in df.dtypes
        if column.lower() in ("time", "time_utc")
    ]
    if name in (RATES.name, TICKS.name, HISTORY_DEALS.name) and time_fields == [
        ("time", "timestamp_ntz")
    ]:
        return ["time_utc" if column == "time" else column for column in df.columns]
    return df.columns if name == HISTORY_ORDERS.name and not time_fields else None


def build_views(
    tables: Mapping[str, DataFrame], views: Mapping[str, View], prefix: str = ""
) -> dict[str, DataFrame]:
    """Build a DataFrame for each view from ``tables``. Views with missing tables or columns are skipped with a warning."""
    view_dfs = {}
    for name, view in views.items():
        if missing_tables := [table for table in view.tables if table not in tables]:
            logger.warning(
                "skipping view %s: there is no table %s",
                name,
                ", ".join(missing_tables),
            )
            continue
        try:
            view_dfs[prefix + name] = view.build(
                *[tables[table] for table in view.tables]
            )
        except SchemaError as error:
            logger.warning("skipping view %s: %s", name, error)
    return view_dfs


def create_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    views: Mapping[str, View],
    prefix: str = "",
) -> list[str]:
    """Register ``views`` as temporary views and return their names. Skipped views are dropped to prevent stale reads."""
    for name in views:
        spark.catalog.dropTempView(prefix + name)
    view_dfs = build_views(tables, views, prefix)
    for name, df in view_dfs.items():
        df.createOrReplaceTempView(name)
    return list(view_dfs)


def create_table_views(store: Store) -> None:
    """Register every stored table as a temporary view of the same name."""
    for name, df in store.read_all().items():
        df.createOrReplaceTempView(name)


def create_deal_views(store: Store) -> list[str]:
    """Register the ``cash_events`` and ``positions_reconstructed`` views over the stored deals."""
    return create_views(store.spark, store.read_all(["history_deals"]), DEAL_VIEWS)


def create_dashboard_views(
    store: Store, prefix: str = DASHBOARD_PREFIX, since: TimeLike | None = None
) -> list[str]:
    """Create or refresh the thirteen dashboard views over a store.

    If ``since`` is set, the bar and tick views start at that time, and their queries skip files from earlier days.
    """
    tables = store.read_all()
    if since is not None:
        for name in tables.keys() & {RATES.name, TICKS.name}:
            tables[name] = store.table(name).read_between(since, datetime.max)
    return create_views(store.spark, tables, DASHBOARD_VIEWS, prefix)


def create_series_views(store: Store, names: Sequence[str]) -> None:
    """Register each stored bar series in ``names`` (e.g. ``rate_EURUSD__M1_1``) as a temporary view of the same name."""
    table = store.table(RATES.name)
    rates_df = table.read()
    for name, series_filter in build_series_filters(
        series_names(table.newest_times(SERIES_KEYS)), names
    ).items():
        rates_df.filter(series_filter).drop(*SERIES_KEYS).createOrReplaceTempView(
            f"`{name.replace('`', '``')}`"
        )


def describe_views(
    spark: SparkSession, names: Sequence[str], prefix: str = DASHBOARD_PREFIX
) -> DataFrame:
    """Query each dashboard view for its row count and its earliest and latest time."""

    def build_summary_query(name: str) -> str:
        time_expr = (
            "time" if "time" in spark.table(name).columns else "CAST(NULL AS BIGINT)"
        )
        time_bounds = f"min({time_expr}) AS first_time, max({time_expr}) AS last_time"
        return f"SELECT '{name.removeprefix(prefix)}' AS view_name, count(*) AS row_count, {time_bounds} FROM {name}"

    return spark.sql(" UNION ALL ".join(map(build_summary_query, names)))


def control_totals(spark: SparkSession, prefix: str = DASHBOARD_PREFIX) -> DataFrame:
    """Return the row count, latest time and sum of finite control measure values per dashboard view and symbol."""

    def select_control_columns(name: str) -> DataFrame:
        view_df = spark.table(prefix + name)
        symbol, time = (
            col(column) if column in view_df.columns else lit(None)
            for column in ("symbol", "time")
        )
        value = finite_or_null(
            col(_CONTROL_MEASURES.get(name, "profit")).cast("double")
        )
        return view_df.select(symbol.cast("string"), time.cast("bigint"), value).toDF(
            "symbol", "time", "value"
        )

    measures_df = union_with_label(
        {name: select_control_columns(name) for name in DASHBOARD_VIEWS}, "view_name"
    )
    return measures_df.groupBy("view_name", "symbol").agg(
        count("*").alias("row_count"),
        F.max("time").alias("last_time"),
        F.round(zero_if_null(F.sum("value")), 4).alias("value_sum"),
    )


def market_panel(
    spark: SparkSession, from_ms: int, to_ms: int, prefix: str = DASHBOARD_PREFIX
) -> DataFrame:
    """Return the close, spread and tick volume of bars in ``[from_ms, to_ms)``, given in epoch milliseconds."""
    start, end = (
        datetime(1970, 1, 1) + timedelta(seconds=bound // 1_000)
        for bound in (from_ms, to_ms)
    )
    return spark.sql(
        """
        SELECT time, symbol, timeframe, close, spread, tick_volume, ingest_seq
        FROM IDENTIFIER(:bars)
        WHERE time_utc >= CAST(:start AS TIMESTAMP_NTZ) AND time_utc < CAST(:end AS TIMESTAMP_NTZ)
        """,
        args={
            "bars": f"{prefix}rates",
            "start": start.isoformat(),
            "end": end.isoformat(),
        },
    )
