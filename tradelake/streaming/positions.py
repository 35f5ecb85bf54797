"""Streaming job that updates reconstructed positions as deals and their corrections arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tradelake.datasets import HISTORY_DEALS, VERSION_COLUMN
from tradelake.operators.deals import reconstruct_positions
from tradelake.operators.dedup import get_newer_versions
from tradelake.operators.joins import semi_join_keys, lookup
from tradelake.sources.store import Store
from tradelake.staging import cached
from tradelake.streaming.runner import start_stream

POSITIONS = "positions"
_POSITION_DEALS_TABLE = "position_deals"

_POSITION_KEY = ("symbol", "position_id")
_DEAL_COLUMNS = (
    "ticket",
    VERSION_COLUMN,
    *_POSITION_KEY,
    "time",
    "type",
    "entry",
    "volume",
    "price",
    "profit",
)


def start_positions(
    deals: DataFrame, store: Store, interval_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``positions`` so that it matches ``reconstruct_positions`` over all deals received so far.

    A correction retracts an earlier version of a deal, which a streaming aggregation cannot do. The latest deals
    are therefore stored in a table, and each batch rebuilds only the positions its deals are added to or removed from.
    """
    return start_stream(
        deals.select(*_DEAL_COLUMNS),
        store,
        POSITIONS,
        partial(_process_batch, store),
        interval_seconds,
    )


def _process_batch(store: Store, batch: DataFrame) -> None:
    deals_table = store.table(_POSITION_DEALS_TABLE)
    existing_df = deals_table.read_if_exists()
    with cached(
        get_newer_versions(batch, existing_df, HISTORY_DEALS.key)
    ) as updates_df:
        # Update the deals table last, so that a retried batch can still determine which positions to rebuild.
        if existing_df is None:
            store.table(POSITIONS).upsert(
                reconstruct_positions(updates_df), _POSITION_KEY
            )
        else:
            _rebuild_affected_positions(store, existing_df, updates_df)
        deals_table.upsert(updates_df, HISTORY_DEALS.key)


def _rebuild_affected_positions(
    store: Store, existing_df: DataFrame, updates_df: DataFrame
) -> None:
    tickets = updates_df.select("ticket")
    versions = updates_df.unionByName(semi_join_keys(existing_df, tickets))
    with cached(
        versions.filter(col("position_id") != 0).select(*_POSITION_KEY).distinct()
    ) as affected_keys:
        unchanged_df = lookup(
            semi_join_keys(existing_df, affected_keys), tickets, "ticket", "left_anti"
        )
        store.table(POSITIONS).upsert(
            reconstruct_positions(unchanged_df.unionByName(updates_df)),
            _POSITION_KEY,
            delete=affected_keys,
        )
