"""Batch lookups of positions, orders and deals in a single pass over the records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tradelake.arguments import require_choice
from tradelake.datasets import (
    HISTORY_DEALS,
    HISTORY_ORDERS,
    ORDER_SNAPSHOTS,
    POSITION_SNAPSHOTS,
    SNAPSHOT_RUNS,
    VERSION_COLUMN,
)
from tradelake.functions.symbols import matches_group
from tradelake.operators.joins import lookup, union_with_label
from tradelake.operators.snapshots import filter_to_latest_runs
from tradelake.sources.feed import Feed
from tradelake.staging import materialize

SEARCHABLE = {
    dataset.name: dataset
    for dataset in (POSITION_SNAPSHOTS, ORDER_SNAPSHOTS, HISTORY_ORDERS, HISTORY_DEALS)
}

# A sequence of search terms, or a single-column DataFrame when there are too many to list.
Terms = Sequence[str] | Sequence[int] | DataFrame

_LOOKUP_KEYS = ["kind", "term"]


def look_up_records(
    feed: Feed,
    datasets: Iterable[str] = tuple(SEARCHABLE),
    symbols: Terms = (),
    groups: Sequence[str] = (),
    tickets: Terms = (),
    positions: Terms = (),
) -> DataFrame:
    """Return one row per lookup key (``kind``, ``term``) and matching record, across all accounts.

    Searches the latest version of history records, and the snapshots from each account's latest successful run.
    A lookup with no matches yields one row with ``dataset`` set to ``none``.
    """
    terms_by_kind = {
        "symbol": symbols,
        "group": groups,
        "ticket": tickets,
        "position": positions,
    }
    terms_df = union_with_label(
        {
            kind: _to_terms_df(feed.spark, values)
            for kind, values in terms_by_kind.items()
        },
        "kind",
    )
    terms_df = materialize(terms_df.dropna().distinct())
    candidates_df = union_with_label(
        {
            name: _explode_lookup_keys(_read_current_records(feed, name), groups)
            for name in datasets
        },
        "dataset",
    )
    matched_df = materialize(lookup(candidates_df, terms_df, _LOOKUP_KEYS, "left_semi"))
    unmatched_df = lookup(
        terms_df, matched_df.select(_LOOKUP_KEYS).distinct(), _LOOKUP_KEYS, "left_anti"
    )
    unmatched_df = unmatched_df.withColumns(
        {"dataset": lit("none"), VERSION_COLUMN: lit(0)}
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *_LOOKUP_KEYS, "dataset", VERSION_COLUMN, "ticket", "symbol"
    )


def _to_terms_df(spark: SparkSession, values: Terms) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(values[0].cast("string").alias("term"))
    return spark.range(0, 1, 1, 1).select(
        explode(lit([*map(str, values)]).cast("array<string>")).alias("term")
    )


def _read_current_records(feed: Feed, name: str) -> DataFrame:
    require_choice("dataset", name, SEARCHABLE)
    dataset = SEARCHABLE[name]
    return (
        feed.current(dataset)
        if dataset.keys
        else filter_to_latest_runs(feed.read(dataset), feed.read(SNAPSHOT_RUNS))
    )


def _explode_lookup_keys(records: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Explode each record into one row per lookup key that could match it."""

    def build_key(kind: str, term: Column) -> Column:
        return struct(lit(kind).alias("kind"), term.cast("string").alias("term"))

    column_by_kind = {"symbol": "symbol", "ticket": "ticket", "position": "position_id"}
    column_keys = [
        build_key(kind, col(column))
        for kind, column in column_by_kind.items()
        if column in records.columns
    ]
    group_keys = [
        build_key("group", when(matches_group(pattern), pattern))
        for pattern in dict.fromkeys(groups)
    ]
    return records.select(
        VERSION_COLUMN, "ticket", "symbol", inline(array(*column_keys, *group_keys))
    ).filter(isnotnull("term"))
