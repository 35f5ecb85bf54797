"""Deduplicate rows by key using arrival order.

``dropDuplicates`` keeps an arbitrary row; these operators keep the entire last (or first) row to arrive.
Null keys compare equal. Spark applies a ``row_number() = 1`` filter in each map task before the
shuffle, so even a heavily duplicated key shuffles only one row per task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from tradelake.datasets import VERSION_COLUMN, Dataset
from tradelake.functions.numbers import floor_div, false_if_null
from tradelake.functions.times import MILLISECOND, as_timestamp, epoch_micros
from tradelake.operators.joins import semi_join_keys, lookup, prune_to_bounds
from tradelake.operators.validation import missing_columns, require_columns
from tradelake.staging import materialize

logger = logging.getLogger(__name__)


def keep_latest(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, which defaults to arrival order.

    If no ordering is available, rows with the same key are treated as identical and an arbitrary one is kept.
    """
    order_by = order_by or ([VERSION_COLUMN] if VERSION_COLUMN in rows.columns else key)
    require_columns(rows, [*key, *order_by])
    # The last key column is the most selective, so sorting on it first short-circuits most comparisons.
    window = Window.partitionBy(*reversed(key)).orderBy(*map(desc, order_by))
    return (
        rows.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def keep_latest_where(
    rows: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    """Return the latest version of each key if it satisfies ``condition``.

    Filtering first would return a stale version when its correction no longer matches. Instead, the
    matching rows define bounds on the last key column, such as a ticket range, and only rows within
    those bounds are deduplicated.
    """
    return keep_latest(
        prune_to_bounds(rows, rows.filter(condition), key[-1]), key
    ).filter(condition)


def keep_last_selected(
    rows: DataFrame, key: Sequence[str], select: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like ``keep_latest_where``, but for a filter that varies by series, such as a per-symbol cursor.

    The leading key columns identify the series, and bounds are computed per series.
    """
    *series_keys, range_column = key
    if not series_keys:
        return select(
            keep_latest(prune_to_bounds(rows, select(rows), range_column), key)
        )
    bounds = materialize(
        select(rows)
        .groupBy(*series_keys)
        .agg(F.min(range_column).alias("_from"), F.max(range_column).alias("_to"))
    )
    pruned = prune_to_bounds(
        rows,
        bounds.select(explode(array("_from", "_to")).alias(range_column)),
        range_column,
    )
    in_bounds = col(range_column).between(col("_from"), col("_to")) | isnull(
        range_column
    )
    return select(
        keep_latest(lookup(pruned, bounds, series_keys, "left_semi", in_bounds), key)
    )


def keep_last_of_keys(
    rows: DataFrame, key: Sequence[str], select: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like ``keep_last_selected``, but for a filter on key columns only, which is safe to apply before deduplication.

    An initial scan of just the key and version columns finds the version range for which full rows must be read.
    """
    if VERSION_COLUMN in rows.columns:
        rows = prune_to_bounds(rows, select(rows), VERSION_COLUMN)
    return keep_latest(select(rows), key)


def get_newer_versions(
    rows: DataFrame, stored: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return the latest version of each key in ``rows``, unless ``stored`` has the same or a newer version.

    Each key's stored version number sorts ahead of its incoming rows, so full rows are shuffled only once.
    """
    if stored is None:
        return keep_latest(rows, key)
    require_columns(rows, key)
    stored_versions = (
        semi_join_keys(stored, rows.select(*key))
        .groupBy(*key)
        .agg(F.max(VERSION_COLUMN).alias("_stored"))
    )
    combined = rows.unionByName(
        stored_versions.dropna(subset="_stored"), allowMissingColumns=True
    )
    window = Window.partitionBy(*reversed(key)).orderBy(
        desc("_stored"), desc(VERSION_COLUMN)
    )
    top_two = combined.withColumn("_place", row_number().over(window)).filter(
        "_place <= 2"
    )
    candidates = top_two.withColumn("_stored", F.max("_stored").over(window))
    is_latest = col("_place") == when(isnull("_stored"), 1).otherwise(2)
    return candidates.filter(
        is_latest & ~false_if_null(col("_stored") >= col(VERSION_COLUMN))
    ).drop("_stored", "_place")


def choose_dedup_key(
    dataset: Dataset, columns: Iterable[str]
) -> tuple[str, ...] | None:
    """Return the dataset's highest-priority key whose columns are all present."""
    available_columns = set(columns)
    return next(
        (key for key in dataset.keys if available_columns.issuperset(key)), None
    )


def deduplicate(
    rows: DataFrame,
    dataset: Dataset,
    keep_first: bool = False,
    resolution: int = MILLISECOND,
) -> DataFrame:
    """Keep one row per key and add a ``versions`` count. The key is chosen based on the available columns.

    A ``time`` key column is compared as a UTC timestamp truncated to ``resolution`` microseconds, regardless of
    encoding, or by its raw text if it cannot be parsed. If there is no usable key, all rows are kept.
    """
    key = choose_dedup_key(dataset, rows.columns)
    if key is None:
        logger.warning("%s has no usable key; keeping all rows", dataset.name)
        return rows.withColumn("versions", lit(1).cast("bigint"))
    return _deduplicate_by_key(
        rows, _dedup_key_columns(rows, key, resolution), keep_first
    )


@dataclass(frozen=True)
class DedupScope:
    """The subset of a table to deduplicate: rows at or after the ``start_time`` of their series.

    ``starts`` has one row per series; its other columns, such as ``symbol``, form the series key.
    """

    starts: DataFrame
    time_column: str = "time"

    @property
    def series(self) -> list[str]:
        return [column for column in self.starts.columns if column != "start_time"]


def deduplicate_scoped(
    rows: DataFrame, dataset: Dataset, scopes: Sequence[DedupScope]
) -> DataFrame:
    """Keep the latest version of the rows in any scope and pass all other rows through unchanged.

    Adds an ``in_scope`` flag; only rows in scope are shuffled. Scopes that reference missing columns
    are skipped, and if none remain, the whole table is in scope.
    """
    valid_scopes = [
        scope
        for scope in scopes
        if not missing_columns(rows, [*scope.series, scope.time_column])
    ]
    if len(valid_scopes) < len(scopes):
        logger.warning(
            "skipping %d scope(s) that need columns %s lacks",
            len(scopes) - len(valid_scopes),
            dataset.name,
        )
    flagged = rows.withColumn("in_scope", lit(not valid_scopes))
    for scope in valid_scopes:
        in_scope = col("in_scope") | false_if_null(
            _instant(rows, scope.time_column) >= col("start_time")
        )
        flagged = lookup(flagged, materialize(scope.starts), scope.series)
        flagged = flagged.withColumn("in_scope", in_scope).drop("start_time")
    deduplicated = deduplicate(flagged.filter("in_scope"), dataset, resolution=1).drop(
        "versions"
    )
    return deduplicated.unionByName(flagged.filter("NOT in_scope"))


def _instant(rows: DataFrame, column: str) -> Column:
    return as_timestamp(column, rows.schema[column].dataType)


def _dedup_key_columns(
    rows: DataFrame, key: Sequence[str], resolution: int
) -> dict[str, Column]:
    """Build the grouping columns, replacing ``time`` with a truncated timestamp and a raw-value fallback."""
    key_columns = {column: col(column) for column in reversed(key) if column != "time"}
    if "time" not in key:
        return key_columns
    truncated_time = floor_div(epoch_micros(_instant(rows, "time")), resolution)
    return {
        "_instant": truncated_time,
        **key_columns,
        "_unreadable": when(isnull("_instant"), col("time")),
    }


def _deduplicate_by_key(
    rows: DataFrame, key: Mapping[str, Column], keep_first: bool
) -> DataFrame:
    agg_func = min_by if keep_first else max_by
    aggregations = [
        agg_func(column, VERSION_COLUMN).alias(column)
        for column in rows.columns
        if column not in key
    ]
    deduplicated = (
        rows.withColumns(dict(key))
        .groupBy(*key)
        .agg(*aggregations, count("*").alias("versions"))
    )
    return deduplicated.select(*rows.columns, "versions")
