"""Publish a consistent copy of a live store so that dashboards never see a partial update.

Each publication is a ``<target>/copy-<n>`` directory with one plain Parquet directory per table and dashboard view.
A history table whose view exposes all its rows and values shares that view's directory instead of being written twice.
Readers use the highest-numbered copy that has a ``_PUBLISHED`` marker, which is written last and atomically.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tradelake.datasets import (
    DEFAULT_HISTORY_DATASETS,
    SNAPSHOT_RUNS,
    TICKS,
    Dataset,
    get_history_datasets,
)
from tradelake.errors import MissingDataError
from tradelake.functions.times import TimeLike, as_timestamp, utc_literal
from tradelake.jobs.recording import RECORD_TABLES, record_runs
from tradelake.jobs.update import store_newer_versions
from tradelake.jobs.views import (
    DASHBOARD_PREFIX,
    DASHBOARD_VIEWS,
    build_views,
    get_view_columns,
)
from tradelake.session import run_concurrently
from tradelake.sources.feed import Feed
from tradelake.sources.paths import Location, PathName
from tradelake.sources.store import COMPACT_PARQUET, Store

_COPY, _MARKER = "copy-", "_PUBLISHED"


def refresh_dashboards(
    feed: Feed,
    store: Store,
    target: PathName,
    since: TimeLike | None = None,
    before: TimeLike | None = None,
    datasets: Iterable[str] = (*DEFAULT_HISTORY_DATASETS, TICKS.name),
) -> str:
    """Load new history and snapshot runs, publish the store with its dashboard views, and return the copy's path.

    ``since`` and ``before`` limit the refresh to rows received or observed in that half-open range.
    Reloading the same rows is idempotent.
    """

    def filter_time_range(df: DataFrame, column: str) -> DataFrame:
        time = as_timestamp(column, df.schema[column].dataType)
        df = df if since is None else df.filter(time >= utc_literal(since))
        return df if before is None else df.filter(time < utc_literal(before))

    def load_dataset(dataset: Dataset) -> int:
        if dataset == SNAPSHOT_RUNS:
            return record_runs(
                filter_time_range(feed.read(dataset, since), "observed_at"),
                feed,
                store,
                None,
                RECORD_TABLES,
            )
        return store_newer_versions(
            store,
            dataset,
            filter_time_range(feed.read_checked(dataset, since), "received_at"),
        )

    run_concurrently(
        store.spark, load_dataset, [*get_history_datasets(datasets), SNAPSHOT_RUNS]
    )
    return publish(store, target)


def publish(
    store: Store, target: PathName, on_copied: Callable[[str], None] | None = None
) -> str:
    """Copy the tables and dashboard views of ``store`` to ``target``, switch readers to the copy, and return its path.

    Table versions are pinned before copying starts, so concurrent updates are safe. ``on_copied`` is called with
    each table or view name once it is written. If anything fails, readers stay on the previous copy.
    """
    destination = Location(store.spark, target)
    if f"{destination.uri}/".startswith(f"{store.location.uri}/"):
        raise ValueError("the target must lie outside the store that is published")
    tables = store.read_all()
    if not tables:
        raise MissingDataError(f"there is no store at {store.path}")
    copy_dir = (
        destination
        / f"{_COPY}{max(destination.numbered_children(_COPY), default=0) + 1}"
    )
    shared_view_columns = {
        name: columns
        for name, df in tables.items()
        if (columns := get_view_columns(name, df))
    }

    def write_table_or_view(item: tuple[str, DataFrame]) -> dict[str, dict]:
        name, df = item
        entries = {name: df.schema.jsonValue()}
        if name in shared_view_columns:
            for view_name, view_df in build_views(
                tables, {name: DASHBOARD_VIEWS[name]}, DASHBOARD_PREFIX
            ).items():
                entries[name] |= {
                    "folder": view_name,
                    "columns": shared_view_columns[name],
                }
                entries[view_name], name, df = (
                    view_df.schema.jsonValue(),
                    view_name,
                    view_df,
                )
        df.write.options(**COMPACT_PARQUET).parquet(f"{copy_dir.path}/{name}")
        if on_copied is not None:
            for copied_name in entries:
                on_copied(copied_name)
        return entries

    def write_all(dfs: dict[str, DataFrame]) -> dict[str, dict]:
        return reduce(
            or_, run_concurrently(store.spark, write_table_or_view, dfs.items()), {}
        )

    manifest = write_all(tables)
    copied_tables = {
        name: _read_table_or_view(copy_dir, name, manifest[name]) for name in tables
    }
    remaining_views = {
        name: view
        for name, view in DASHBOARD_VIEWS.items()
        if name not in shared_view_columns
    }
    manifest |= write_all(build_views(copied_tables, remaining_views, DASHBOARD_PREFIX))
    (copy_dir / _MARKER).create_text(json.dumps(manifest))
    return copy_dir.path


def register_published_views(spark: SparkSession, target: PathName) -> list[str]:
    """Register every table and view of the latest publication as a temp view, and return their names."""
    published = read_published(spark, target)
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    return list(published)


def read_published(spark: SparkSession, target: PathName) -> dict[str, DataFrame]:
    """Read the tables and views of the latest complete publication, keyed by name."""
    destination = Location(spark, target)
    for version in reversed(destination.numbered_children(_COPY)):
        copy_dir = destination / f"{_COPY}{version}"
        if (copy_dir / _MARKER).exists():
            manifest = json.loads((copy_dir / _MARKER).read_text())
            return {
                name: _read_table_or_view(copy_dir, name, entry)
                for name, entry in manifest.items()
            }
    raise MissingDataError(f"nothing is published at {target}")


def _read_table_or_view(copy_dir: Location, name: str, entry: dict) -> DataFrame:
    """Read a published table or view using its manifest entry.

    ``entry`` holds the schema, plus the ``folder`` and physical ``columns`` if the directory is shared.
    """
    schema = StructType.fromJson(entry)
    columns = zip(entry.get("columns", schema.names), schema, strict=True)
    file_schema = StructType(
        [
            StructField(column, field.dataType, True, field.metadata)
            for column, field in columns
        ]
    )
    return (
        copy_dir.spark.read.schema(file_schema)
        .parquet(f"{copy_dir.path}/{entry.get('folder', name)}")
        .toDF(*schema.names)
    )
