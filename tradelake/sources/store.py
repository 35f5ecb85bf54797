"""Named Parquet tables with safe append, overwrite and upsert operations.

Plain Parquet has no MERGE, and rewriting files in place loses rows if a job fails midway. Each write is
therefore a regular Spark write to a new ``<table>/_batch=<n>`` directory, committed by adding a manifest next
to the data files. Write cost is proportional to the data written, readers get a consistent snapshot, and
incomplete writes are never visible. Reads filter out superseded rows with a single anti join (merge-on-read).
Each table supports one writer at a time.

Tables with an event time column are partitioned by day on every write, and files are sorted by the lookup columns.
Reads never write, so a store can be read-only.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, xxhash64
from pyspark.sql.types import StructType

from tradelake.arguments import require_choice
from tradelake.datasets import SERIES_KEYS
from tradelake.errors import (
    ConcurrentWriteError,
    MissingDataError,
    SchemaError,
    TableExistsError,
)
from tradelake.functions.times import TimeLike, utc_range, in_time_range
from tradelake.operators.dedup import keep_latest
from tradelake.operators.joins import lookup
from tradelake.operators.validation import require_columns
from tradelake.sources.manifest import Batch, Manifest
from tradelake.sources.paths import Location, PathName

WRITE_MODES = ("append", "replace", "fail")

# Above this many batches, the small recent ones are compacted into one.
MAX_BATCHES = 32

# Timestamps, tickets and sequence numbers increase in small steps, which suits Parquet v2 delta encoding.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

# Metadata columns: the batch number, whether the row supersedes earlier rows with the same key, whether it is
# a tombstone, and its UTC date if the table has an event time column.
_BATCH = "_batch"
_REPLACES = "_replaces"
_DELETED = "_deleted"
_DAY = "_day"
_BOOKKEEPING = (
    StructType()
    .add(_DELETED, "boolean")
    .add(_BATCH, "long")
    .add(_REPLACES, "boolean")
    .add(_DAY, "date")
)
_MANIFEST = "_manifest.json"

# Files are sorted by whichever of these columns the table has, then by time, so filters on them can skip pages.
_LOOKUP_COLUMNS = ("run_id", "attempt_id", "position_id", "symbol", "timeframe")
_TIME_COLUMNS = ("host_time", "time", "time_setup")


class Table:
    """A single table in a store."""

    def __init__(self, location: Location):
        self._location = location

    def exists(self) -> bool:
        return self._manifest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return _drop_tombstones_and_metadata(
            self._unreplaced(self._required_manifest())
        )

    def read_between(self, start: TimeLike, end: TimeLike) -> DataFrame:
        """Return rows with an event time from ``start`` to ``end`` inclusive, pruning other day partitions."""
        df = self._unreplaced(self._required_manifest())
        if (time_column := _get_event_time_column(df)) is None:
            raise SchemaError(f"table {self._location.name} is not ordered by time")
        partition_filter = isnull(_DAY) | col(_DAY).between(
            *(bound.date() for bound in utc_range(start, end))
        )
        return _drop_tombstones_and_metadata(
            df.filter(partition_filter & in_time_range(time_column, start, end))
        )

    def read_if_exists(self) -> DataFrame | None:
        manifest = self._manifest()
        return (
            None
            if manifest is None
            else _drop_tombstones_and_metadata(self._unreplaced(manifest))
        )

    def newest_times(self, series_keys: Sequence[str]) -> DataFrame:
        """Return a few rows per series, one of which has the latest ``time`` written for that series.

        Reads the summaries written with each batch. Falls back to the full table if any summary is missing.
        """
        manifest = self._required_manifest()
        summaries = [self._summary(batch, series_keys) for batch in manifest.batches]
        if not all(summary.exists() for summary in summaries):
            return _drop_tombstones_and_metadata(self._scan(manifest))
        reader = self._location.spark.read.schema(
            StructType([manifest.schema[name] for name in (*series_keys, "time")])
        )
        return reader.parquet(*[summary.path for summary in summaries])

    def write(
        self, df: DataFrame, if_exists: str = "fail", key: Sequence[str] = ()
    ) -> int:
        """Write in ``append``, ``replace`` or ``fail`` mode and return the number of rows written.

        If ``key`` is given, ``df`` is deduplicated by keeping the highest ``ingest_seq`` per key,
        and its rows replace any existing rows with the same key.
        """
        require_choice("write mode", if_exists, WRITE_MODES)
        if key:
            df = keep_latest(df, key)
        if if_exists == "fail" and self.exists():
            raise TableExistsError(f"table {self._location.name} already exists")
        base_manifest = self._manifest() if if_exists == "append" else None
        return self._add_batch(df, base_manifest, key)

    def upsert(
        self, df: DataFrame, key: Sequence[str], delete: DataFrame | None = None
    ) -> int:
        """Upsert ``df``, which must have one row per key, and return the number of changes written.

        Keys in ``delete`` are deleted in the same commit, unless they also appear in ``df``.
        """
        require_columns(df, key)
        return self._add_batch(df, self._manifest(), key, delete)

    def compact(self) -> None:
        """Rewrite the table as one batch without superseded rows, partitioned by day if it has an event time."""
        self._merge(self._required_manifest(), untouched=())

    def unused_folders(self) -> list[str]:
        """List batch directories that new readers do not need. Cleanup is left to the owner's retention policy."""
        live = [batch.number for batch in self._required_manifest().batches]
        return [
            self._folder(number).path
            for number in self._numbers()
            if number not in live and number < live[-1]
        ]

    def _unreplaced(self, manifest: Manifest) -> DataFrame:
        df = self._scan(manifest)
        upsert_batches = [
            batch for batch in manifest.batches[1:] if batch.replacing_rows
        ]
        if not upsert_batches:
            return df
        upserted_keys = self._scan(
            manifest.with_batches(upsert_batches), f"{_REPLACES}=true"
        )
        upserted_keys = upserted_keys.select(*manifest.key, col(_BATCH).alias("_later"))

        def drop_superseded(candidates: DataFrame) -> DataFrame:
            return lookup(
                candidates,
                upserted_keys,
                manifest.key,
                "left_anti",
                col(_BATCH) < col("_later"),
            )

        lower_bounds = [batch.lowest_replacing for batch in upsert_batches]
        if None in lower_bounds:
            return drop_superseded(df)
        # Rows below the lowest replaced key, usually most of the table, can skip the anti join.
        key_position = manifest.key_position()
        overlapping_df = df.filter(
            (key_position >= min(lower_bounds)) | key_position.isNull()
        )
        return df.filter(key_position < min(lower_bounds)).unionByName(
            drop_superseded(overlapping_df)
        )

    def _scan(self, manifest: Manifest, subfolder: str = "") -> DataFrame:
        reader = self._location.spark.read.schema(
            StructType([*manifest.schema, *_BOOKKEEPING])
        )
        paths = [
            f"{self._folder(batch.number).path}/{subfolder}"
            for batch in manifest.batches
        ]
        return reader.option("basePath", self._location.path).parquet(*paths)

    def _add_batch(
        self,
        df: DataFrame,
        base_manifest: Manifest | None,
        key: Sequence[str],
        delete: DataFrame | None = None,
    ) -> int:
        base_manifest = (base_manifest or Manifest(df.schema)).admitting(df.schema, key)
        changes = df.withColumn(_DELETED, lit(False))
        if delete is not None:
            changes = changes.unionByName(
                delete.select(*key, lit(True).alias(_DELETED)), allowMissingColumns=True
            )
        may_replace = base_manifest.may_hold_key() if key else lit(False)
        manifest = self._commit(
            changes.withColumn(_REPLACES, may_replace), base_manifest
        )
        if len(manifest.batches) > MAX_BATCHES:
            self._merge(manifest, untouched=manifest.settled_batches())
        return manifest.batches[-1].rows

    def _merge(self, manifest: Manifest, untouched: Sequence[Batch]) -> None:
        """Compact all batches after the ``untouched`` ones into a single batch."""
        df = self._unreplaced(
            manifest.with_batches(manifest.batches[len(untouched) :])
        ).drop(_BATCH)
        if not untouched:
            df = df.filter(~col(_DELETED)).withColumn(_REPLACES, lit(False))
        if _get_event_time_column(df) is None:
            df = df.repartitionByRange(
                *_get_sort_columns(df),
                *manifest.key[::-1],
                xxhash64(*manifest.schema.names),
            )
        self._commit(df, manifest.with_batches(untouched))

    def _commit(self, df: DataFrame, base_manifest: Manifest) -> Manifest:
        """Write ``df`` as a new batch, then commit a manifest that appends it to the batches in ``base_manifest``."""
        initial_manifest = self._manifest()
        number = max(self._numbers(), default=0) + 1
        metrics = Observation()
        observed_df = _sort_for_write(df).observe(
            metrics,
            count("*").alias("rows"),
            count_if(_REPLACES).alias("replacing_rows"),
            F.max(base_manifest.key_position()).alias("highest"),
            F.min(when(col(_REPLACES), base_manifest.key_position())).alias(
                "lowest_replacing"
            ),
        )
        observed_df.write.options(**COMPACT_PARQUET).partitionBy(
            _REPLACES, _DAY
        ).parquet(self._folder(number).path)
        manifest = base_manifest.with_batches(
            [*base_manifest.batches, Batch(number, **metrics.get)]
        )
        self._summarise(manifest.with_batches(manifest.batches[-1:]))
        if self._manifest() != initial_manifest:
            raise ConcurrentWriteError(
                f"another job wrote to table {self._location.name} meanwhile"
            )
        (self._folder(number) / _MANIFEST).create_text(manifest.to_json())
        return manifest

    def _summarise(self, manifest: Manifest) -> None:
        """Write a batch summary with the latest time per price series. Skips orders and deals, which have tickets."""
        columns = manifest.schema.names
        if {"symbol", "time"} <= set(columns) and "ticket" not in columns:
            keys = [column for column in SERIES_KEYS if column in columns]
            summary = (
                _drop_tombstones_and_metadata(self._scan(manifest))
                .groupBy(keys)
                .agg(F.max("time").alias("time"))
            )
            summary.write.parquet(self._summary(manifest.batches[0], keys).path)

    def _summary(self, batch: Batch, series_keys: Sequence[str]) -> Location:
        return self._folder(batch.number) / f"_newest/{'-'.join(series_keys)}"

    def _manifest(self) -> Manifest | None:
        files = (
            self._folder(number) / _MANIFEST for number in reversed(self._numbers())
        )
        return next(
            (Manifest.from_json(file.read_text()) for file in files if file.exists()),
            None,
        )

    def _required_manifest(self) -> Manifest:
        if (manifest := self._manifest()) is None:
            raise MissingDataError(f"there is no table at {self._location.path}")
        return manifest

    def _numbers(self) -> list[int]:
        return self._location.numbered_children(f"{_BATCH}=")

    def _folder(self, number: int) -> Location:
        return self._location / f"{_BATCH}={number}"


@dataclass(frozen=True)
class Store:
    """A directory of tables."""

    spark: SparkSession
    path: PathName

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def table(self, name: str) -> Table:
        if not _is_valid_table_name(name):
            raise ValueError(
                f"{name!r} is no table name; use letters, digits and underscores"
            )
        return Table(self.location / name)

    def read_all(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Return a snapshot of every table, or of those in ``names`` that exist, keyed by table name."""
        if names is None:
            names = sorted(filter(_is_valid_table_name, self.location.children()))
        tables = {name: self.table(name).read_if_exists() for name in names}
        return {name: df for name, df in tables.items() if df is not None}


def _is_valid_table_name(name: str) -> bool:
    return re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name) is not None


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter(~col(_DELETED)).drop(*_BOOKKEEPING.names)


def _sort_for_write(df: DataFrame) -> DataFrame:
    if time_column := _get_event_time_column(df):
        # Rebalance to split skewed days across tasks and coalesce small days into one task.
        df = df.withColumn(_DAY, col(time_column).cast("date")).hint("rebalance", _DAY)
    else:
        df = df.withColumn(_DAY, lit(None).cast("date"))
    return df.sortWithinPartitions(_REPLACES, _DAY, *_get_sort_columns(df))


def _get_sort_columns(df: DataFrame) -> list[str]:
    return [
        column
        for column in (*_LOOKUP_COLUMNS, _get_event_time_column(df))
        if column in df.columns
    ]


def _get_event_time_column(df: DataFrame) -> str | None:
    """Return the name of the event time column, if any. Snapshot tables are organised by run and have none."""
    timestamp_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz" and "run_id" not in df.columns
    ]
    return next((name for name in _TIME_COLUMNS if name in timestamp_columns), None)
