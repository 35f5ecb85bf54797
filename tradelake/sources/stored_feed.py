"""Adapter that exposes a store through the feed interface, so the same reports can run on either."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tradelake.datasets import SNAPSHOT_RUNS, TICKS, Dataset
from tradelake.functions.times import as_timestamp, epoch_seconds
from tradelake.sources.feed import Feed
from tradelake.sources.paths import PathName
from tradelake.sources.store import Store, Table

LATEST_QUOTES = "latest_quotes"

Source = PathName | Store


def open_source(spark: SparkSession, source: Source) -> Feed:
    """Open a feed directory or a store as a ``Feed``."""
    return (
        StoredFeed(spark, source.path)
        if isinstance(source, Store)
        else Feed(spark, source)
    )


class StoredFeed(Feed):
    """A read-only feed backed by a store. Stored rows are assumed to be current and are not deduplicated again."""

    def has(self, dataset: Dataset) -> bool:
        return self._table(dataset.name).exists()

    def current(self, dataset: Dataset) -> DataFrame:
        return self.read(dataset)

    def stream(self, dataset: Dataset) -> DataFrame:
        raise ValueError("a store cannot be read as a stream")

    def latest_quotes(self) -> DataFrame:
        """Read the latest quotes from the streaming job's table, falling back to the stored ticks."""
        table = self._table(LATEST_QUOTES)
        if not table.exists() and self.has(TICKS):
            return super().latest_quotes()
        return table.read().select(
            "symbol", "time_msc", "bid", "ask", "spread_ratio", "quote_ok"
        )

    def _load(self, dataset: Dataset, schema: str | None) -> DataFrame:
        df = self._table(dataset.name).read()
        if dataset == SNAPSHOT_RUNS:
            for record_type in ("account", "terminal"):
                snapshot_df = self._table(f"{record_type}_snapshots").read()
                record_struct = struct(
                    *snapshot_df.drop("run_id", "login").columns
                ).alias(record_type)
                df = df.join(
                    snapshot_df.select("run_id", record_struct), "run_id", "left"
                )
        if schema is None:
            return df
        return df.select(
            *(
                _to_feed_column(df, field).alias(field.name)
                for field in StructType.fromDDL(schema)
            )
        )

    def _table(self, name: str) -> Table:
        return Store(self.spark, self.folder).table(name)


def _to_feed_column(df: DataFrame, field: StructField) -> Column:
    """Return a stored column with timestamps in the collectors' encoding, or nulls if the column is missing."""
    if field.name not in df.columns:
        return lit(None).cast(field.dataType)
    stored_type = df.schema[field.name].dataType
    if field.dataType == TimestampNTZType():
        return as_timestamp(field.name, stored_type)
    return (
        epoch_seconds(field.name)
        if stored_type == TimestampNTZType()
        else col(field.name)
    )
