"""Batch and streaming readers for the raw data that collectors fetch from the terminals."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradelake.arguments import require_choice
from tradelake.datasets import RATES, SYMBOLS, TICKS, TIMEFRAMES, Dataset
from tradelake.errors import MissingDataError
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframes
from tradelake.functions.times import TimeLike, to_utc, utc_literal
from tradelake.operators.dedup import keep_latest
from tradelake.operators.quotes import latest_ticks, with_spread
from tradelake.operators.validation import validate_schema
from tradelake.sources.files import FORMATS, load
from tradelake.sources.paths import Location, PathName

# Collectors may partition a dataset by this column, the UTC date of ``received_at``.
DELIVERY_DATE = "received_date"


@dataclass(frozen=True)
class Feed:
    """A directory with one ``<dataset>.<file_format>`` file or directory per dataset, in Parquet, JSON Lines or CSV.

    A dataset's files may be nested at any depth. If all its top-level entries are named ``column=value``, they
    are read as partitions. Batch and streaming reads discover the same files.
    """

    spark: SparkSession
    folder: PathName
    file_format: str = "parquet"
    received_by: TimeLike | None = None
    max_files_per_batch: int = 1_000

    def __post_init__(self) -> None:
        require_choice("format", self.file_format, FORMATS)

    def path(self, dataset: Dataset) -> str:
        return f"{self.folder}/{dataset.name}.{self.file_format}"

    def as_of(self, timestamp: TimeLike) -> Feed:
        """Return a point-in-time view of the feed at ``timestamp``, for reproducible runs and backfills."""
        return replace(self, received_by=timestamp)

    def has(self, dataset: Dataset) -> bool:
        return Location(self.spark, self.path(dataset)).exists()

    def read(self, dataset: Dataset, about: TimeLike | None = None) -> DataFrame:
        """Read the dataset with its declared schema, including duplicates and superseded versions.

        Pass the earliest event time needed as ``about`` to prune older delivery date partitions. A one-day
        buffer allows for servers whose clocks run ahead of UTC.
        """
        df = self._load(dataset, dataset.schema)
        if about is not None and DELIVERY_DATE in df.columns:
            df = df.filter(
                col(DELIVERY_DATE) >= to_utc(about).date() - timedelta(days=1)
            )
        if self.received_by is not None and "received_at" in df.columns:
            df = df.filter(col("received_at") <= utc_literal(self.received_by))
        return df.select(dataset.columns)

    def read_as_delivered(self, dataset: Dataset) -> DataFrame:
        """Read all rows with the schema inferred from the files."""
        return self._load(dataset, None)

    def read_checked(
        self, dataset: Dataset, about: TimeLike | None = None
    ) -> DataFrame:
        """Validate required columns, then ``read``. Missing columns would otherwise be read as nulls."""
        validate_schema(
            self.read_as_delivered(dataset), dataset, also_required=dataset.key
        )
        return self.read(dataset, about)

    def current(self, dataset: Dataset) -> DataFrame:
        """Deduplicate by natural key, keeping the latest version, or an arbitrary copy for unversioned logs."""
        return keep_latest(self.read(dataset), dataset.key)

    def stream(self, dataset: Dataset) -> DataFrame:
        """Read the dataset as a stream that picks up files as collectors deliver them."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        # Use a glob so the path can be a single file or a directory that does not exist yet.
        glob = f"{self.folder}/{{{dataset.name}}}.{self.file_format}"
        return load(
            reader, glob, dataset.schema, self.file_format, **self._options(dataset)
        ).select(dataset.columns)

    def listed_symbols(self) -> DataFrame:
        """Return the distinct symbols in the symbol metadata history."""
        return self.read(SYMBOLS).select("symbol").distinct()

    def latest_quotes(self) -> DataFrame:
        """Return each symbol's latest quote with its relative spread."""
        return with_spread(
            latest_ticks(self.read(TICKS)).select("symbol", "time_msc", "bid", "ask")
        )

    def timeframes(self) -> Timeframes:
        """Return the feed's timeframes, falling back to the standard ones if the dataset is missing."""
        return (
            Timeframes(dict(self.read(TIMEFRAMES).collect()))
            if self.has(TIMEFRAMES)
            else STANDARD_TIMEFRAMES
        )

    def _load(self, dataset: Dataset, schema: str | None) -> DataFrame:
        if not self.has(dataset):
            raise MissingDataError(f"the feed has no {self.path(dataset)}")
        return load(
            self.spark.read,
            self.path(dataset),
            schema,
            self.file_format,
            **self._options(dataset),
        )

    def _options(self, dataset: Dataset) -> dict[str, object]:
        """Return the reader options for discovering a dataset's files.

        Bars and ticks contain no free text, so ``multiLine`` is disabled to make their CSV files splittable.
        """
        location = Location(self.spark, self.path(dataset))
        is_partitioned = (
            0 < location.count_children("[!._]*=*") == location.count_children("[!._]*")
        )
        discovery_options = (
            {"basePath": location.path}
            if is_partitioned
            else {"recursiveFileLookup": True}
        )
        return discovery_options | (
            {"multiLine": False} if dataset in (RATES, TICKS) else {}
        )
