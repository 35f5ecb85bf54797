"""Audit log of store updates: rows written, duration and failures."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tradelake.functions.numbers import zero_if_null
from tradelake.functions.times import utc_or_now
from tradelake.sources.store import Store

_SCHEMA = """dataset string, run_end timestamp_ntz, rows_written bigint, rows_stored bigint,
    duration_seconds double, finished_at timestamp_ntz, error string"""


@dataclass
class UpdateRecord:
    """A single attempt to update a dataset. ``run_end`` is the end of the time range a batch update fetched."""

    dataset: str
    run_end: datetime | None = None
    rows_written: int = 0
    rows_stored: int | None = None
    duration_seconds: float | None = None
    finished_at: datetime | None = None
    error: str | None = None


class UpdateLog:
    """Update log with one small file per record, so logging needs no lock and works even when jobs fail."""

    def __init__(self, store: Store):
        self._folder = store.location / "_monitoring/updates"

    @contextmanager
    def track(
        self, dataset: str, run_end: datetime | None = None
    ) -> Iterator[UpdateRecord]:
        """Time the block and log its record, whether it succeeds or raises."""
        record = UpdateRecord(dataset, run_end)
        start_time = time.monotonic()
        try:
            yield record
        except BaseException as error:
            record.error = f"{type(error).__name__}: {error}".splitlines()[0]
            raise
        finally:
            record.duration_seconds, record.finished_at = (
                time.monotonic() - start_time,
                utc_or_now(),
            )
            record_json = json.dumps(asdict(record), default=datetime.isoformat)
            (self._folder / f"{uuid.uuid4().hex}.json").create_text(record_json)

    def read(self) -> DataFrame:
        spark = self._folder.spark
        if not self._folder.exists():
            return spark.createDataFrame([], _SCHEMA)
        return spark.read.schema(_SCHEMA).json(self._folder.path)

    def totals(self) -> DataFrame:
        """Aggregate alerting metrics per dataset: updates, failures, rows written, duration and last success time."""
        return (
            self.read()
            .groupBy("dataset")
            .agg(
                count("*").alias("updates"),
                count("error").alias("failures"),
                zero_if_null(F.sum("rows_written")).alias("rows_written"),
                F.sum("duration_seconds").alias("duration_seconds"),
                F.max(when(isnull("error"), col("finished_at"))).alias("last_success"),
            )
        )
