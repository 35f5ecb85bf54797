"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tradelake import Feed
from tradelake.datasets import Dataset

NAN, INF = math.nan, math.inf
BASE_TIME = datetime(2024, 1, 1)
BASE_EPOCH_SECONDS = 1_704_067_200
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InArrow|InPandas"
)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus an offset given as ``timedelta`` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_dataset_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Mapping], first_seq: int = 1
) -> DataFrame:
    """Create a DataFrame with the dataset's schema and default ingestion metadata.

    Unless a row overrides them, ``ingest_seq`` follows input order and ``received_at`` is ``BASE_TIME``.
    """
    records = [
        {"ingest_seq": seq, "received_at": BASE_TIME, **row}
        for seq, row in enumerate(rows, first_seq)
    ]
    return frame(spark, dataset.schema, records)


def write_feed_file(
    feed: Feed, dataset: Dataset, rows: Iterable[Mapping], first_seq: int = 1
) -> None:
    """Append the rows to a feed as a single Parquet file."""
    make_dataset_df(feed.spark, dataset, rows, first_seq).coalesce(1).write.mode(
        "append"
    ).parquet(feed.path(dataset))


def evaluate_column(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], column: Column
) -> list:
    """Evaluate ``column`` for each row in input order, using Spark codegen as for real tables."""
    input_df = frame(spark, schema, rows).coalesce(1)
    return [row[0] for row in input_df.select(column).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for rounding error in floating-point sums."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.execute(statement)


def column_types(result: duckdb.DuckDBPyConnection) -> list[tuple[str, str]]:
    """Return the schema of a DuckDB result in ``DataFrame.dtypes`` format."""
    return [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    result = run_sql(data_dir, statement)
    expected_dtypes = column_types(result)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), result.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``df`` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the ``with`` block."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_write(df: DataFrame):
        plans.append(physical_plan(df))
        return original_write(df)

    with patch.object(df_class, "write", property(record_write)):
        yield plans


def count_scanned_rows(df: DataFrame) -> int:
    """Return the file scan's output row count. ``df`` must have been collected with AQE disabled."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written. ``df`` must have been collected with AQE disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _sort_key(row: tuple) -> list:
    def key(value: object) -> tuple:
        if isinstance(value, tuple):
            return 1, _sort_key(value)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return [key(value) for value in row]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
