"""Helpers for passing input rows through an operator, regardless of their ids and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def document_key(*content_cols: str) -> Column:
    """Build a null-safe join key that distinguishes rows with the same id but different content."""
    return struct(
        col("doc_id").alias("id"), xxhash64("text", *content_cols).alias("content")
    ).alias("doc")


def key_type(df: DataFrame) -> str:
    """Return the type string of the ``doc`` column, for the output schema of a UDF that passes it through."""
    return df.schema["doc"].dataType.simpleString()


def wrap_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(struct("*").alias("row"), *columns)


def wrap_distinct_rows(df: DataFrame, *content_cols: str) -> DataFrame:
    """Wrap the input rows and deduplicate them on the ``doc`` key.

    Each task deduplicates locally before the shuffle, so heavily duplicated rows do not cause skew. An inner
    join to materialized keys reuses that shuffle, provided that the key's fields are nullable on both sides.
    """
    wrapped = wrap_rows(df, document_key(*content_cols))
    return wrapped.withColumn("doc", col("doc").cast(key_type(wrapped))).dropDuplicates(
        ["doc"]
    )


def unwrap_rows(df: DataFrame, *result_cols: str, **computed_cols: Column) -> DataFrame:
    """Restore the wrapped input columns and append the results. A result replaces an input column of the same name."""
    results = {name: col(name) for name in result_cols} | computed_cols
    combined = df.select(
        "row",
        struct(*(value.alias(name) for name, value in results.items())).alias("result"),
    )
    inputs = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return combined.select(
        *(inputs | {name: col("result")[name].alias(name) for name in results}).values()
    )
