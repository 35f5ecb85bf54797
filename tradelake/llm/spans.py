"""Utilities for merging byte ranges and removing them from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) ranges into a sorted ``spans`` array per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        ranges.select("doc", "start", "end")
        .distinct()
        .withColumn("opens", col("start") > previous_max_end)
    )
    with_span_ids = flagged.withColumn("span", count_if("opens").over(doc_window))
    spans = with_span_ids.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def without(data: Column, starts: Column, ends: Column) -> Column:
    """Remove the given byte ranges from ``data``. The resulting string may not be valid UTF-8."""
    gap_starts = concat(array(lit(0)), ends)
    gap_ends = concat(starts, array(length(data)))
    substrings = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(substrings, "")
