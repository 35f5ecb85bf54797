"""Skew-aware operators must match their naive equivalents and distribute hot keys across tasks."""

import random
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    last,
    raise_error,
    row_number,
    when,
)

from tests.support import frame, physical_plan, settings, collect_sorted_tuples, values
from tradelake.operators.dedup import keep_latest
from tradelake.operators.joins import lookup
from tradelake.operators.quotes import latest_ticks
from tradelake.operators.ranking import last_n_rows, number_rows, top_n_per_key
from tradelake.operators.timeline import Timeline, as_of
from tradelake.staging import materialize

TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def random_events(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [None] * 5 + ["cold", ""]
    amounts = [None, *range(-3, 4)]
    return [
        (rng.choice(keys), rng.randrange(-60, 60), seq, rng.choice(amounts))
        for seq in range(count)
    ]


@pytest.fixture
def events(spark):
    return frame(
        spark,
        "key string, time bigint, ingest_seq bigint, amount bigint",
        random_events(1),
    ).repartition(5)


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    return spark.range(0, 150_000, 1, 8).select(
        key.alias("key"), col("id").alias("ingest_seq")
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize(
    "cut",
    [*(partial(Timeline.of, slice_width=n) for n in (3, 10**6)), Timeline.of_ranges],
)
@pytest.mark.parametrize(
    ("scan", "plain", "up_to"),
    [
        (Timeline.preceding, lambda column: last(column, ignorenulls=True), -1),
        (Timeline.preceding_max, F.max, -1),
        (Timeline.running_max, F.max, 0),
        (Timeline.running_sum, F.sum, 0),
    ],
)
def test_timeline_matches_window_partitioned_by_key(
    spark, events, scan, plain, up_to, cut, backwards
):
    sort_order = [
        desc(column) if backwards else asc(column) for column in ("time", "ingest_seq")
    ]
    key_window = (
        Window.partitionBy("key")
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    with settings(spark, TINY_PARTITIONS):
        timeline = cut(events, ["key"], ["time", "ingest_seq"])
    result = scan(
        timeline.backwards() if backwards else timeline, "result", col("amount")
    )
    assert collect_sorted_tuples(result.rows) == collect_sorted_tuples(
        events.withColumn("result", plain("amount").over(key_window))
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "time",
    ["ingest_seq", "ingest_seq DIV 20", "0L"],
    ids=["spread", "dense", "one instant"],
)
def test_range_slicing_splits_hot_key_across_window_partitions(spark, skewed, time):
    with settings(spark, {**TINY_PARTITIONS, "spark.sql.shuffle.partitions": "24"}):
        timeline = Timeline.of_ranges(
            skewed.withColumn("time", expr(time)), ["key"], ["time", "ingest_seq"]
        )
    window_sizes = timeline.sliced.groupBy("key", "_slice").count()
    assert max(values(window_sizes, "count")) < skewed.count() / 12


def test_time_slicing_is_lazy_and_bounds_window_size(skewed):
    Timeline.of(
        skewed.filter(raise_error("read too early").isNull()),
        ["key"],
        ["ingest_seq"],
        10_000,
    )
    window_sizes = (
        Timeline.of(skewed, ["key"], ["ingest_seq"], 10_000)
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert max(values(window_sizes, "count")) < skewed.count() / 12


def test_as_of_join_matches_brute_force_search(spark, events):
    probes = [(key, time, seq) for key, time, seq, _ in random_events(2, 200)] + [
        ("hot", None, 200),
        ("new", 0, 201),
    ]

    def get_latest_state(key, time):
        candidates = [
            row
            for row in random_events(1)
            if None not in (key, time) and row[0] == key and row[1] <= time
        ]
        return max(candidates, key=lambda row: row[1:3])[1::2] if candidates else None

    joined_df = as_of(
        frame(spark, "key string, time bigint, id bigint", probes),
        events,
        "key",
        "time",
        ["amount"],
    )
    assert collect_sorted_tuples(joined_df, "id", "state") == [
        (seq, get_latest_state(key, time)) for key, time, seq in probes
    ]


@pytest.mark.parametrize("newest", [False, True])
@pytest.mark.parametrize("count", [1, 10, 5_000])
def test_top_n_per_key_matches_deduplicate_then_rank(events, count, newest):
    rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("time") if newest else asc("time"))
    )
    expected = (
        keep_latest(events, ["key", "time"])
        .withColumn("rank", rank)
        .filter(col("rank") <= count)
    )
    assert collect_sorted_tuples(
        top_n_per_key(events, ["key"], ["time"], count, newest)
    ) == collect_sorted_tuples(expected)


def test_latest_ticks_match_full_sort(spark):
    rng = random.Random(4)
    boundary_values = [
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in (0, 31, 32, 62)
        for offset in range(-20, 20)
    ]
    ingest_seqs = rng.sample(sorted(set(boundary_values)), 250)
    rows = [
        (str(rng.randrange(40)), rng.choice([-(2**63), -1, 0, 2**31 - 1, 2**31]), seq)
        for seq in ingest_seqs
    ]
    ticks = frame(spark, "symbol string, time_msc bigint, ingest_seq bigint", rows)
    assert collect_sorted_tuples(latest_ticks(ticks)) == collect_sorted_tuples(
        keep_latest(ticks, ["symbol"], ["time_msc", "ingest_seq"])
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5_000).withColumn("score", col("id") * 7 % 13)
    with settings(spark, TINY_PARTITIONS):
        numbered_rows = collect_sorted_tuples(
            number_rows(df, [desc("score"), asc("id")], "place"), "place", "id"
        )
    assert numbered_rows == list(
        enumerate(sorted(range(5_000), key=lambda n: (-(n * 7 % 13), n)), start=1)
    )


@pytest.mark.parametrize("count", [3, 9_000])
def test_last_n_rows_are_numbered_without_single_partition_shuffle(spark, count):
    with settings(spark, TINY_PARTITIONS):
        tail_df = last_n_rows(spark.range(5_000), ["id"], count, "place")
    assert collect_sorted_tuples(tail_df, "place", "id") == list(
        enumerate(range(5_000)[-count:], start=1)
    )
    assert "SinglePartition" not in physical_plan(tail_df)


def test_keep_latest_partially_deduplicates_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(keep_latest(skewed, ["key"])).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_between_two_aggregations(spark, skewed, how):
    with settings(spark, TINY_PARTITIONS):
        totals = (
            lookup(skewed, skewed.groupBy("key").count(), "key", how)
            .groupBy("key")
            .sum("ingest_seq")
        )
        assert len(totals.collect()) == 1_000
        assert "skew=true" in physical_plan(totals)


def test_materialized_aggregate_is_broadcast_only_if_small(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        small_df, large_df = (
            materialize(skewed.groupBy(key).count()) for key in ("key", "ingest_seq")
        )
        assert "BroadcastHashJoin" in physical_plan(lookup(skewed, small_df, "key"))
        assert "BroadcastHashJoin" not in physical_plan(
            lookup(skewed, large_df, "ingest_seq")
        )
