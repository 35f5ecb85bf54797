"""Ordered calculations per key that never put a hot key into one task.

``Window.partitionBy(symbol).orderBy(time)`` sorts all of a symbol's rows on one core. A ``Timeline``
cuts every key into slices instead. Each slice is summarised by a map-side aggregation, a window over those
few summaries works out what each slice inherits from the earlier ones, and that value enters the slice's
own window as one extra first row. The result equals the plain window's.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tradelake.datasets import VERSION_COLUMN
from tradelake.functions.numbers import floor_div, zero_if_null
from tradelake.operators.ranking import assign_range_partitions

_SLICE_COLUMN = "_slice"

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and sorted by ``order``.

    Build one with ``of`` or ``of_ranges``, and read it with ``rows``. ``order`` must tell a key's rows apart.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    newest_first: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_width: int | Column,
    ) -> Timeline:
        """Cut the first column of ``order``, an integer time, into slices of ``slice_width``. This starts no job.

        It suits rows of which only so many fit into a stretch of time, like polls, runs or distinct bars.
        """
        return cls(
            rows.withColumn(
                _SLICE_COLUMN, zero_if_null(floor_div(order[0], slice_width))
            ),
            keys,
            order,
        )

    @classmethod
    def of_ranges(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Cut into slices of equally many rows, however they crowd into an instant. This writes the rows out once."""
        return cls(
            assign_range_partitions(rows, [*keys, *order], _SLICE_COLUMN), keys, order
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def backwards(self) -> Timeline:
        """Walk from the newest row to the oldest."""
        return replace(self, newest_first=True)

    def with_columns(self, **columns: Column) -> Timeline:
        return replace(self, sliced=self.sliced.withColumns(columns))

    def preceding(self, name: str, value: Column) -> Timeline:
        """Add column ``name``: the last non-null ``value`` among the rows walked before this one."""
        last_by = min_by if self.newest_first else max_by
        position = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        return self._scan(
            name,
            value,
            summarize=lambda column: last_by(column, when(isnotnull(column), position)),
            accumulate=lambda column: last(column, ignorenulls=True),
            up_to=-1,
        )

    def running_max(self, name: str, value: Column) -> Timeline:
        """Add column ``name``: the greatest ``value`` up to and including this row."""
        return self._scan(name, value, summarize=F.max, accumulate=F.max, up_to=0)

    def preceding_max(self, name: str, value: Column) -> Timeline:
        """Add column ``name``: the greatest ``value`` among the rows walked before this one."""
        return self._scan(name, value, summarize=F.max, accumulate=F.max, up_to=-1)

    def running_sum(self, name: str, value: Column) -> Timeline:
        """Add column ``name``: the sum of ``value`` up to and including this row."""
        return self._scan(name, value, summarize=F.sum, accumulate=F.sum, up_to=0)

    def _scan(
        self,
        name: str,
        value: Column,
        summarize: Aggregate,
        accumulate: Aggregate,
        up_to: int,
    ) -> Timeline:
        def accumulated(
            group: Sequence[str], order: Sequence[Column], last_row: int
        ) -> Column:
            window = (
                Window.partitionBy(*group)
                .orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, last_row)
            )
            return accumulate(name).over(window)

        walk = desc if self.newest_first else asc
        rows = self.sliced.withColumn(name, value)
        order = [walk(column) for column in self.order]
        summaries = rows.groupBy(_SLICE_COLUMN, *self.keys).agg(
            summarize(name).alias(name)
        )
        inherited = summaries.withColumn(
            name, accumulated(self.keys, [walk(_SLICE_COLUMN)], -1)
        ).filter(isnotnull(name))
        seeded = rows.withColumn("_own", lit(True)).unionByName(
            inherited, allowMissingColumns=True
        )
        result = accumulated(
            [*self.keys, _SLICE_COLUMN], [asc_nulls_first("_own"), *order], up_to
        )
        return replace(
            self, sliced=seeded.withColumn(name, result).filter("_own").drop("_own")
        )


def as_of(
    events: DataFrame, states: DataFrame, key: str, time: str, values: Sequence[str]
) -> DataFrame:
    """Give each event the ``values`` of its key's newest state at or before its integer ``time``.

    They arrive in a struct column ``state``, together with the state's time; it is null where no state
    is that old. Among states of one instant the current version counts. Events and states are merged
    along one timeline, so no event is ever paired with more than one state.
    """
    version = col(VERSION_COLUMN) if VERSION_COLUMN in states.columns else lit(0)
    known = states.dropna(subset=[key, time]).select(
        key, time, version.alias("_turn"), *values
    )
    # An event without a time gets no key either, and so meets no state. Events of one instant may take
    # their turns in any order, but need one so that a crowd of them can be cut into ranges.
    probes = events.select(
        when(isnotnull(time), col(key)).alias(key),
        time,
        xxhash64(*events.columns).alias("_turn"),
        struct(*events.columns).alias("_event"),
    )
    merged = probes.unionByName(known, allowMissingColumns=True).withColumn(
        "_is_event", isnotnull("_event")
    )
    timeline = Timeline.of_ranges(merged, [key], [time, "_is_event", "_turn"])
    matched = timeline.preceding(
        "state", when(~col("_is_event"), struct(time, *values))
    )
    return matched.rows.filter("_is_event").select("_event.*", "state")
