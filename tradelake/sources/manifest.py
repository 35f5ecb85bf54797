"""The JSON manifest that lists a stored table's batches."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType

from tradelake.errors import SchemaError
from tradelake.functions.numbers import false_if_null
from tradelake.functions.times import epoch_micros


class Batch(NamedTuple):
    """Metadata for a committed write. ``highest`` and ``lowest_replacing`` are ``Manifest.key_position`` values."""

    number: int
    rows: int
    replacing_rows: int
    highest: int | None
    lowest_replacing: int | None


@dataclass(frozen=True)
class Manifest:
    """A table's schema, optional key columns, and batches ordered from oldest to newest."""

    schema: StructType
    key: Sequence[str] = ()
    batches: Sequence[Batch] = ()

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        document = json.loads(text)
        batches = [Batch(**batch) for batch in document["batches"]]
        return cls(StructType.fromJson(document["schema"]), document["key"], batches)

    def to_json(self) -> str:
        batches = [batch._asdict() for batch in self.batches]
        return json.dumps(
            {"batches": batches, "key": self.key, "schema": self.schema.jsonValue()}
        )

    def with_batches(self, batches: Sequence[Batch]) -> Manifest:
        return replace(self, batches=batches)

    def admitting(self, schema: StructType, key: Sequence[str]) -> Manifest:
        """Return a manifest with ``schema`` merged into the table schema.

        Columns may be added or omitted, but changing a data type or the key raises ``SchemaError``.
        """
        if key and self.key and set(key) != set(self.key):
            raise SchemaError(f"the table is keyed by {', '.join(self.key)}")
        existing_fields = {field.name: field.simpleString() for field in self.schema}
        for field in schema:
            if existing_fields.get(field.name) not in (None, field.simpleString()):
                raise SchemaError(
                    f"cannot store {field.simpleString()} in {existing_fields[field.name]}"
                )
        new_fields = [field for field in schema if field.name not in existing_fields]
        return replace(
            self, schema=StructType([*self.schema, *new_fields]), key=self.key or key
        )

    def key_position(self) -> Column:
        """Return the last key column (e.g. a ticket or time) as a bigint; null unless integral or TimestampNTZ."""
        data_type = self.schema[self.key[-1]].dataType if self.key else None
        if isinstance(data_type, TimestampNTZType):
            return epoch_micros(self.key[-1])
        return (
            col(self.key[-1]) if isinstance(data_type, IntegralType) else lit(None)
        ).cast("bigint")

    def may_hold_key(self) -> Column:
        """Return a predicate that is false for rows above the high-water mark of the stored keys.

        This excludes most new rows, which keeps the read-time anti join small.
        """
        max_positions = [batch.highest for batch in self.batches if batch.rows]
        if not max_positions or None in max_positions:
            return lit(bool(max_positions))
        return ~false_if_null(self.key_position() > max(max_positions))

    def settled_batches(self) -> Sequence[Batch]:
        """Return the leading batches not worth compacting: each has more rows than all later batches combined."""
        row_counts = [batch.rows for batch in self.batches]
        max_skipped = len(self.batches) - 2
        return self.batches[
            : next(
                (
                    i
                    for i in range(max_skipped)
                    if row_counts[i] <= sum(row_counts[i + 1 :])
                ),
                max_skipped,
            )
        ]
