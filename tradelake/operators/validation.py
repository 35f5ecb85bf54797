"""Checks of columns and rows. Column checks look at the schema only and start no job."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from tradelake.datasets import Dataset
from tradelake.errors import MissingDataError, SchemaError
from tradelake.functions.times import parse_time
from tradelake.operators.joins import union_with_label
from tradelake.sources.files import export
from tradelake.sources.paths import PathName
from tradelake.staging import make_scratch_path

logger = logging.getLogger(__name__)


class OperatorResult(NamedTuple):
    """The ``rows`` that an operator produced, and the keys that it ``skipped`` for want of data."""

    rows: DataFrame
    skipped: DataFrame


def missing_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    return sorted(set(columns) - set(rows.columns))


def require_columns(
    rows: DataFrame, columns: Iterable[str], what: str = "the table"
) -> None:
    if missing := missing_columns(rows, columns):
        raise SchemaError(f"{what} lacks required columns: {', '.join(missing)}")


def validate_schema(
    rows: DataFrame, dataset: Dataset, also_required: Sequence[str] = ()
) -> None:
    """Fail if a required column is absent. Further columns are fine.

    A frame without any column is how a source says that it found nothing, and passes.
    """
    if rows.columns:
        require_columns(rows, (*dataset.required, *also_required), dataset.name)


def require_price_series(rows: DataFrame, strict: bool = False) -> None:
    """Fail unless ``rows`` are bars (``time`` and ``close``) or quotes (``time``, ``bid`` and ``ask``).

    Times given as text are scanned, and unreadable ones are reported in a warning, or with ``strict`` an error.
    """
    require_columns(rows, ["time"], "the price table")
    if "close" not in rows.columns and missing_columns(rows, ["bid", "ask"]):
        raise SchemaError("the price table needs a close column, or both bid and ask")
    if dict(rows.dtypes)["time"] == "string":
        spellings = rows.select("time").dropna().distinct()
        report_invalid_rows(
            spellings.filter(parse_time("time").isNull()), "unreadable times", strict
        )


def schema_report(
    tables: Mapping[Dataset, DataFrame],
    also_required: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """One row per dataset and required column: whether it is present and how many values are null.

    Each table is scanned once. With ``strict`` an absent column is an error instead of a row.
    """
    if strict:
        for dataset, rows in tables.items():
            validate_schema(rows, dataset, also_required)
    reports = {
        dataset.name: _null_counts(rows, dataset, also_required)
        for dataset, rows in tables.items()
    }
    return union_with_label(reports, "dataset")


def _null_counts(
    rows: DataFrame, dataset: Dataset, also_required: Sequence[str]
) -> DataFrame:
    present, total = set(rows.columns), F.count("*")
    findings = [
        struct(
            lit(name).alias("column_name"),
            lit(name in present).alias("present"),
            total.alias("row_count"),
            (
                total - F.count(name) if name in present else lit(None).cast("bigint")
            ).alias("null_count"),
        )
        for name in dict.fromkeys((*dataset.required, *also_required))
    ]
    return rows.agg(array(*findings).alias("findings")).select(inline("findings"))


def report_invalid_rows(
    offenders: DataFrame,
    problem: str,
    strict: bool = False,
    path: PathName | None = None,
) -> None:
    """Export all ``offenders`` to ``path``, and if there are any, warn or with ``strict`` fail.

    The message gives their number, the first of them and the path, which by default lies in scratch space.
    """
    path = path or f"{make_scratch_path(offenders.sparkSession, 'skipped')}.json"
    count, first = (
        export(offenders, path)
        .agg(F.count("*"), F.min(struct(*offenders.columns)))
        .first()
    )
    if not count:
        return
    message = f"{problem}: {'/'.join(map(str, first))} is the first of {count}, all listed in {path}"
    if strict:
        raise MissingDataError(message)
    logger.warning(message)
