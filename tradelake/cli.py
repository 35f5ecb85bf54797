"""Command-line interface with one subcommand per job and ``report <name>`` for each built-in plan.

Subcommand options are derived from function signatures, so defaults are defined in one place.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, is_dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tradelake.datasets import (
    CLOCK_POLLS,
    DEFAULT_HISTORY_DATASETS,
    HISTORY_DATASETS,
    HISTORY_DEALS,
    LEGACY_RATES,
    RATES,
    SNAPSHOT_RUNS,
    TICKS,
)
from tradelake.jobs import (
    backfill,
    collect,
    exports,
    legacy,
    lookups,
    metadata,
    publish,
    recording,
    update,
    views,
)
from tradelake.jobs.monitoring import UpdateLog
from tradelake.plans.index import Plan, discover_plans
from tradelake.session import build_session
from tradelake.sources.feed import Feed
from tradelake.sources.files import FORMATS, get_sidecar_path, detect_format, export
from tradelake.sources.store import WRITE_MODES, Store
from tradelake.streaming import clock, gaps, gauges, history, positions
from tradelake.streaming.runner import await_all

# Maps each derived table to its source dataset and the function that starts its streaming query.
_STREAMS = {
    positions.POSITIONS: (HISTORY_DEALS, positions.start_positions),
    gauges.LATEST_QUOTES: (TICKS, gauges.start_latest_quotes),
    gauges.ACCOUNT_GAUGES: (SNAPSHOT_RUNS, gauges.start_account_gauges),
    gaps.RATE_GAPS: (RATES, gaps.start_rate_gaps),
    clock.CLOCK_CHECKS: (CLOCK_POLLS, clock.start_clock_revalidation),
    clock.UTC_TICKS: (CLOCK_POLLS, clock.start_clock_cache),
}


def _export_report(
    plan: Plan,
    path: str,
    feed: Feed | None = None,
    store: Store | None = None,
    **settings: object,
) -> None:
    file_format = detect_format(path)
    if "skipped_path" in inspect.signature(plan).parameters:
        settings["skipped_path"] = get_sidecar_path(path, "skipped")
    report_df = (
        plan(store.spark, store, **settings)
        if store
        else plan(feed.spark, feed.folder, **settings)
    )
    export(report_df, path, file_format)


def _export_lookup(
    feed: Feed,
    path: str,
    searched: Sequence[str] = tuple(lookups.SEARCHABLE),
    symbols: Sequence[str] = (),
    groups: Sequence[str] = (),
    tickets: Sequence[int] = (),
    position_ids: Sequence[int] = (),
) -> None:
    """Export positions, orders and deals matching any of the given symbols, groups, tickets or position IDs."""
    export(
        lookups.look_up_records(feed, searched, symbols, groups, tickets, position_ids),
        path,
    )


def _export_query(
    feed: Feed,
    target: str,
    datasets: Iterable[str] = DEFAULT_HISTORY_DATASETS,
    file_format: str = "parquet",
) -> list[str]:
    """Export the full history of each dataset, sorted by time."""
    return list(exports.export_history(feed, target, datasets, file_format))


def _query(
    store: Store,
    sql: str,
    path: str,
    series_names: Sequence[str] = (),
    since: str | None = None,
) -> None:
    """Export the result of a SQL query over a store's tables, views and any named bar series.

    ``since`` filters the bar and tick dashboard views to avoid scanning earlier days.
    """
    views.create_table_views(store)
    views.create_deal_views(store)
    views.create_dashboard_views(store, since=since)
    if series_names:
        views.create_series_views(store, series_names)
    export(store.spark.sql(sql), path)


def _import_legacy(
    feed: Feed, store: Store, if_exists: str = "append"
) -> dict[str, int]:
    """Import legacy bars with inconsistently formatted string keys into a store."""
    return legacy.import_legacy_rates(
        feed.read_checked(LEGACY_RATES), store, feed.timeframes(), if_exists
    )


def _stream_history(
    feed: Feed,
    store: Store,
    datasets: Iterable[str] = DEFAULT_HISTORY_DATASETS,
    interval_seconds: float | None = None,
    keep_going: bool = False,
) -> None:
    """Upsert history into a store as it arrives."""
    await_all(
        history.start_history_updates(
            feed, store, datasets, interval_seconds, keep_going
        )
    )


def _stream_snapshots(
    feed: Feed,
    store: Store,
    symbols: Sequence[str] | None = None,
    records: Collection[str] = tuple(recording.RECORD_TABLES),
    interval_seconds: float | None = None,
) -> None:
    """Record snapshot runs in a store as they arrive."""
    await_all(
        [
            history.start_snapshot_recording(
                feed, store, symbols, records, interval_seconds
            )
        ]
    )


def _stream_derived_table(
    feed: Feed, store: Store, stream: str, interval_seconds: float | None = None
) -> None:
    """Run the streaming query that maintains a derived table."""
    dataset, start_query = _STREAMS[stream]
    await_all(
        [start_query(feed.stream(dataset), store, interval_seconds=interval_seconds)]
    )


def _compact(store: Store, table: str) -> list[str]:
    """Compact a table into a single batch and list the directories it no longer references."""
    store.table(table).compact()
    return store.table(table).unused_folders()


def _show_status(store: Store) -> None:
    """Show each dataset's updates, failures and last success."""
    UpdateLog(store).totals().orderBy("dataset").show(truncate=False)


_COMMANDS: dict[str, Callable] = {
    "collect": collect.collect_history,
    "update": update.update_history,
    "follow": _stream_history,
    "maintain": _stream_derived_table,
    "record-snapshots": recording.record_snapshots,
    "follow-snapshots": _stream_snapshots,
    "snapshot-symbols": metadata.snapshot_symbols,
    "import-legacy": _import_legacy,
    "backfill": backfill.backfill_gaps,
    "publish": publish.publish,
    "refresh-dashboards": publish.refresh_dashboards,
    "compact": _compact,
    "status": _show_status,
    "query": _query,
    "gaps": exports.export_stored_gaps,
    "lookup": _export_lookup,
    "export-history": _export_query,
    "export-table": exports.export_table,
    "export-rates": exports.export_rates,
    "export-ticks": exports.export_ticks,
    "export-orders": exports.export_orders,
    "export-deals": exports.export_deals,
    "export-accounts": exports.export_account_summary,
    "export-receipts": exports.export_receipts,
    "preview-close": exports.export_close_preview,
}

_TIME_OPTION = {"metavar": "TIME", "help": "ISO 8601; UTC unless it has an offset"}
_FRACTION_OPTION = {"type": float, "metavar": "SHARE", "help": "from 0 to 1"}

# argparse settings by parameter name. None means the parameter is not exposed on the command line.
_OPTIONS: dict[str, dict | None] = {
    "feed": {"metavar": "FOLDER", "help": "where collectors deliver"},
    "path": {"help": "output path ending in .csv, .json, .parquet or .pq"},
    "file_format": {"choices": FORMATS},
    "if_exists": {"choices": WRITE_MODES},
    "datasets": {"nargs": "+", "choices": tuple(HISTORY_DATASETS)},
    "records": {"nargs": "*", "choices": tuple(recording.RECORD_TABLES)},
    "stream": {"choices": tuple(_STREAMS)},
    "symbols": {"nargs": "+", "metavar": "SYMBOL"},
    "group": {"help": "symbol pattern like *USD*"},
    "groups": {"nargs": "+", "metavar": "PATTERN"},
    "searched": {"nargs": "+", "choices": tuple(lookups.SEARCHABLE)},
    "magic": {"type": int, "help": "strategy tag"},
    "deviation": {"type": int, "help": "largest price slip to accept, in points"},
    "filling_mode": {"help": "IOC, FOK or RETURN"},
    "timeframe": {"help": "name or code, like H1 or 16385"},
    "timeframes": {"nargs": "+", "metavar": "TIMEFRAME"},
    "tick_flags": {"help": "ALL, INFO, TRADE or a bit mask"},
    "min_gap": {"type": int, "help": "fewest missing intervals worth reporting"},
    **dict.fromkeys(("store", "target"), {"metavar": "FOLDER"}),
    **dict.fromkeys(
        ("tickets", "position_ids"), {"nargs": "+", "type": int, "metavar": "NUMBER"}
    ),
    **dict.fromkeys(("table", "sql", "comment"), {}),
    **dict.fromkeys(
        ("series_names", "names", "also_required"), {"nargs": "+", "metavar": "NAME"}
    ),
    **dict.fromkeys(
        ("start", "end", "moment", "since", "before", "fallback", "learn_before"),
        _TIME_OPTION,
    ),
    **dict.fromkeys(("ends", "moments"), {"nargs": "+", **_TIME_OPTION}),
    **dict.fromkeys(
        (
            "count",
            "start_position",
            "position_id",
            "interval_seconds",
            "from_ms",
            "to_ms",
        ),
        {"type": int},
    ),
    **dict.fromkeys(("hours", "seconds", "lookback_hours"), {"type": float}),
    **dict.fromkeys(
        ("ratio", "unit_ratio", "preserved_ratio", "sl_ratio", "tp_ratio"),
        _FRACTION_OPTION,
    ),
    **dict.fromkeys(
        (
            "strict",
            "include_account_events",
            "with_catalog",
            "count_stored",
            "keep_going",
        ),
        {"action": argparse.BooleanOptionalAction},
    ),
    **dict.fromkeys(
        ("spark", "data_dir", "source", "skipped_path", "with_views", "on_copied")
    ),
}

# These options and all time options are feed-specific, so a plan's example values are not used as CLI defaults.
_COMMAND_SPECIFIC_OPTIONS = ("group", "groups", "magic", "from_ms", "to_ms")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradelake", description="Market data and account history on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in _COMMANDS.items():
        _add_command(commands.add_parser, name, job).set_defaults(job=job)
    report_parser = commands.add_parser(
        "report", help="Export one of the ready-made reports."
    )
    report_commands = report_parser.add_subparsers(required=True, metavar="NAME")
    for name, plan in discover_plans().items():
        command = _add_command(report_commands.add_parser, name, plan)
        command.set_defaults(job=partial(_export_report, plan))
        command.add_argument("--path", required=True, **_OPTIONS["path"])
        source_group = command.add_mutually_exclusive_group(required=True)
        for option in (
            ("feed", "store")
            if "source" in inspect.signature(plan).parameters
            else ("feed",)
        ):
            source_group.add_argument(
                f"--{option}", default=argparse.SUPPRESS, **_OPTIONS[option]
            )
    return parser


def _add_command(
    add_parser: Callable, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    command = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in inspect.signature(function).parameters.values():
        if (option := _OPTIONS[parameter.name]) is not None:
            flag = f"--{parameter.name.replace('_', '-')}"
            is_feed_specific = (
                parameter.name in _COMMAND_SPECIFIC_OPTIONS
                or option.get("metavar") == _TIME_OPTION["metavar"]
            )
            required = parameter.default is parameter.empty or (
                is_feed_specific and bool(parameter.default)
            )
            if required and parameter.name == "symbols":
                command.add_argument(
                    flag, help="default: every symbol that the feed lists", **option
                )
            else:
                command.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **option
                )
    return command


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print any summary as JSON. Return 0 on success, or 2 for invalid arguments or data."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or build_session()
    for name, source_cls in {"feed": Feed, "store": Store}.items():
        if name in options:
            options[name] = source_cls(spark, options[name])
    try:
        if "symbols" in options and options["symbols"] is None:
            options["symbols"] = options["feed"].listed_symbols()
        result = job(**options)
    except (ValueError, AnalysisException) as error:
        print(f"tradelake: {error}", file=sys.stderr)
        return 2
    if result is not None and not isinstance(result, DataFrame):
        print(
            json.dumps(
                result,
                indent=2,
                default=lambda value: (
                    asdict(value) if is_dataclass(value) else str(value)
                ),
            )
        )
    return 0
