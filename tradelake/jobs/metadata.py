"""Point-in-time snapshots of symbol metadata, used to convert stored points and lots to prices and amounts."""

from __future__ import annotations

from pyspark.sql.functions import isnull

from tradelake.datasets import SYMBOLS
from tradelake.functions.times import TimeLike, utc_or_now
from tradelake.operators.quotes import metadata_snapshot
from tradelake.operators.selection import Symbols
from tradelake.operators.validation import report_invalid_rows
from tradelake.sources.feed import Feed
from tradelake.sources.store import Store
from tradelake.staging import cached


def snapshot_symbols(
    feed: Feed, store: Store, symbols: Symbols, moment: TimeLike | None = None
) -> int:
    """Upsert each requested symbol's metadata as of ``moment`` and return the number of rows written.

    Symbols without valid metadata are stored with nulls and listed in the store's ``_monitoring/skipped``
    directory, with a warning that gives the path. Rerunning for the same ``moment`` replaces its rows.
    """
    moment = utc_or_now(moment)
    skipped_path = (
        f"{store.path}/_monitoring/skipped/symbols-{moment:%Y%m%dT%H%M%S}.json"
    )
    with cached(metadata_snapshot(feed.read(SYMBOLS), symbols, moment)) as snapshot:
        rows_written = store.table(SYMBOLS.name).upsert(snapshot, SYMBOLS.key)
        invalid_symbols = snapshot.filter(isnull("point")).select("symbol")
        report_invalid_rows(
            invalid_symbols, "symbols without usable metadata", path=skipped_path
        )
    return rows_written
