"""Import bars from legacy stores and files whose keys are inconsistently formatted strings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelake.datasets import RATES, VERSION_COLUMN
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframes
from tradelake.operators.normalize import parse_legacy_keys, split_legacy_rates
from tradelake.sources.store import Store
from tradelake.staging import cached

REJECTED_RATES = "rejected_rates"


def import_legacy_rates(
    legacy_df: DataFrame,
    store: Store,
    timeframes: Timeframes = STANDARD_TIMEFRAMES,
    if_exists: str = "append",
) -> dict[str, int]:
    """Store legacy bars deduplicated by canonical key, and return the number of rows written per table.

    Rows with an unparseable symbol, timeframe or time are written unchanged to ``rejected_rates`` with a
    rejection reason. The import is idempotent.
    """
    with cached(parse_legacy_keys(legacy_df, timeframes)) as parsed_df:
        valid_df, rejected_df = split_legacy_rates(parsed_df)
        return {
            RATES.name: store.table(RATES.name).write(valid_df, if_exists, RATES.key),
            REJECTED_RATES: store.table(REJECTED_RATES).write(
                rejected_df, if_exists, [*RATES.key, VERSION_COLUMN]
            ),
        }
