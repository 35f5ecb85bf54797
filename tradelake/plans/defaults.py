"""Default settings and column lists shared across plans."""

from tradelake.datasets import BAR_VALUE_COLUMNS, RATES, TICK_VALUE_COLUMNS, TICKS

SYMBOL_GROUP = "*KEL*"
STRATEGY_MAGIC = 4100
CURSOR_FALLBACK = "2025-03-14T00:00"
UPDATE_END_TIMES = ("2025-03-05T12:00", "2025-03-11T12:00", "2025-03-14T12:00")

BAR_COLUMNS = (*RATES.key, *BAR_VALUE_COLUMNS)
TICK_COLUMNS = (*TICKS.key, *TICK_VALUE_COLUMNS)
DEAL_COLUMNS = (
    "ticket",
    "login",
    "position_id",
    "symbol",
    "time",
    "type",
    "entry",
    "volume",
    "price",
    "profit",
)
ORDER = (
    "ticket",
    "login",
    "symbol",
    "time_setup",
    "time_done",
    "type",
    "state",
    "volume_initial",
    "volume_current",
    "price_open",
)
