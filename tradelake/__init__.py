"""Market data and trading-account history on Apache Spark.

Collectors write raw bars, ticks, orders, deals and account snapshots to a *feed* directory. This
package cleans them, maintains a deduplicated *store* through batch or streaming jobs, and provides
trading reports and analytics on that data.
"""

from tradelake.errors import (
    ConcurrentWriteError,
    MissingDataError,
    SchemaError,
    TableExistsError,
    TradelakeError,
)
from tradelake.sources.feed import Feed
from tradelake.sources.store import Store

__all__ = [
    "ConcurrentWriteError",
    "Feed",
    "MissingDataError",
    "SchemaError",
    "Store",
    "TableExistsError",
    "TradelakeError",
]
