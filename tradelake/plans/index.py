"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans import (
    accounts,
    cleaning,
    clocks,
    ledger,
    loading,
    market,
    outputs,
    trading,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            market,
            ledger,
            accounts,
            trading,
            clocks,
            cleaning,
            loading,
            outputs,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
