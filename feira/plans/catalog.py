"""Every job by name, for command-line use and tests.

Each job takes (spark, folder of raw tables) and returns a DataFrame. Streaming
jobs are not listed: they read folders of arriving files, see
:mod:`feira.streaming.jobs`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feira.plans import accounting, audits, cleaning, logistics, marketing, quality, zones

_MODULES = [accounting, logistics, marketing, audits, quality, cleaning]
_ZONE_JOBS = [
    zones.bronze_ingest,
    zones.silver_build,
    zones.gold_accounting_build,
    zones.gold_logistics_build,
    zones.gold_marketing_build,
    zones.full_refresh,
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, root)."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    for fn in _ZONE_JOBS:
        out[fn.__name__] = fn
    return out
