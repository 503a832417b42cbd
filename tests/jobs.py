"""Look up a job function of the library by its name."""

from __future__ import annotations

import importlib
from pathlib import Path

import millrace

JOB_MODULES = (
    "millrace.plans.checks", "millrace.plans.customers", "millrace.plans.daily_load", "millrace.plans.erasure", "millrace.plans.governed",
    "millrace.plans.history", "millrace.plans.ingest", "millrace.plans.insights", "millrace.plans.operations",
    "millrace.plans.profiles", "millrace.plans.publish", "millrace.plans.retail", "millrace.plans.upkeep",
    "millrace.streaming.payments",
    "millrace.streaming.changes", "millrace.streaming.files",
)

SQL_DIR = Path(millrace.__file__).parent / "plans" / "sql"


def job(name: str):
    """The function ``name(spark, root)`` from the job modules."""
    found = [getattr(importlib.import_module(m), name) for m in JOB_MODULES
             if hasattr(importlib.import_module(m), name)]
    assert len(found) == 1, f"{name}: {len(found)} job functions"
    return found[0]


def sql_jobs() -> dict[str, str]:
    """Every expected-result SQL file, by the job it states."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
