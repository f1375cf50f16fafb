"""Registry of all runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stayledger.plans import (
    audits,
    calendars,
    edits,
    estimates,
    exchanges,
    insights,
    intake,
    lifecycle,
    operations,
    predictions,
    previews,
    reports,
    streams,
    workflows,
)

JOB_MODULES = (
    lifecycle,
    exchanges,
    intake,
    edits,
    workflows,
    operations,
    previews,
    audits,
    reports,
    insights,
    calendars,
    estimates,
    predictions,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
