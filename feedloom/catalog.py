"""Registry of jobs and streams. A job is a public function in a job module that takes a session and a directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedloom.learning import jobs as learning
from feedloom.matching import jobs as matching
from feedloom.plans import jobs as plans
from feedloom.quality import jobs as quality
from feedloom.recovery import jobs as recovery
from feedloom.reports import jobs as reports
from feedloom.sources import jobs as sources
from feedloom.steps import fields, nested, reading, rows
from feedloom.streaming import alerts, health, loads, revenue, settlement
from feedloom.streaming import jobs as streaming

_JOB_MODULES = (
    plans,
    sources,
    quality,
    recovery,
    reports,
    matching,
    learning,
    streaming,
)
_STEP_MODULES = (reading, rows, fields, nested)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_JOB_MODULES, *_STEP_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    "csv_load": loads.start_csv_load,
    "fact_load": loads.start_fact_load,
    "customer_load": loads.start_customer_load,
    "feed_health": health.start_feed_health,
    "daily_revenue": revenue.start_daily_revenue,
    "duplicate_alerts": alerts.start_duplicate_alerts,
    "order_settlement": settlement.start_order_settlement,
}


def get_job_description(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).partition("\n")[0]
