"""Discover batch jobs, resolve their options from the run time and settings, and run them."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfspark import models, reports
from shelfspark.defaults import RUN_TIME
from shelfspark.plans.settings import Settings, apply_override
from shelfspark.reports.collection.forms import CheckForm
from shelfspark.sinks.tables import publish_table

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public report and model functions that take ``data_dir``, keyed by name."""
    report_modules = (
        f"{reports.__name__}.{m.name}.jobs"
        for m in pkgutil.iter_modules(reports.__path__)
    )
    model_modules = (
        f"{models.__name__}.{m.name}" for m in pkgutil.iter_modules(models.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, (*report_modules, *model_modules))
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_job_options(
    job: Job, as_of: datetime, settings: Settings, history_dir: str | None = None
) -> dict[str, object]:
    """Build the keyword arguments for a job.

    The run time, fund prefix and history directory are injected by parameter name, and rule sets
    by type annotation. The job's overrides in ``settings.jobs`` are applied last. The fund prefix
    defaults to the run's year, or the previous year in January, during year-end close. Default
    periods and cutoff dates shift with the run time in whole weeks.
    """
    values_by_name = {
        "as_of": as_of,
        "run_dates": (as_of.date(),),
        "fund_prefix": settings.fund_prefix or str(as_of.year - (as_of.month == 1)),
        "history_dir": history_dir,
    }
    rules_by_type = {
        type(value): value for value in vars(settings).values() if is_dataclass(value)
    }
    date_offset = timedelta(weeks=(as_of - RUN_TIME).days // 7)
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default = rules_by_type.get(parameter.annotation, parameter.default)
            options[name] = values_by_name.get(
                name, default + date_offset if type(default) is date else default
            )
    for name, value in settings.jobs.get(job.__name__, {}).items():
        if name not in options:
            raise ValueError(f"{job.__name__} has no setting {name}")
        if name == "forms":
            value = {
                form: apply_override(CheckForm(), fields)
                for form, fields in value.items()
            }
        options[name] = apply_override(options[name], value)
    return options


def run_job(
    job: Job, spark: SparkSession, data_dir: str, out_dir: str, **options
) -> DataFrame:
    """Run a job, publishing its result to ``out_dir`` unless it writes its own output there."""
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, out_dir, **options)
    return publish_table(job(spark, data_dir, **options), out_dir)
