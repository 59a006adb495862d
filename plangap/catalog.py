"""Job discovery and lookup by name.

A job is a public function that takes `(spark, source)` plus keyword options. Jobs that copy or
stream the raw input files take `(spark, data_dir)` instead, and jobs that read external files
take `(spark, delivery_dir)`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "reports",
    "warehouse",
    "plans",
    "controls",
    "analysis",
    "learning",
    "streaming",
)
_SIGNATURES = [
    ["spark", input_arg] for input_arg in ("source", "data_dir", "delivery_dir")
]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in `JOB_PACKAGES` order."""
    jobs = {}
    for package in (import_module(f"plangap.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                (name, job) for name, job in functions if _is_job(job, module_info.name)
            )
    return jobs


def job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's keyword parameters."""
    return list(inspect.signature(job).parameters.values())[2:]


def _is_job(function: Callable, module_name: str) -> bool:
    return (
        function.__module__ == module_name
        and not function.__name__.startswith("_")
        and inspect.getfullargspec(function).args in _SIGNATURES
    )
