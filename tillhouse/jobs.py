"""Job discovery. A job is a public function that takes a SparkSession and a table directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "quality",
    "reports",
    "streaming",
    "learning",
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] in (
        ["spark", "source_dir"],
        ["spark", "data_dir"],
    )
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"tillhouse.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for function in vars(importlib.import_module(module_info.name)).values():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_job(function)
                ):
                    jobs[function.__name__] = function
    return jobs
