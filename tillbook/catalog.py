"""Job discovery: finds the public functions in ``plans`` and ``streaming`` that take a source."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions keyed by name, in alphabetical order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
        and inspect.signature(member).return_annotation is DataFrame
    )
