"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from odograph.plans import (
    batch,
    coverage,
    driving,
    fuel,
    loads,
    profiling,
    reports,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (profiling, batch, loads, reports, driving, coverage, fuel, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
