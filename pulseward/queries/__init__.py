"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

They run the operators and jobs on the tables listed in ``schemas.TABLES``. Queries that write output use
a new directory under ``spark.checkpoint.dir``; call the underlying job to choose the location. Each
module has a ``_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

# Default as-of time for reports.
REPORT_TIME = datetime(2026, 4, 10, tzinfo=UTC)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name: the public functions defined in this package's modules."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
