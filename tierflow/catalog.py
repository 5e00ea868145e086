"""Registry of built-in queries for the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierflow.plans.audit import queries as audit
from tierflow.plans.bronze import queries as bronze
from tierflow.plans.gold import queries as gold
from tierflow.plans.landing import queries as landing
from tierflow.plans.models import queries as models
from tierflow.plans.silver import queries as silver
from tierflow.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (audit, landing, bronze, silver, gold, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return help text listing each query's name and the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
