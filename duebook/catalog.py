"""Registry of queries and jobs. Each takes a session and data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from duebook.jobs import dashboards, histories, loading, publishing, revisions
from duebook.plans import audits, cash, monthly, performance, predictions, risk
from duebook.streaming import accounts, intake, repayments

Query = Callable[..., DataFrame]

_MODULES = (
    *(monthly, performance, audits, risk, cash, predictions),
    *(publishing, revisions, loading, histories, dashboards),
    *(intake, repayments, accounts),
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return public functions defined in `module` whose first parameters are `spark, data_dir`."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = {
    name: query
    for module in _MODULES
    for name, query in discover_queries(module).items()
}
