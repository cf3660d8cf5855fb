"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kinfold.queries import (
    activation,
    cleaning,
    companies,
    contacts,
    crm,
    dashboard,
    events,
    forms,
    identity,
    ingest,
    marketing,
    operations,
    orders,
    streams,
)

QUERY_MODULES = (
    operations,
    ingest,
    cleaning,
    identity,
    forms,
    crm,
    orders,
    events,
    marketing,
    contacts,
    companies,
    dashboard,
    activation,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
