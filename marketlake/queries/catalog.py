"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake.queries import (
    auditing,
    building,
    collection,
    ingestion,
    loading,
    modelling,
    research,
    stages,
    streams,
)

MODULES = (
    collection,
    ingestion,
    building,
    loading,
    streams,
    auditing,
    research,
    modelling,
    stages,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
