"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    engagement,
    loading,
    marts,
    predictions,
    quality,
    revenue,
    streams,
    weather,
)

QUERY_MODULES = [
    loading,
    quality,
    marts,
    revenue,
    engagement,
    weather,
    streams,
    predictions,
]

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
