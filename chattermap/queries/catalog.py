"""Registry of built-in queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chattermap.queries import (
    cohorts,
    estimates,
    learning,
    maintenance,
    mentions,
    posts,
    ranking,
    report,
    streams,
    structure,
    traversal,
)

_MODULES = (
    report,
    posts,
    mentions,
    cohorts,
    structure,
    ranking,
    traversal,
    maintenance,
    streams,
    estimates,
    learning,
)


class Query(NamedTuple):
    """A query function with its one-line description and optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None

    @property
    def takes_store(self) -> bool:
        """Whether the query accepts ``store`` to persist tables, streaming state or a model."""
        return "store" in inspect.signature(self.run).parameters


def _discover_queries(module: ModuleType) -> Iterator[tuple[str, Query]]:
    for name, member in vars(module).items():
        if inspect.isfunction(member) and member.__module__ == module.__name__:
            sql = getattr(module, f"{name.upper()}_SQL", None)
            yield name, Query(member, (member.__doc__ or name).splitlines()[0], sql)


QUERIES = {
    name: query for module in _MODULES for name, query in _discover_queries(module)
}
