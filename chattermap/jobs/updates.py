"""Table updates and upserts. A rejected or interrupted operation leaves the table unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from chattermap.operators.merging import update_from, upsert
from chattermap.sources.tables import replace_table


def update_table(
    table: str,
    source: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    assignments: Mapping[str, Column | str],
) -> DataFrame:
    """Apply ``update_from`` to a table and return the updated table."""
    target = source.sparkSession.table(table)
    return replace_table(update_from(target, source, on, assignments), table)


def upsert_table(
    table: str, source: DataFrame, on: Sequence[str], action_col: str | None = None
) -> DataFrame:
    """Upsert ``source`` into a table and return the updated table."""
    existing = source.sparkSession.table(table)
    target = existing.drop(action_col) if action_col else existing
    return replace_table(upsert(target, source, on, action_col), table)
