"""Updates and upserts as DataFrame transformations, for table formats without in-place updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, quoted, union_all
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup, null_safe_semi_join, null_safe_anti_join
from chattermap.sources.datasets import POST_COLUMNS


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in the source would make an update nondeterministic."""


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    assignments: Mapping[str, Column | str],
) -> DataFrame:
    """Return the target with matched rows updated, like SQL's ``UPDATE ... FROM``.

    ``on`` lists the join keys, or maps target keys to source keys; null keys never match.
    Each assignment is a Column or SQL expression, where ``source.x`` refers to a source column and
    an unqualified name to a target column. Raises ``DuplicateKeyError`` on duplicate source keys.
    """
    if unknown_cols := set(assignments) - set(target.columns):
        raise ValueError(f"the target has no column {', '.join(sorted(unknown_cols))}")
    if "source" in target.columns:
        raise ValueError("the target must not have a column called source")
    join_keys = [on] if isinstance(on, str) else list(on)
    source_keys = on.values() if isinstance(on, Mapping) else join_keys
    aliased_keys = [
        F.col(source_key).alias(target_key)
        for target_key, source_key in zip(join_keys, source_keys)
    ]
    changes = snapshot(
        source.select(*aliased_keys, F.struct("*").alias("source")).dropna(
            subset=join_keys
        )
    )
    _require_unique_keys(changes.frame, join_keys)

    def build_update_expr(name: str, value: Column | str) -> Column:
        new_value = F.expr(value) if isinstance(value, str) else value
        cast_value = new_value.cast(target.schema[name].dataType)
        return F.when(F.isnotnull("source"), cast_value).otherwise(F.col(quoted(name)))

    updated_cols = {
        name: build_update_expr(name, value) for name, value in assignments.items()
    }
    joined = join_lookup(target, changes, join_keys, "left", streamed=True)
    return joined.withColumns(updated_cols).select(*map(quoted, target.columns))


def upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    action_col: str | None = None,
) -> DataFrame:
    """Replace all target rows that match a source row's key, and insert unmatched source rows.

    Key matching is null-safe. If ``action_col`` is given, a column with that name marks each row
    as 'kept', 'updated' or 'inserted'.
    """
    changes = checkpoint(source.select(*map(quoted, target.columns)))
    source_keys = _require_unique_keys(changes, on)
    unchanged = null_safe_anti_join(target, source_keys)
    if action_col is None:
        return unchanged.unionByName(changes)
    matched_keys = snapshot(
        null_safe_semi_join(target.select(*on), source_keys).distinct()
    )
    rows_by_action = {
        "kept": unchanged,
        "updated": null_safe_semi_join(changes, matched_keys),
        "inserted": null_safe_anti_join(changes, matched_keys),
    }
    return union_all(
        df.withColumn(action_col, F.lit(action))
        for action, df in rows_by_action.items()
    )


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_cols``; nulls sort lowest.

    Uses an aggregate so that partial aggregation reduces skewed keys before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    max_rows = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("best")
    )
    return max_rows.select(*key_cols, "best.*").select(df.columns)


def best_post_versions(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by id, preferring the most likes, then the greatest text, author, time."""
    order_cols = ["like_num", "text", "twitter_username", "create_time"]
    return max_row_per_key(posts.dropna(subset="id"), ["id"], order_cols)


def latest_like_updates(like_updates: DataFrame) -> DataFrame:
    """Return each post's latest update with a like count; ties go to the highest ``update_id``."""
    valid_updates = like_updates.dropna(subset="like_num")
    return max_row_per_key(valid_updates, ["post_id"], ["observed_at", "update_id"])


def latest_feed_posts(lines: DataFrame) -> DataFrame:
    """Return the latest version of each post from the valid feed lines."""
    return max_row_per_key(lines, ["id"], ["received_at", "line_id"]).select(
        *POST_COLUMNS
    )


def exclude_archived(incoming: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the incoming rows whose ``id`` is not in the archive."""
    archived_ids = null_safe_semi_join(
        archive.select("id"), snapshot(incoming.select("id").distinct())
    )
    return join_lookup(incoming, archived_ids.distinct(), "id", "left_anti")


def _require_unique_keys(source: DataFrame, key_cols: Sequence[str]) -> Snapshot:
    """Return the source keys, raising ``DuplicateKeyError`` if any key is duplicated."""
    key_counts = snapshot(
        aggregate(source, key_cols, _copies="count(*)"), repeats="count_if(_copies > 1)"
    )
    if key_counts.measures["repeats"]:
        duplicate_key = key_counts.frame.where("_copies > 1").drop("_copies").first()
        raise DuplicateKeyError(
            f"the source has several rows for {duplicate_key.asDict()}"
        )
    return key_counts.select(*map(quoted, key_cols))
