"""Joins that handle skewed keys.

Spark's adaptive skew handling does not apply when a join input comes straight from an aggregate
or a cache, which is typical of graph workloads. This module detects and salts hot keys instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.rows import quoted
from chattermap.plans.checkpoints import Snapshot, snapshot

HOT_KEY_ROWS_SETTING = "spark.chattermap.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
SALT = "_salt"
# Any key outside the top 1000 accounts for less than 0.1% of the rows.
_HOTTEST_KEYS = 1000
# In a many-to-many join, the cost of a key is the product of its row counts on both sides.
_HOT_ROWS_IF_MULTIPLIED = 2000
# Enough hash slots per partition that a hot key's slot is detectable and holds few other keys.
_SLOTS_PER_PARTITION = 16
# Target partition size for the build side of a hash join, which cannot spill to disk.
_HASHED_BYTES = 16 * 2**20
_UNSTABLE_TYPES = re.compile("float|double|map<|variant")


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key or group is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detect a table's hot keys and salt them to distribute their rows across tasks.

    All hot keys are materialized by hash; a collision only causes an extra key to be salted. With
    ``coarse``, keys are hashed into a few slots per shuffle partition, and a slot is hot only if it
    has more rows than an average partition. Counting then shuffles one row per slot and task
    instead of one per key.
    """

    def __init__(
        self,
        table: DataFrame | Snapshot,
        on: Sequence[str],
        limit: int | None = None,
        salt_col: str = SALT,
        coarse: bool = False,
    ):
        rows = table.frame if isinstance(table, Snapshot) else table
        limit = limit or hot_key_threshold(rows.sparkSession)
        dtypes = dict(rows.dtypes)
        typed_keys = ", ".join(
            f"try_cast({quoted(name)} AS {dtypes[name]})" for name in on
        )
        hash_expr = f"xxhash64({typed_keys})"
        if coarse:
            n_slots = _SLOTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
            hash_expr = f"pmod({hash_expr}, {n_slots})"
        self._fingerprint = f"{hash_expr} AS _hot_key"
        # With only a few tasks' worth of rows, no key can cause a straggler.
        skip_salting = isinstance(table, Snapshot) and table.rows <= 8 * limit
        self._parts = (
            None
            if skip_salting
            else _salt_counts_per_key(rows, self._fingerprint, limit, coarse)
        )
        self._salt = salt_col
        self.join_keys = [*on, salt_col] if self else list(on)

    def __bool__(self) -> bool:
        return self._parts is not None and self._parts.rows > 0

    def split(self, rows: DataFrame) -> DataFrame:
        """Salt the skewed side, assigning each row of a hot key one of its salt values."""
        return (
            self._salted(rows, f"int(pmod({_salt_hash_expr(rows)}, _parts))")
            if self
            else rows
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate the other side's rows for each hot key, once per salt value."""
        return self._salted(rows, "explode(sequence(0, _parts - 1))") if self else rows

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        keyed = rows.selectExpr("*", self._fingerprint)
        salt_counts = self._parts.frame
        if self._parts.is_small:
            joined = keyed.join(F.broadcast(salt_counts), "_hot_key", "left")
        else:
            # The hottest keys would skew this lookup too, so broadcast them before the shuffle.
            hottest = salt_counts.orderBy(F.desc("_parts"), "_hot_key").limit(
                _HOTTEST_KEYS
            )
            joined = (
                keyed.join(F.broadcast(hottest), "_hot_key", "left")
                .withColumn(
                    "_hot_key",
                    F.expr(f"IF(_parts IS NULL, _hot_key, {_salt_hash_expr(rows)})"),
                )
                .join(salt_counts.toDF("_hot_key", "_further"), "_hot_key", "left")
                .withColumn("_parts", F.coalesce("_parts", "_further"))
            )
        filled = joined.withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        return filled.selectExpr(
            *map(quoted, rows.columns), f"{salt_expr} AS {self._salt}"
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Snapshot,
    on: str | Sequence[str],
    how: str = "inner",
    streamed: bool = False,
) -> DataFrame:
    """Join a potentially skewed table to a lookup table with few rows per key.

    ``lookup`` is measured and broadcast if it is small. Otherwise hot keys are salted, which reads
    ``rows`` twice, so it should be materialized or cheap to recompute. ``how`` is 'inner', 'left',
    'left_semi' or 'left_anti'.

    With ``streamed``, ``rows`` is neither counted per key nor sorted, so no task buffers it. Use
    this for a large table with high-cardinality keys when ``lookup`` has one row per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_snapshot = lookup if isinstance(lookup, Snapshot) else snapshot(lookup)
    return _broadcast_or_salt(
        rows, lookup_snapshot, keys, how, profile=rows, streamed=streamed
    )


def join_edge_endpoints(
    edges: DataFrame, vertices: Snapshot, how: str = "inner", streamed: bool = False
) -> DataFrame:
    """Join both endpoints to ``vertices`` on ``node``, adding each column x as src_x and dst_x.

    See ``join_lookup`` for ``how`` and ``streamed``.
    """
    value_cols = [name for name in vertices.frame.columns if name != "node"]
    joined = edges
    for endpoint in ("src", "dst"):
        lookup = vertices.select(
            f"node AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in value_cols),
        )
        joined = _broadcast_or_salt(
            joined, lookup, [endpoint], how, profile=edges, streamed=streamed
        )
    return joined


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables, salting hot keys on both sides."""
    spark = left.sparkSession
    limit = min(hot_key_threshold(spark), _HOT_ROWS_IF_MULTIPLIED)
    left_hot = HotKeys(left, on, limit, "_row")
    right_hot = HotKeys(right, on, limit, "_column")
    keys = list(dict.fromkeys([*left_hot.join_keys, *right_hot.join_keys]))
    # The output can be far larger than the input. A fixed partition count stops Spark coalescing
    # partitions that look small, and preserves parallelism whichever side it may broadcast.
    partitions = shuffle_partitions(spark)
    salted_left = right_hot.replicate(left_hot.split(left)).repartition(
        partitions, *keys
    )
    salted_right = left_hot.replicate(right_hot.split(right)).repartition(
        partitions, *keys
    )
    return salted_left.join(salted_right, keys).drop("_row", "_column")


def null_safe_semi_join(stored: DataFrame, keys: Snapshot) -> DataFrame:
    """Return the stored rows that match ``keys`` on all its columns, using null-safe equality."""
    return _filter_by_keys(stored, keys, "left_semi")


def null_safe_anti_join(stored: DataFrame, keys: Snapshot) -> DataFrame:
    """Return the stored rows with no match in ``keys``, using null-safe equality."""
    return _filter_by_keys(stored, keys, "left_anti")


def filter_new_rows(batch: Snapshot, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in the stored table, using null-safe equality.

    Keys must be unique on both sides. The keys of a small batch are broadcast to avoid shuffling
    the table.
    """
    key_expr = _null_safe_key_expr(on)
    existing = stored.selectExpr(key_expr)
    if batch.is_small:
        # The matched keys are a subset of the batch's keys, so they are also safe to broadcast.
        existing = F.broadcast(
            existing.join(batch.select(key_expr).join_side, "_key", "left_semi")
        )
    return (
        batch.frame.selectExpr("*", key_expr)
        .join(existing, "_key", "left_anti")
        .drop("_key")
    )


def _salt_counts_per_key(
    rows: DataFrame, hash_expr: str, limit: int, coarse: bool
) -> Snapshot:
    """Return the number of salt values for each key hash with more than ``limit`` rows."""
    partitions = shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(F.expr(hash_expr)).count()
    if coarse:
        slot_counts = snapshot(counts, total="coalesce(sum(count), 0)")
        counts = slot_counts.frame
        limit = max(limit, slot_counts.measures["total"] // partitions)
    hot_keys = counts.where(F.col("count") > limit)
    # Several small salt groups per task balance the load better than one large group.
    salt_count_expr = f"least(4 * count DIV {limit} + 1, {4 * partitions})"
    return snapshot(
        hot_keys.selectExpr("_hot_key", f"int({salt_count_expr}) AS _parts")
    )


def _salt_hash_expr(rows: DataFrame) -> str:
    """Build a SQL expression that hashes a row's values and its input partition ID.

    The partition ID spreads duplicate rows. The hash ignores row order, so it is stable across task
    retries. Floating-point columns are excluded, as their last digits can differ between attempts.
    """
    stable_cols = [
        quoted(name) for name, dtype in rows.dtypes if not _UNSTABLE_TYPES.search(dtype)
    ]
    return f"xxhash64({', '.join(['spark_partition_id()', *stable_cols])})"


def _broadcast_or_salt(
    rows: DataFrame,
    lookup: Snapshot,
    keys: list[str],
    how: str,
    profile: DataFrame,
    streamed: bool = False,
) -> DataFrame:
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.frame), keys, how)
    hot_keys = HotKeys(profile, keys, coarse=streamed)
    salted_lookup = hot_keys.replicate(lookup.frame)
    if streamed:
        salted_lookup = _hash_join_side(salted_lookup, hot_keys.join_keys, lookup.size)
    return hot_keys.split(rows).join(salted_lookup, hot_keys.join_keys, how).drop(SALT)


def _hash_join_side(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Add a shuffle hash join hint, repartitioning if the session's partition count is too low."""
    required_partitions = size // _HASHED_BYTES + 1
    if required_partitions > shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(required_partitions, *keys)
    return rows.hint("shuffle_hash")


def _filter_by_keys(stored: DataFrame, keys: Snapshot, how: str) -> DataFrame:
    key_expr = _null_safe_key_expr(keys.frame.columns)
    keyed = stored.selectExpr("*", key_expr)
    return join_lookup(keyed, keys.select(key_expr), "_key", how).drop("_key")


def _null_safe_key_expr(columns: Sequence[str]) -> str:
    """Build a SQL expression for a struct join key, in which null fields compare as equal."""
    fields = ", ".join(f"{quoted(name)} AS k{i}" for i, name in enumerate(columns))
    return f"struct({fields}) AS _key"
