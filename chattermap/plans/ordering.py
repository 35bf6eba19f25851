"""Ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.plans.joins import HotKeys, hot_key_threshold

_POSITIONS_PER_BLOCK = 10_000


def top_rows(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Take the top ``k`` rows, then prepend a 1-based ``position`` computed over only those."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return rows.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``.

    Spark also applies limits of up to 1000 before the shuffle, so even the largest group shuffles
    at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_k = rows.withColumn("position", position).where(F.col("position") <= k)
    return top_k.withColumn("position", F.col("position").cast("long"))


def running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` per group, including the current row.

    ``order_by`` must have no ties within a group. If a group is too large for one task, the rows
    are range-partitioned, summed per partition, and offset by the total of preceding partitions.
    """
    stored = snapshot(rows)
    is_large = stored.rows > hot_key_threshold(rows.sparkSession)
    if not is_large or (group_cols and not HotKeys(stored.frame, group_cols)):
        return stored.frame.withColumn(
            output_col, _cumulative_sum(amount, group_cols, order_by)
        )

    partitioned = stored.frame.repartitionByRange(*group_cols, *order_by)
    with_range_id = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    join_key = F.struct(*group_cols, "_range")
    subtotal = F.col("_subtotal")
    # Only a partition's first group can have started earlier, so each has at most one offset row.
    offsets = (
        with_range_id.groupBy(*group_cols, "_range")
        .agg(F.sum(amount).alias("_subtotal"))
        .withColumn(
            "_carried", _cumulative_sum(subtotal, group_cols, ["_range"]) - subtotal
        )
        .where("_carried != 0")
        .select(join_key.alias("_piece"), "_carried")
    )
    local_sum = _cumulative_sum(amount, [*group_cols, "_range"], order_by)
    return (
        with_range_id.withColumn("_piece", join_key)
        .join(F.broadcast(offsets), "_piece", "left")
        .withColumn(output_col, local_sum + F.zeroifnull("_carried"))
        .drop("_piece", "_range", "_carried")
    )


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return running_total(rows, group_cols, order_by, F.lit(1), output_col)


def explode_positions(
    rows: DataFrame, depth_col: str, output_col: str = "position"
) -> DataFrame:
    """Explode each row, in blocks, into positions 1 to ``depth_col``, which must be positive."""
    block_size = _POSITIONS_PER_BLOCK
    blocks = rows.selectExpr(
        "*", f"explode(sequence(1L, {depth_col}, {block_size}L)) AS _first"
    )
    positions = f"explode(sequence(_first, least(_first + {block_size - 1}, {depth_col}))) AS {output_col}"
    return (
        blocks.repartition(*blocks.columns)
        .selectExpr("*", positions)
        .drop("_first", depth_col)
    )


def _cumulative_sum(
    amount: Column, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
