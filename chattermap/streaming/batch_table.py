"""Parquet tables with idempotent, exactly-once micro-batch writes, even if Spark replays a batch."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.plans.checkpoints import Snapshot, snapshot
from chattermap.plans.joins import null_safe_semi_join
from chattermap.sources import folders
from chattermap.sources.tables import empty_dataframe

# Batch ID for the initial load, written before the stream starts.
INITIAL_BATCH_ID = -1
BUCKET_ROWS_SETTING = "spark.chattermap.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
_PART_NAME_PATTERN = re.compile(r"batches_(\d+)_(\d+)_rows_(\d+)_buckets_(\d+)-")


class _TablePart(NamedTuple):
    """A folder containing the output of batches ``first`` through ``last``."""

    first: int
    last: int
    rows: int
    buckets: int
    path: str


class BatchTable:
    """A table stored as one part (folder) per micro-batch, each visible only once committed.

    Without a ``key``, the table is append-only. With one, it is merge-on-read: a batch writes only
    its upserts and tombstones, and readers resolve the latest version of each key.

    Large parts are hash-bucketed on ``bucket_by`` (the key by default), so lookups on those
    columns can prune buckets. At least ``merge_every`` recent parts are compacted together once
    the oldest has no more rows than the rest combined. This keeps both the part count and write
    amplification logarithmic in the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        merge_every: int = 8,
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._bucket_by = list(bucket_by or key)
        self._merge_every = merge_every
        self._empty = empty_dataframe(spark, f"{schema}, _batch long, _deleted boolean")
        self._columns = self._empty.columns[:-2]

    def read(
        self, before: int | None = None, keys: DataFrame | Snapshot | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``before`` must be the latest batch ID or a later one. If ``keys`` is given, return only
        the rows that match a row of ``keys`` on all of its columns.
        """
        parts = [part for part in self._parts() if before is None or part.last < before]
        if keys is None or not parts:
            rows = self._scan(parts)
        else:
            keys = keys if isinstance(keys, Snapshot) else snapshot(keys.distinct())
            rows = null_safe_semi_join(
                self._scan(parts, self._buckets_of(keys.frame, parts)), keys
            )
        if self._key and len(parts) > 1:
            rows = self._last_versions(rows)
        return rows.where("NOT _deleted").select(self._columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows appended or upserted by ``batch_id``, which must be the latest batch."""
        rows = self._scan(
            [part for part in self._parts() if part.first <= batch_id <= part.last]
        )
        return rows.where(f"_batch = {batch_id:d} AND NOT _deleted").select(
            self._columns
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(part.last >= batch_id for part in self._parts())

    def write(
        self, batch_id: int, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Write ``rows`` and tombstones for ``deleted``, unless the batch is already committed."""
        if self.has(batch_id):
            return
        batch_expr = f"{batch_id:d}L AS _batch"
        changes = [
            self._empty,
            rows.selectExpr(*self._columns, batch_expr, "false AS _deleted"),
        ]
        if deleted is not None:
            changes.append(
                deleted.selectExpr(*self._key, batch_expr, "true AS _deleted")
            )

        active_parts = self._parts()
        # Parts compacted in an earlier batch are safe to delete; those compacted now may be in use.
        for part in set(self._folders()) - set(active_parts):
            folders.delete_owned_folder(self._spark, part.path)
        self._store(batch_id, batch_id, union_all(changes))
        self._compact(active_parts)

    def add(self, batch_id: int, deltas: DataFrame) -> None:
        """Increment the stored values by ``deltas``, which must have one row per key."""
        if self.has(batch_id):
            return
        if self._parts():
            incoming = snapshot(deltas)
            combined = incoming.frame.unionByName(
                self.read(keys=incoming.select(*self._key))
            )
            sum_exprs = {
                name: f"sum({name})" for name in self._columns if name not in self._key
            }
            deltas = aggregate(combined, self._key, **sum_exprs)
        self.write(batch_id, deltas)

    def _compact(self, parts: list[_TablePart]) -> None:
        for i in range(len(parts) - self._merge_every + 1):
            if parts[i].rows <= sum(part.rows for part in parts[i + 1 :]):
                merged = self._scan(parts[i:])
                if self._key:
                    merged = self._last_versions(merged)
                # Retain tombstones as long as an older part may still contain their keys.
                compacted = merged if i else merged.where("NOT _deleted")
                self._store(parts[i].first, parts[-1].last, compacted)
                return

    def _last_versions(self, rows: DataFrame) -> DataFrame:
        aggs = {
            name: f"max_by({name}, _batch)"
            for name in rows.columns
            if name not in self._key
        }
        return aggregate(rows, self._key, **aggs)

    def _bucket(self, num_buckets: int) -> Column:
        dtypes = dict(self._empty.dtypes)
        bucket_cols = [F.col(name).cast(dtypes[name]) for name in self._bucket_by]
        return F.pmod(F.xxhash64(*bucket_cols), F.lit(num_buckets))

    def _buckets_of(self, keys: DataFrame, parts: list[_TablePart]) -> set[int] | None:
        """Return the keys' bucket IDs at the highest bucket count, or None for a full scan."""
        max_buckets = max(part.buckets for part in parts)
        if max_buckets == 1 or not set(self._bucket_by) <= set(keys.columns):
            return None
        return {
            bucket
            for (bucket,) in keys.select(self._bucket(max_buckets)).distinct().collect()
        }

    def _scan(
        self, parts: list[_TablePart], bucket_ids: set[int] | None = None
    ) -> DataFrame:
        paths = [path for part in parts for path in self._paths(part, bucket_ids)]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)

    def _paths(self, part: _TablePart, bucket_ids: set[int] | None) -> list[str]:
        # Bucket counts are powers of two, so each finer bucket maps to exactly one coarser bucket.
        selected = {str(bucket % part.buckets) for bucket in bucket_ids or ()}
        if bucket_ids is None or 2 * len(selected) > part.buckets:
            return [part.path]
        return folders.matching_paths(
            self._spark, f"{part.path}/_bucket={{{','.join(selected)}}}"
        )

    def _store(self, first_batch: int, last_batch: int, rows: DataFrame) -> None:
        staged = snapshot(rows)
        bucket_rows = int(
            self._spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        num_buckets = (
            2 ** (staged.rows // bucket_rows).bit_length() if self._bucket_by else 1
        )
        if num_buckets > 1:
            bucketed = staged.frame.withColumn("_bucket", self._bucket(num_buckets))
            writer = bucketed.hint("rebalance", "_bucket").write.partitionBy("_bucket")
        else:
            writer = staged.frame.coalesce(staged.rows // bucket_rows + 1).write
        batch_range = "_".join(
            f"{batch_id - INITIAL_BATCH_ID:010d}"
            for batch_id in (first_batch, last_batch)
        )
        part_name = f"batches_{batch_range}_rows_{staged.rows}_buckets_{num_buckets}"
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            folders.new_folder(self._folder, part_name)
        )

    def _parts(self) -> list[_TablePart]:
        """List the committed parts not superseded by compaction, oldest first."""
        parts: list[_TablePart] = []
        for part in sorted(self._folders(), key=lambda part: (part.first, -part.last)):
            if not parts or part.last > parts[-1].last:
                parts.append(part)
        return parts

    def _folders(self) -> list[_TablePart]:
        markers = folders.matching_paths(self._spark, f"{self._folder}/*/_SUCCESS")
        return [_parse_part_path(posixpath.dirname(marker)) for marker in markers]


def _parse_part_path(path: str) -> _TablePart:
    match = _PART_NAME_PATTERN.match(posixpath.basename(path))
    if not match:
        raise ValueError(f"{path} is not laid out like a part of this table")
    first, last, num_rows, num_buckets = map(int, match.groups())
    return _TablePart(
        first + INITIAL_BATCH_ID, last + INITIAL_BATCH_ID, num_rows, num_buckets, path
    )
