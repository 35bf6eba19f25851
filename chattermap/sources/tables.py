"""Read, write and manage tables in the Spark catalog.

Tables created here are external Parquet tables in ``<database folder>/<table>/<version>``. Saving
or replacing writes a new version before pointing the catalog at it, so an interrupted job leaves
the table unchanged. A replaced or dropped version is deleted only if this run wrote it; older
versions remain until the storage retention policy removes them.

Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Sequence
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattermap.functions.rows import quoted
from chattermap.sources import folders

if TYPE_CHECKING:
    import pandas

_COMPLETE = "_SUCCESS"
_DROPPED = "_DROPPED"
_VERSIONS = "v[0-9]*-*"


class TableExistsError(RuntimeError):
    """Raised when saving to a table name that already exists."""


def open_database(spark: SparkSession, name: str, folder: str) -> str:
    """Register the database at ``folder`` in the catalog, if needed, and return its name.

    Spark's default in-memory catalog does not persist across applications, so tables written to
    the folder by earlier runs are re-registered, each at its latest complete version.
    """
    if spark.catalog.databaseExists(name):
        return name
    folder = folders.qualify_path(spark, folder)
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :at", {"name": name, "at": folder}
    )
    markers = folders.matching_paths(
        spark, f"{folder}/*/{_VERSIONS}/{{{_COMPLETE},{_DROPPED}}}"
    )
    latest_markers = {marker.split("/")[-3]: marker for marker in markers}
    for table, marker in latest_markers.items():
        if marker.endswith(_COMPLETE):
            _register_table(spark, f"{name}.{table}", posixpath.dirname(marker))
    return name


def scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared folder and return its name."""
    folder = folders.scratch_folder(spark, "tables")
    return open_database(spark, posixpath.basename(folder).replace("-", "_"), folder)


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a catalog table, or Parquet files if ``name_or_path`` contains a slash."""
    return (
        spark.read.parquet(name_or_path)
        if "/" in name_or_path
        else spark.table(name_or_path)
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, such as a short edge list."""
    return spark.createDataFrame(list(rows), schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_table(spark: SparkSession, name: str, schema: StructType | str) -> None:
    """Create an empty table if it does not exist; an existing table is left unchanged."""
    save_table_if_absent(empty_dataframe(spark, schema), name)


def save_table_if_absent(rows: DataFrame, name: str) -> DataFrame:
    """Return the table, creating it from ``rows`` if it does not exist."""
    spark = rows.sparkSession
    return (
        spark.table(name) if spark.catalog.tableExists(name) else save_table(rows, name)
    )


def save_table(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save a DataFrame of any size as a new table and return that table.

    Raises ``TableExistsError`` before doing any work if the table already exists.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} exists already")
    writer = rows.write.options(
        path=_next_version_path(spark, name), **folders.SUCCESS_MARKER_OPTIONS
    )
    writer.saveAsTable(name, format="parquet", partitionBy=list(partition_by) or None)
    return spark.table(name)


def save_statement(
    spark: SparkSession, statement: str, name: str, **relations: DataFrame
) -> DataFrame:
    """Save a SQL statement's result as a new table, binding each ``{key}`` from ``relations``."""
    return save_table(spark.sql(statement, **relations), name)


def append_query(rows: DataFrame, name: str) -> None:
    """Append a DataFrame, matching columns by name. It may read from the target table."""
    columns = rows.sparkSession.table(name).columns
    if sorted(columns) != sorted(rows.columns):
        raise ValueError(f"table {name} has the columns {columns}, not {rows.columns}")
    rows.select(*map(quoted, columns)).write.insertInto(name)


def append_rows(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> None:
    """Append literal rows, given in the table's column order, without deduplicating."""
    append_query(literal_rows(spark, rows, spark.table(name).schema), name)


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a table and return it. ``rows`` may read from the target table.

    If the schema is unchanged and the table is unpartitioned, unbucketed Parquet, a single catalog
    update switches its location. Otherwise it is dropped and re-registered once the new version
    is complete.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(name):
        return save_table(rows, name)
    metadata = _describe_table(spark, name)
    old_partition_cols = metadata.get("partition_columns", [])
    partition_cols = [column for column in old_partition_cols if column in rows.columns]
    version = _next_version_path(spark, name)
    rows.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
        version, partitionBy=partition_cols or None
    )

    is_plain_parquet = (
        metadata.get("provider") == "parquet"
        and not old_partition_cols
        and "num_buckets" not in metadata
    )
    if is_plain_parquet and spark.table(name).dtypes == rows.dtypes:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :at",
            {"name": name, "at": version},
        )
    else:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        _register_table(spark, name, version, rows.schema)
    folders.delete_owned_folder(spark, metadata["location"])
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    if not spark.catalog.tableExists(name):
        return
    metadata = _describe_table(spark, name)
    if metadata["type"] == "EXTERNAL":
        folders.write_marker(spark, f"{_next_version_path(spark, name)}/{_DROPPED}")
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    folders.delete_owned_folder(spark, metadata["location"])


def to_rows(df: DataFrame, max_rows: int = 100_000) -> list[Row]:
    """Collect all rows to the driver; above ``max_rows``, raise an error instead of truncating."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"the result has more than {max_rows} rows; save it as a table"
        )
    return rows


def to_pandas(df: DataFrame, n: int = 10) -> pandas.DataFrame:
    """Collect the first ``n`` rows as a pandas DataFrame."""
    return df.limit(n).toPandas()


def _describe_table(spark: SparkSession, name: str) -> dict:
    description = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    return json.loads(description.first()[0])


def _register_table(
    spark: SparkSession, name: str, version: str, schema: StructType | None = None
) -> None:
    spark.catalog.createTable(name, path=version, source="parquet", schema=schema)
    if _describe_table(spark, name).get("partition_columns"):
        spark.catalog.recoverPartitions(name)


def _next_version_path(spark: SparkSession, name: str) -> str:
    database, _, table = name.replace("`", "").lower().rpartition(".")
    catalog = spark.catalog
    root = unquote(
        catalog.getDatabase(database or catalog.currentDatabase()).locationUri
    )
    versions = folders.matching_paths(spark, f"{root}/{table}/{_VERSIONS}")
    latest_version = (
        int(posixpath.basename(versions[-1])[1:].split("-")[0]) if versions else 0
    )
    return folders.new_folder(f"{root}/{table}", f"v{latest_version + 1:08d}")
