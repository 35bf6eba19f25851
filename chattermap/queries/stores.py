"""Storage locations for tables, streams and models: the caller's ``store`` or a scratch folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from chattermap.sources import folders, tables


def open_store_database(spark: SparkSession, store: str | None) -> str:
    """Open the store's database and return its name, which is derived only from the folder path."""
    if store is None:
        return tables.scratch_database(spark)
    folder = folders.qualify_path(spark, f"{store}/tables")
    name = f"chattermap_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    return tables.open_database(spark, name, folder)


def get_job_folder(spark: SparkSession, store: str | None, job_name: str) -> str:
    """Return the job's folder under ``store``, or a scratch folder if no store is given."""
    return (
        folders.scratch_folder(spark, job_name)
        if store is None
        else f"{store}/{job_name}"
    )
