"""Path and folder utilities for the file system shared by all executors."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Writer options that force a _SUCCESS marker on commit, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_owned_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and scratch data, which ``spark.checkpoint.dir`` names.

    A temporary folder stands in only on a single machine; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="chattermap-")
    if not checkpoint_dir or not checkpoint_dir.startswith(qualify_path(spark, folder)):
        sc.setCheckpointDir(folder)
    return folder


def new_folder(parent: str, prefix: str) -> str:
    """Return a unique path ``<parent>/<prefix>-<uuid>`` and record it as owned by this run."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _owned_folders[name] = posixpath.join(parent, name)
    return _owned_folders[name]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return new_folder(shared_folder(spark), f"chattermap-{label}")


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder allocated by ``new_folder`` in this run. Any other path is ignored."""
    owned_folder = _owned_folders.pop(posixpath.basename(folder), None)
    if owned_folder:
        file_system, path = _resolve_hadoop_path(spark, owned_folder)
        file_system.delete(path, True)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same everywhere."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def write_marker(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    file_system.createNewFile(path)


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
