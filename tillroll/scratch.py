"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local_mode, session_defaults
from tillroll.sources.filesystem import Folder

# Shuffle files are unused once a table is written, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir``; it lasts until Spark exits."""
    folder = Folder(spark, _get_scratch_root(spark)).child(
        f"{label}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate the lineage."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, label))


class Workspace:
    """Context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        for table in list(self._folders):
            self.release(table)

    def materialize(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` as a table that is kept until released or the context exits."""
        path = create_scratch_folder(rows.sparkSession, label)
        table = _write_and_reload(rows, path)
        self._folders[table] = Folder(rows.sparkSession, path)
        return table

    def replace(self, table: DataFrame, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` as the next iteration's table, then release ``table``."""
        new_table = self.materialize(rows, label)
        self.release(table)
        return new_table

    def release(self, table: DataFrame) -> None:
        """Delete a table if this workspace created it."""
        if table in self._folders:
            self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Folder(
        spark, Path(tempfile.gettempdir(), f"tillroll-{uuid.uuid4().hex}").as_uri()
    )
    temp_dir.create_temporary()
    spark.sparkContext.setCheckpointDir(temp_dir.path)
    return spark.sparkContext.getCheckpointDir()
