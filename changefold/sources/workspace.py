"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are materialized once as Parquet. This truncates lineage, allows
column pruning for each reader, and protects against executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changefold.session import run_concurrently
from changefold.sources.filesystem import ManagedFolder
from changefold.sources.tables import write_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = ManagedFolder(spark, Path(tempfile.gettempdir()).as_uri(), "changefold")
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory that is cleaned up on application exit."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "changefold")
    folder.remove_at_exit()
    return f"{folder.path}/output"


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the lifetime of the application and read them back."""
    return write_table(rows, scratch_path(rows.sparkSession))


class Workspace:
    """A context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "changefold")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the workspace and read them back."""
        return write_table(rows, f"{self._folder.path}/{uuid.uuid4().hex}")

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several DataFrames concurrently."""
        return run_concurrently(self._spark, *(partial(self.keep, df) for df in dfs))
