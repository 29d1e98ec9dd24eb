"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from monthwise.session import setting
from monthwise.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Codes and amounts have high cardinality, so Spark's default codec, Snappy, barely compresses them.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that is deleted when the application exits."""
    return Folder(spark, _shared_folder(spark)).make_temporary(f"monthwise-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column pruning,
    and Spark has accurate size statistics when it chooses their join strategies.
    """
    return _store(df.sparkSession, df, scratch_folder(df.sparkSession, label))


@contextmanager
def scratch_table(
    spark: SparkSession, df: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block, so long-running jobs do not accumulate scratch tables."""
    with Folder(spark, _shared_folder(spark)).borrowed(f"monthwise-{label}") as folder:
        yield _store(spark, df, folder)


class Workspace(ExitStack):
    """Context manager for the scratch tables of a job with several large steps.

    A step's shuffle files are deleted as soon as its table is written, and the tables are deleted on exit. Peak
    disk usage therefore depends on the largest step rather than on all steps combined.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__()
        self._spark, self._label = spark, label

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as an intermediate table that is deleted when the `with` block exits."""
        shared_folder = Folder(self._spark, _shared_folder(self._spark))
        return self._write(
            df, self.enter_context(shared_folder.borrowed(f"monthwise-{self._label}"))
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a table that outlives the `with` block. Use this for the job's result."""
        return self._write(df, scratch_folder(self._spark, self._label))

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        with setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _store(self._spark, df, folder, {"compression": "zstd"})


def _store(
    spark: SparkSession,
    df: DataFrame,
    folder: str,
    options: Mapping[str, str] = PARQUET_OPTIONS,
) -> DataFrame:
    path = f"{folder}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )
