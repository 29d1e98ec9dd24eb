"""Helpers for running NumPy code on executors, over Arrow batches bounded in size by Spark's partitioning.

Functions passed to the `map_` helpers must be generators. Each yielded item is one output batch: a sequence of
columns in schema order, as NumPy arrays, Arrow arrays or lists.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.session import apply_default_settings
from monthwise.sources.files import Folder
from monthwise.sources.scratch import scratch_folder

Batches = Iterator[Sequence]

# Intermediate arrays use roughly 20 times the memory of the input text batch.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF from `func`, which takes and returns Arrow arrays."""
    _prepare_arrow_task(spark, f"result {result_type}")
    return F.arrow_udf(func, result_type)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Batches], schema: str
) -> DataFrame:
    """Call `func` once per partition with an iterator of its non-empty batches."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: _cast_batches(func(filter(len, batches)), arrow_schema), schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Call `func` once per batch."""
    return map_partitions(
        df, lambda batches: (out for batch in batches for out in func(batch)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Call `func` once per group with all of its rows. The caller must ensure that each group fits in memory."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group):
        return pa.Table.from_batches(
            _cast_batches(func(_to_record_batch(group)), arrow_schema), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Call `func` once per key with the matching rows from both DataFrames. Either side may be empty."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)

    def process_cogroup(left_group, right_group):
        return pa.Table.from_batches(
            _cast_batches(
                func(_to_record_batch(left_group), _to_record_batch(right_group)),
                arrow_schema,
            ),
            arrow_schema,
        )

    # `toDF` assigns new attribute ids, avoiding ambiguous columns when both sides derive from the same DataFrame.
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def _to_record_batch(group: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in group.columns], names=group.column_names
    )


def _cast_batches(
    results: Iterable[Sequence], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            (
                column.cast(data_type)
                if isinstance(column, pa.Array)
                else pa.array(column, data_type)
            )
            for column, data_type in zip(columns, arrow_schema.types, strict=True)
        ]
        yield pa.record_batch(arrays, schema=arrow_schema)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    apply_default_settings(apply_default_settings(spark), ARROW_SETTINGS)
    if not any(name.endswith(f"/{_ARCHIVE}") for name in spark.sparkContext.listFiles):
        _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip archive so that executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    folder.create_bytes(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(_ARCHIVE))
