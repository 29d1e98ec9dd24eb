"""A run's input tables, validated against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthwise.schemas import INPUT_SCHEMAS
from monthwise.session import apply_default_settings
from monthwise.sources.csv_tables import read_csv
from monthwise.sources.files import Folder
from monthwise.sources.layouts import conform_to_schema


class Inputs:
    """Exposes the tables in `schemas.INPUT_SCHEMAS` as attributes, such as `inputs.kpi_monthly`.

    Tables are loaded lazily, so only those that a job reads need to exist. Accessing a table with a missing
    column or a type mismatch raises `SchemaError`. `stored` returns a table without schema validation.
    """

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = apply_default_settings(spark)
        self.stored = cache(load_table)
        self.table = cache(lambda name: conform_to_schema(name, self.stored(name)))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Read from `<folder>/<table>.csv`, falling back to `<folder>/<table>.parquet`. Each is a file or a folder."""
        root = Folder(spark, folder)

        def load_table(name: str) -> DataFrame:
            if root.last_name(f"{name}.csv"):
                return read_csv(spark, folder, name)
            path = root.child(f"{name}.parquet")
            stamp = root.stamp(f"{name}.parquet")
            if stamp is None:
                return spark.read.parquet(path, mergeSchema=True)
            return spark.read.schema(_read_cached_schema(spark, path, stamp)).parquet(
                path
            )

        return cls(spark, load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        if unknown := tables.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"not input tables: {sorted(unknown)}")
        return Inputs(
            self.spark,
            lambda name: tables[name] if name in tables else self.stored(name),
        )


@lru_cache(maxsize=64)
def _read_cached_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Read a file's schema. This triggers a Spark job, so it is cached until `stamp` (size, mtime) changes."""
    return spark.read.parquet(path).schema
