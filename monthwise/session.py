"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings affect query plans but never results.
PLAN_SETTINGS = {
    # By default Spark does not split a skewed join partition if that would introduce an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow tables co-partitioned by company to be joined on company and month without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # The JVM does not JIT-compile larger methods, so a wide stage runs faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

HOT_GROUP_SETTING = "spark.monthwise.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000
MAX_CONCURRENT_ACTIONS = 8

# Rows expand to ten to twenty times their Parquet size when a task sorts or groups them.
STORED_BYTES_PER_TASK = 6 << 20
SHUFFLED_BYTES_PER_TASK = 8 << 20
SCANNED_BYTES_PER_TASK = 32 << 20


def build_session(
    app_name: str = "monthwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every column expression doubles the time to build a wide plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Each sort and window allocates a memory page up front (up to 64 MB by default), and our tasks run several.
            "spark.buffer.pageSize": "4m",
            # A build generates far more than the 100 classes that Spark caches by default, and many of them twice.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.codegen.useIdInClassName": "false",
            **(settings or {}),
        }
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = PLAN_SETTINGS
) -> SparkSession:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a runtime setting within a `with` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, based on file sizes, without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_task_count(*tables: DataFrame, copies: int = 1) -> int:
    """Estimate the tasks needed for `copies` times the source size of `tables`, ignoring sources of unknown size."""
    sizes = []
    for table in tables:
        default_size = (
            table.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
        )
        sources = table._jdf.queryExecution().analyzed().collectLeaves()
        sizes += [
            size
            for i in range(sources.size())
            if (size := sources.apply(i).stats().sizeInBytes()) < default_size
        ]
    return copies * int(sum(sizes)) // STORED_BYTES_PER_TASK + 1


@contextmanager
def sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily use more, smaller partitions for jobs over large `tables` to avoid spilling."""
    spark = tables[0].sparkSession
    task_count = estimate_task_count(*tables)
    sql_conf = spark._jsparkSession.sessionState().conf()
    overrides = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            task_count, sql_conf.numShufflePartitions()
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLED_BYTES_PER_TASK,
        "spark.sql.files.maxPartitionBytes": min(
            SCANNED_BYTES_PER_TASK, sql_conf.filesMaxPartitionBytes()
        ),
    }
    with ExitStack() as stack:
        if task_count > spark.sparkContext.defaultParallelism:
            for key, value in overrides.items():
                stack.enter_context(setting(spark, key, str(value)))
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so small jobs do not leave the cluster idle. Results are in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
