"""The landing folder, where extracts are delivered.

    <root>/files/<file name>    the CSV files, byte for byte
    <root>/manifest/*.json      one JSON line per file, with the columns of `MANIFEST_LAYOUT`

A file counts as delivered once its manifest entry exists, so partially copied files are never read.
Files are read in chunks aligned to record boundaries. This distributes a large file across many tasks while
shuffling only the chunk offsets, never the file content.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.functions.flags import is_true
from monthwise.functions.numbers import null_to_zero
from monthwise.functions.reuse import reused
from monthwise.ingest import transfer
from monthwise.ingest.records import ends_in_quotes, strip_byte_order_mark
from monthwise.operators.tables import spread
from monthwise.schemas import DELIVERY_SCHEMA, Schema, to_ddl
from monthwise.session import setting
from monthwise.sources.files import Folder
from monthwise.sources.scratch import scratch_folder

MANIFEST_LAYOUT = {**DELIVERY_SCHEMA, "size_bytes": "bigint"}

CHUNK_BYTES = 16 << 20

# Block size for file checksums, independent of the read chunk size. This value is part of the checksum format.
DIGEST_BYTES = 16 << 20

_TASK_BYTES = 128 << 20

# By default Spark sends a Python worker up to 10,000 files per batch, and the worker buffers several batches.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DELIVERY_BATCH_BYTES = 1 << 20

# Pickle the transfer module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(transfer)


class LandingFolder:
    """Storage for delivered files, accessible to all executors. `root` defaults to a new scratch folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> None:
        folder = Folder(
            spark, scratch_folder(spark, "landing") if root is None else root
        )
        self.spark = spark
        self._files = folder.make("files")
        self._manifest = folder.make("manifest")
        self._chunk_bytes = chunk_bytes

    def deliver(self, files: DataFrame) -> None:
        """Write files and their manifest entries from rows with the `schemas.DELIVERY_SCHEMA` columns and `content`."""
        with_size = files.select(
            *DELIVERY_SCHEMA,
            F.length("content").cast("bigint").alias("size_bytes"),
            "content",
        )
        entries = spread(with_size).mapInArrow(
            partial(transfer.write_files, self._files), to_ddl(MANIFEST_LAYOUT)
        )
        writer = entries.write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        with setting(
            files.sparkSession, _ARROW_BATCH_BYTES_KEY, str(_DELIVERY_BATCH_BYTES)
        ):
            writer.json(self._manifest, mode="append")

    def manifest(self) -> DataFrame:
        """Read the manifest, with one row per delivery. A redelivered file appears more than once."""
        return self.spark.read.json(
            self._manifest, schema=to_ddl(MANIFEST_LAYOUT), mode="FAILFAST"
        )

    def manifest_stream(self, **options: object) -> DataFrame:
        """Read the manifest as a stream. `options` are Spark file source options, such as `maxFilesPerTrigger`."""
        reader = self.spark.readStream.options(**options)
        return reader.json(
            self._manifest, schema=to_ddl(MANIFEST_LAYOUT), mode="FAILFAST"
        )

    def open(self, files: DataFrame) -> LandedFileReader:
        """Return a reader for the given manifest rows, which must have distinct file names."""
        return LandedFileReader(files, self._files, self._chunk_bytes)


class LandedFileReader:
    """Reads landed files, scaling the task count to their total size. `count` is the number of files."""

    def __init__(self, files: DataFrame, folder: str, chunk_bytes: int) -> None:
        self._files = files
        self._folder = folder
        self._chunk_bytes = chunk_bytes
        self.count, total_bytes, self._largest = files.agg(
            F.count("*"),
            null_to_zero(F.sum("size_bytes")),
            null_to_zero(F.max("size_bytes")),
        ).first()
        # Small loads use at most one core per megabyte. Large loads cap the task size and use a multiple of the core
        # count, so that cores do not sit idle waiting for the last few tasks.
        num_cores = max(
            1,
            min(files.sparkSession.sparkContext.defaultParallelism, total_bytes >> 20),
        )
        self._tasks = num_cores * max(1, ceil(total_bytes / (num_cores * _TASK_BYTES)))

    def chunks(self) -> DataFrame:
        """Split the manifest rows into byte ranges from `start` to `stop`, without splitting any record."""
        is_large = F.col("size_bytes") > self._chunk_bytes
        small_files = self._files.where(~is_large).selectExpr(
            "*", "0L AS start", "size_bytes AS stop"
        )
        if self._largest <= self._chunk_bytes:
            return small_files
        return small_files.unionByName(
            self._cut_between_records(self._files.where(is_large))
        )

    def read(self, chunks: DataFrame) -> DataFrame:
        """Add each chunk's bytes as `content`. A missing file or a size mismatch fails the job."""
        return self._read(chunks, None, {"content": "binary"})

    def examine(self, chunks: DataFrame) -> DataFrame:
        """Add `content` and checksum `digests`. A missing file or a size mismatch gives null content and no digests."""
        return self._read(
            chunks, DIGEST_BYTES, {"content": "binary", "digests": "array<string>"}
        )

    def _read(
        self, chunks: DataFrame, digest_bytes: int | None, added_columns: Schema
    ) -> DataFrame:
        # Set the partition count explicitly, because the rows are tiny but each is expensive to process.
        repartitioned = chunks.repartition(self._tasks, "file_name", "start")
        schema = {**dict(chunks.dtypes), **added_columns}
        return repartitioned.mapInArrow(
            partial(transfer.read_ranges, self._folder, digest_bytes), to_ddl(schema)
        )

    def _cut_between_records(self, files: DataFrame) -> DataFrame:
        """Split files at line starts, then drop the split points that fall inside a quoted cell.

        A block's initial quote state is unknown, so its final state is computed for both cases. If the results
        agree, the block resets the state; otherwise it preserves or inverts the previous block's state.
        """
        starts = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(self._chunk_bytes))
        blocks = files.withColumn("start", F.explode(starts))
        scanned = self.examine(
            blocks.withColumn("stop", F.col("start") + self._chunk_bytes)
        ).select(
            *blocks.columns,
            ends_in_quotes(chunk_text(), starts_in_quotes=False).alias("opens"),
            ends_in_quotes(chunk_text(), starts_in_quotes=True).alias("stays_open"),
        )
        file_window = Window.partitionBy("file_name").orderBy("start")
        full_file_window = file_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        since_reset_window = Window.partitionBy("file_name", "fixes_so_far").orderBy(
            "start"
        )
        quote_states = (
            scanned.withColumn(
                "fixes_so_far",
                F.count_if(F.col("opens") == F.col("stays_open")).over(file_window),
            )
            .withColumn(
                "ends_open", F.count_if("opens").over(since_reset_window) % 2 == 1
            )
            .withColumns(
                {
                    "starts_open": is_true(F.lag("ends_open").over(file_window)),
                    "is_unclosed": F.last("ends_open").over(full_file_window),
                }
            )
        )
        # A file with an unclosed quote is rejected anyway. Keep its splits so no single task reads the entire rest.
        splits = quote_states.where(~F.col("starts_open") | F.col("is_unclosed"))
        return splits.select(
            *blocks.columns,
            F.coalesce(F.lead("start").over(file_window), "size_bytes").alias("stop"),
        )


@reused
def chunk_text() -> Column:
    """Cast a chunk's `content` to a string, stripping any byte-order mark at the start of the file."""
    text = F.col("content").cast("string")
    return F.when(F.col("start") == 0, strip_byte_order_mark(text)).otherwise(text)
