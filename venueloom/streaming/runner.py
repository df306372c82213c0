"""Helpers for reading stored tables as streams and running queries over the available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from venueloom.schemas import ENQUIRIES, STAGING, UPLOADS, Table
from venueloom.session import passing_steps
from venueloom.sources.files import Location
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse, make_deterministic_tag

# Minimum number of micro-batches per table, so that an interruption loses only part of the work.
MIN_BATCHES = 2

# Approximate cap on the input size of a micro-batch, regardless of the backlog.
_MAX_BYTES_PER_BATCH = 2**35

# Small enough that a batch from a single-file table is spread across many tasks.
_BYTES_PER_LOG_FILE = 2**21
_MAX_LOG_FILES_PER_BATCH = 256

_ARRIVAL_ORDER = {
    STAGING: ("loaded_at", "row_id"),
    ENQUIRIES: ("enquired_at", "enquiry_id"),
    UPLOADS: ("uploaded_at", "file_id"),
}


class UnsupportedSourceChangeError(ValueError):
    """Raised when a source changes in a way that an append-only stream would miss."""


def read_table_stream(
    source: Source, table: Table, output: Warehouse, batches: int
) -> DataFrame:
    """Return the streaming equivalent of `source.read` for a table.

    A plain folder is streamed directly. A single file or a job-written table is streamed through
    an append-only log in `output`, and each call appends any new rows to that log.
    """
    spark = source.spark
    path = source.path(table)
    log_table = f"{table.name}_arrivals"
    in_place_marker = Location(spark, f"{output.root}/_progress/{table.name}.in_place")
    if (
        source.parts(table) == [path]
        and Location(spark, path).is_folder()
        and not output.has(log_table)
    ):
        in_place_marker.mark()
        latest_folder = path
    elif in_place_marker.exists():
        raise UnsupportedSourceChangeError(
            f"The folder {path} has been superseded since the streams in {output.root} began to "
            "follow it. Start them in a new output folder."
        )
    else:
        _update_log(source, table, output, log_table, batches)
        *_, latest_folder = folders = output.current_folders(log_table)
        folder_names = ",".join(folder.rpartition("/")[2] for folder in folders)
        path = f"{output.root}/{log_table}/{{{folder_names}}}"
    return (
        build_rate_limited_reader(spark, latest_folder, batches)
        .schema(table.ddl)
        .parquet(path)
    )


def compute_files_per_batch(num_files: int, total_bytes: int, batches: int) -> int:
    """Return the number of files per batch that splits a backlog into at least `batches` batches.

    Every batch scans its merge targets, so extra batches are driven by data size rather than file
    count. This lets any number of small files share those scans.
    """
    max_files_by_size = num_files * _MAX_BYTES_PER_BATCH // max(total_bytes, 1)
    return max(min(num_files // batches, max_files_by_size), 1)


def build_rate_limited_reader(
    spark: SparkSession, folder: str, batches: int
) -> DataStreamReader:
    """Build a reader that splits the folder's current files into at least `batches` batches."""
    location = Location(spark, folder)
    num_files = location.entry_count()
    files_per_batch = compute_files_per_batch(
        num_files, location.size() if num_files else 0, batches
    )
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
    )


def _update_log(
    source: Source, table: Table, output: Warehouse, log_table: str, batches: int
) -> None:
    """Append new source rows to the log, range-partitioned into files by arrival order.

    Each append is tagged with a fingerprint of the source table. If the table has only gained parts
    since the last append, just those are read; otherwise the whole table is diffed against the log.
    """
    spark, parts = source.spark, source.parts(table)
    versions = [Location(spark, part).version() for part in parts]
    fingerprints = [
        None,
        *(make_deterministic_tag(versions[: i + 1]) for i in range(len(parts))),
    ]
    last_fingerprint = output.last_tag(log_table)
    last_fingerprint = last_fingerprint and last_fingerprint.partition("-")[0]
    if last_fingerprint == fingerprints[-1]:
        return
    if last_fingerprint in fingerprints:
        parts = parts[fingerprints.index(last_fingerprint) :]
    new_rows = spark.read.schema(table.ddl).parquet(*parts)
    if last_fingerprint not in fingerprints:
        logged_rows = output.read(log_table, table.ddl)
        if not logged_rows.exceptAll(new_rows).isEmpty():
            raise UnsupportedSourceChangeError(
                f"Rows of {table.name} that the streams in {output.root} took in have been changed "
                "or removed. Only append to the table, or start them in a new output folder."
            )
        new_rows = new_rows.exceptAll(logged_rows)
    batch_bytes = sum(Location(spark, part).size() for part in parts) // batches
    num_partitions = batches * min(
        batch_bytes // _BYTES_PER_LOG_FILE + 1, _MAX_LOG_FILES_PER_BATCH
    )
    tag = f"{fingerprints[-1]}-{len(output.current_folders(log_table))}"
    output.append(
        log_table,
        new_rows.repartitionByRange(num_partitions, *_ARRIVAL_ORDER[table]),
        tag,
    )
    # Spark's file source processes files in order of modification time.
    Location(spark, output.current_folders(log_table)[-1]).date_in_name_order()


def make_batch_tag(stream_name: str, batch_id: int) -> str:
    """Return the write tag for a micro-batch, which makes its writes idempotent on replay."""
    return f"{stream_name}-{batch_id}"


def parse_batch_id(folder: str) -> int:
    """Extract the batch ID from a folder written with a tag from `make_batch_tag`."""
    return int(folder.rpartition("-")[2])


def build_checkpointed_writer(
    stream: DataFrame,
    output: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that stores its checkpoint alongside the output tables.

    Scratch tables are cleaned up after each batch, so the stream can run indefinitely.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output.root}/_progress/{name}"
    )
    return writer.foreachBatch(passing_steps()(batch_handler))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
