"""Ingest raw files from storage into the uploaded files table."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from venueloom.schemas import EVENTS, MENU_TABLES
from venueloom.sources.menu_policy import PACKAGE_RULES

UPLOAD_KINDS = tuple(table.name for table in (EVENTS, *MENU_TABLES, PACKAGE_RULES))

# Optional ID and UTC timestamp prefix, as in `17_20250930T081500.25Z_demand_events.csv`.
_FILENAME_PREFIX_PATTERN = r"^(-?\d+)_(\d{8}T\d{6}(?:\.\d{1,6})?Z)_"
_FILENAME_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_files(reader: DataFrameReader | DataStreamReader, directory: str) -> DataFrame:
    """Recursively read a directory's CSV and JSON files into the `uploaded_files` schema.

    A filename must contain its kind, as in `HOTEL_demand_events_2026.csv`; other files are skipped.
    Without an ID and timestamp prefix, the upload time is the modification time and the ID is a
    hash of the path and that time, so saving a file again counts as a new upload.
    """
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        str(directory), recursiveFileLookup=True, pathGlobFilter="*.{csv,json}"
    )
    path = F.col("path")
    modified_at = F.col("modificationTime")
    filename = F.substring_index(path, "/", -1)
    prefix_id, prefix_timestamp = (
        F.regexp_extract(filename, _FILENAME_PREFIX_PATTERN, group) for group in (1, 2)
    )
    fallback_id = F.shiftrightunsigned(F.xxhash64(path, modified_at), 1)
    uploaded_at = F.coalesce(
        F.try_to_timestamp(prefix_timestamp, F.lit(_FILENAME_TIMESTAMP_FORMAT)),
        modified_at,
    )
    return files_df.select(
        F.coalesce(prefix_id.try_cast("long"), fallback_id).alias("file_id"),
        F.regexp_substr(filename, F.lit("|".join(UPLOAD_KINDS))).alias("kind"),
        path.alias("file_path"),
        uploaded_at.alias("uploaded_at"),
        F.col("content").cast("string").alias("body"),
    ).filter(F.col("kind").isNotNull())
