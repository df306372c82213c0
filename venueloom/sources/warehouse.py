"""Versioned Parquet storage for job output tables.

Every write goes to a new folder, `<root>/<table>/<number>.<replace|append>.<tag>`, and is visible
only once Spark has written its success marker. Writes are therefore atomic for readers, a job can
overwrite the table it reads from, and an interrupted job cannot corrupt a table.

Tags are idempotency keys: a write is skipped if its tag is already committed, so reruns and
replayed micro-batches are safe. Each table supports one writer at a time. Nothing is ever deleted.
"""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from venueloom.schemas import MONTH_PARTITIONED_TABLES
from venueloom.session import new_scratch_path, run_concurrently
from venueloom.sources import months
from venueloom.sources.files import Location, is_complete

_TAG_PATTERN = r"[\w-]+"
_WRITE_NAME_PATTERN = re.compile(
    rf"(?P<number>\d+)\.(?P<mode>replace|append)\.(?P<tag>{_TAG_PATTERN})"
)
_RELEASE_PREFIX = "release-"


def make_deterministic_tag(*values: object) -> str:
    """Hash the values into a deterministic write tag."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


class Warehouse:
    """Reads and writes the tables under `root`, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        # Cached by folder to skip schema inference for data written in this run.
        self._schemas: dict[str, StructType] = {}
        self._pinned_releases: list[str] | None = None

    def replace(
        self,
        table: str,
        df: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self._write(table, df, "replace", tag, partition_by)

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` to the table and return only the appended rows, read back from storage."""
        return self._write(table, df, "append", tag, ())

    def append_new(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Append and return only the rows whose key is not already in the table."""
        if self.has(table):
            df = df.join(self.read(table), list(key_columns), "left_anti").select(
                df.columns
            )
        return self.append(table, df)

    def replace_all(
        self, tables: Mapping[str, DataFrame], tag: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.replace, table, df, tag) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def release(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables atomically, so the new versions all become visible at once."""
        tag = f"{_RELEASE_PREFIX}{uuid.uuid4().hex[:12]}"
        self.replace_all(tables, tag)
        Location(self.spark, f"{self.root}/_releases/{tag}").mark()

    def pin_releases(self) -> None:
        """Ignore later releases, so that successive table reads see a consistent snapshot."""
        self._pinned_releases = self._releases()

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        in_months: Column | None = None,
    ) -> DataFrame:
        """Read the current table: its last overwrite plus all subsequent appends.

        For month-partitioned tables, `in_months` takes a filter from `months` to prune partitions.
        """
        folders = self.current_folders(table)
        if not folders:
            raise FileNotFoundError(
                f"No table {table} has been written under {self.root}."
            )
        return self._read_folders(table, folders, schema, in_months)

    def read_tagged(self, table: str, tag: str) -> DataFrame:
        """Read the rows written with `tag`, regardless of later writes."""
        folder = self._last_complete(table, tag)
        if folder is None:
            raise FileNotFoundError(
                f"Table {table} under {self.root} has no write tagged {tag}."
            )
        return self._read_folders(table, [folder])

    def current_folders(self, table: str) -> list[str]:
        """List the folders of the current table version, oldest first; empty if never written."""
        folders = []
        for write in reversed(self._writes(table)):
            folder = f"{self.root}/{table}/{write.group()}"
            if self._counts(folder, write["tag"]):
                folders.append(folder)
                if write["mode"] == "replace":
                    break
        return folders[::-1]

    def has(self, table: str, tag: str | None = None) -> bool:
        """Return whether the table has a committed write, matching `tag` if given."""
        return self._last_complete(table, tag) is not None

    def last_tag(self, table: str) -> str | None:
        """Return the tag of the table's latest committed write, if any."""
        folder = self._last_complete(table, None)
        return folder and folder.rpartition(".")[2]

    def is_overwritten(self, tag: str, tables: Sequence[str]) -> bool:
        """Return whether any of the tables has a write with `tag` followed by a later write."""
        return any(
            self.has(table, tag) and self.last_tag(table) != tag for table in tables
        )

    def run_tag(self, input_fingerprint: str, tables: Sequence[str]) -> str:
        """Return a run tag for the inputs, reusing an earlier one unless it has been superseded."""
        tags = (f"{input_fingerprint}-{run_number}" for run_number in count(1))
        return next(tag for tag in tags if not self.is_overwritten(tag, tables))

    def _read_folders(
        self,
        table: str,
        folders: Sequence[str],
        schema: StructType | str | None = None,
        in_months: Column | None = None,
    ) -> DataFrame:
        schema = schema or self._schemas.get(folders[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if table not in MONTH_PARTITIONED_TABLES:
            return reader.parquet(*folders)
        if not any(Location(self.spark, folder).names() for folder in folders):
            return reader.schema(schema or MONTH_PARTITIONED_TABLES[table].ddl).parquet(
                *folders
            )
        # This option lets Spark treat each folder as a separate root for partition discovery.
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)
        return (df if in_months is None else df.filter(in_months)).drop(
            months.MONTH_COLUMN
        )

    def _writes(self, table: str) -> list[re.Match]:
        names = Location(self.spark, f"{self.root}/{table}").names()
        return [write for write in map(_WRITE_NAME_PATTERN.fullmatch, names) if write]

    def _releases(self) -> list[str]:
        if self._pinned_releases is not None:
            return self._pinned_releases
        return Location(self.spark, f"{self.root}/_releases").names()

    def _counts(self, folder: str, tag: str) -> bool:
        is_unreleased = tag.startswith(_RELEASE_PREFIX) and tag not in self._releases()
        return not is_unreleased and is_complete(self.spark, folder)

    def _last_complete(self, table: str, tag: str | None) -> str | None:
        for write in reversed(self._writes(table)):
            folder = f"{self.root}/{table}/{write.group()}"
            if tag in (None, write["tag"]) and self._counts(folder, write["tag"]):
                return folder
        return None

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        tag: str | None,
        partition_by: Sequence[str],
    ) -> DataFrame:
        tag = tag or uuid.uuid4().hex[:12]
        if not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"A tag holds only letters, digits, '_' and '-', not {tag!r}."
            )
        folder = self._last_complete(table, tag)
        if folder is None:
            version = (
                max((int(write["number"]) for write in self._writes(table)), default=0)
                + 1
            )
            folder = f"{self.root}/{table}/{version:09d}.{mode}.{tag}"
            self._schemas[folder] = df.schema
            if table in MONTH_PARTITIONED_TABLES:
                df = months.rebalance_by_month(df)
                partition_by = [months.MONTH_COLUMN]
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(folder, partitionBy=list(partition_by))
        return self._read_folders(table, [folder])
