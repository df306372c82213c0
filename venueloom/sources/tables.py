"""Access to a job's input tables."""

from pyspark.sql import DataFrame, SparkSession

from venueloom import schemas
from venueloom.functions.dates import Horizon
from venueloom.schemas import Table
from venueloom.sources import months
from venueloom.sources.files import Location
from venueloom.sources.uploads import read_files
from venueloom.sources.warehouse import Warehouse


def _table_property(table: Table) -> property:
    return property(lambda source: source.read(table), doc=f"The table {table.name}.")


class Source:
    """Reader for the declared tables in a source directory.

    A table is stored as `<name>.parquet`, either a file or a directory. If a job has written a table
    of that name to the same directory, that version takes precedence, so jobs can be chained.
    """

    hotels = _table_property(schemas.HOTELS)
    halls = _table_property(schemas.HALLS)
    staged = _table_property(schemas.STAGING)
    events = _table_property(schemas.EVENTS)
    calendar = _table_property(schemas.CALENDAR)
    dishes = _table_property(schemas.DISHES)
    catalog = _table_property(schemas.CATALOG)
    constructs = _table_property(schemas.CONSTRUCTS)
    items = _table_property(schemas.ITEMS)
    sla_policies = _table_property(schemas.SLA_POLICIES)
    enquiries = _table_property(schemas.ENQUIRIES)

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        if not source_dir:
            raise ValueError("Name the folder that holds the input tables.")
        self.spark = spark
        self._written = Warehouse(spark, source_dir)
        self._written.pin_releases()

    @property
    def uploads(self) -> DataFrame:
        """The uploaded files table, falling back to the raw files in the `uploads` directory."""
        if self.has(schemas.UPLOADS):
            return self.read(schemas.UPLOADS)
        return read_files(self.spark.read, self.uploads_folder)

    @property
    def uploads_folder(self) -> str:
        return f"{self._written.root}/uploads"

    @property
    def guardrails(self) -> DataFrame:
        """The menu guardrails table, or an empty DataFrame if it does not exist."""
        table = schemas.GUARDRAILS
        return self.read(table) if self.has(table) else table.empty(self.spark)

    def calendar_within(self, horizon: Horizon) -> DataFrame:
        """Read the calendar rows in `horizon`, pruning month partitions if a job wrote the table."""
        table = schemas.CALENDAR
        if self._written.has(table.name):
            calendar_df = self._written.read(
                table.name, table.ddl, months.partition_filter_for_horizon(horizon)
            )
        else:
            calendar_df = self.read(table)
        return calendar_df.filter(horizon.contains("event_date"))

    def path(self, table: Table) -> str:
        return f"{self._written.root}/{table.name}.parquet"

    def parts(self, table: Table) -> list[str]:
        """Return the paths that `read` loads the table from, oldest first."""
        return self._written.current_folders(table.name) or [self.path(table)]

    def has(self, table: Table) -> bool:
        return (
            self._written.has(table.name)
            or Location(self.spark, self.path(table)).exists()
        )

    def read(self, table: Table) -> DataFrame:
        if self._written.has(table.name):
            return self._written.read(table.name, table.ddl)
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def latest(self, table: Table, output: Warehouse) -> DataFrame:
        """Read a table from `output` if an earlier run wrote it there, otherwise from the source."""
        return (
            output.read(table.name, table.ddl)
            if output.has(table.name)
            else self.read(table)
        )
