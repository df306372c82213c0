"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from venueloom import schemas
from venueloom.schemas import Table

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
}

# Force large-table plans (no partition coalescing or auto broadcast) and a time zone far from UTC.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

INPUT_TABLES = (
    schemas.HOTELS,
    schemas.HALLS,
    schemas.STAGING,
    schemas.EVENTS,
    schemas.CALENDAR,
    *schemas.MENU_TABLES,
    schemas.GUARDRAILS,
    schemas.SLA_POLICIES,
    schemas.ENQUIRIES,
    schemas.UPLOADS,
)


def day(offset: int) -> date:
    """Return the date `offset` days after the default business date."""
    return date(2025, 10, 1) + timedelta(days=offset)


def timestamp_at_hour(offset: float) -> datetime:
    """Return the UTC timestamp `offset` hours after the start of the default business date."""
    return datetime(2025, 10, 1, tzinfo=UTC) + timedelta(hours=offset)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema; columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(directory: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), directory / f"{table.name}.parquet"
        )
    return str(directory)


def read_stored_rows(directory: str, table: Table) -> list[dict]:
    return pq.read_table(f"{directory}/{table.name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_rows(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(directory: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, matching columns by name."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_hashable,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected, such as {unexpected[:2]}; "
        f"{len(missing)} missing, such as {missing[:2]}"
    )


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in columns), []).append(row)
    return groups


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
