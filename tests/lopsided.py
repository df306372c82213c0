"""Generate skewed tables, where a hot key holds a third of the rows, and measure shuffle skew."""

import json
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb

from tests.helpers import LOCAL_SETTINGS
from venueloom.jobs import all_jobs
from venueloom.session import build_session

NUM_COPIES = 12

# The sample is replicated; these columns get an offset or suffix to keep the copies distinct.
_PER_COPY_NUMERIC_COLUMNS = {
    "id",
    "hotel_id",
    "hall_id",
    "row_id",
    "load_id",
    "enquiry_id",
    "file_id",
}
_PER_COPY_STRING_COLUMNS = {
    "code",
    "hotel_code",
    "name",
    "hotel_name",
    "city",
    "dish_id",
    "file_path",
}

# Column overrides that create hot keys. Each entry applies to a different third of a table's rows.
_HOT_VALUES = {
    "hotels": [{"city": "'Metro'"}],
    "demand_events_source": [
        {"hotel_code": "hot_code", "event_code": "'hot'", "load_id": "-row_id"},
        {"hotel_code": "hot_code", "event_code": "row_id::VARCHAR", "load_id": "0"},
    ],
    "demand_events": [{"hotel_id": "hot_id", "event_code": "id::VARCHAR"}],
    "menu_items": [
        {
            "hotel_code": "hot_code",
            "outlet": "'Lotus'",
            "meal_period": "'Evening'",
            "category": "'Mains'",
        },
        {"dish_id": "'DSH1'"},
    ],
    "enquiries": [
        {
            "hotel_code": "hot_code",
            "event_date": "DATE '2025-11-11'",
            "meal_period": "'Evening'",
        }
        | {"seating_style": "'Theatre'", "package": "'Gold'", "caller_id": "1"}
    ],
}

# Force the query plans used for large tables, with AQE skew thresholds scaled down to the test data.
_SETTINGS = {
    **LOCAL_SETTINGS,
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.minPartitionNum": str(NUM_COPIES),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def _build_replace_clause(column_exprs: dict[str, str]) -> str:
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return f"* REPLACE ({replacements})"


def write_skewed_tables(
    sample_dir: str, table_names: Sequence[str], folder: Path
) -> None:
    with duckdb.connect() as connection:
        hot_hotel_query = (
            f"SELECT min(id), arg_min(code, id) FROM '{sample_dir}/hotels.parquet'"
        )
        cross_join_sql = f"({hot_hotel_query}) hot (hot_id, hot_code), range({NUM_COPIES}) copies (copy)"
        for name in table_names:
            path = f"'{sample_dir}/{name}.parquet'"
            columns = connection.sql(f"FROM {path}").columns
            per_copy_exprs = {
                c: f"{c} + copy * 1000000"
                for c in _PER_COPY_NUMERIC_COLUMNS.intersection(columns)
            }
            per_copy_exprs |= {
                c: f"{c} || if(copy = 0, '', '/' || copy)"
                for c in _PER_COPY_STRING_COLUMNS.intersection(columns)
            }
            query = f"SELECT {_build_replace_clause(per_copy_exprs)} FROM {path}, {cross_join_sql}"
            query = f"SELECT *, hash({', '.join(columns)}) % 3 AS third FROM ({query})"
            for bucket, overrides in enumerate(_HOT_VALUES.get(name, [])):
                hot_key_exprs = {
                    c: f"if(third = {bucket}, {value}, {c})"
                    for c, value in overrides.items()
                }
                query = f"SELECT {_build_replace_clause(hot_key_exprs)} FROM ({query})"
            (folder / f"{name}.parquet").mkdir()
            for copy in range(NUM_COPIES):
                partition = connection.sql(
                    f"SELECT {', '.join(columns)} FROM ({query}) WHERE copy = {copy}"
                )
                partition.write_parquet(
                    str(folder / f"{name}.parquet" / f"{copy}.parquet")
                )


def shuffled_rows(
    job_names: Sequence[str], folder: Path, scratch: Path
) -> dict[str, list[list[int]]]:
    """Return shuffle records read per task, by job and stage. Must run in a separate process."""
    (scratch / "log").mkdir()
    dir_settings = {
        "spark.eventLog.dir": str(scratch / "log"),
        "spark.checkpoint.dir": str(scratch),
    }
    spark = build_session("local[*]", _SETTINGS | dir_settings)

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty("job", name)
        all_jobs()[name](spark, str(folder)).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, job_names))
    spark.stop()

    job_by_stage = {}
    records_by_stage = defaultdict(list)
    (event_log,) = (scratch / "log").glob("[!.]*")
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    "job"
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                records_by_stage[event["Stage ID"]].append(records_read)
    return {
        name: [
            records_per_task
            for stage, records_per_task in records_by_stage.items()
            if job_by_stage[stage] == name
        ]
        for name in job_names
    }
