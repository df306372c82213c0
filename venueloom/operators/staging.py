"""Load metadata, light normalization and basic data quality checks for staged sheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.dates import is_date_range_reversed
from venueloom.functions.demand import adjust_type, clamp_priority, has_top_tier_keyword
from venueloom.functions.labels import first_matching_label
from venueloom.functions.text import trim_to_null, is_full_match
from venueloom.schemas import EVENT_SHEET


def to_staging_rows(records: DataFrame, first_row_id: int = 1) -> DataFrame:
    """Convert sheet records to staging rows, treating each file as one load.

    Row IDs increase in file and record order. They have gaps that depend on the partitioning, so
    write the result before reusing it.
    """
    return records.orderBy("file_id", "record_no").select(
        (F.monotonically_increasing_id() + first_row_id).alias("row_id"),
        F.col("file_id").alias("load_id"),
        F.col("uploaded_at").alias("loaded_at"),
        *EVENT_SHEET.columns,
    )


def normalize(staged: DataFrame) -> DataFrame:
    """Trim names and notes and upper-case the tags, keeping every row. Idempotent."""
    return staged.withColumns(
        {
            "event_name": trim_to_null("event_name"),
            "notes": trim_to_null("notes"),
            "timing": F.coalesce(F.upper(F.trim("timing")), F.lit("")),
            "fnb_adjust_type": F.upper(trim_to_null("fnb_adjust_type")),
            "hall_adjust_type": F.upper(trim_to_null("hall_adjust_type")),
        }
    )


def clamp_priorities(
    staged: DataFrame, bounds: tuple[int, int] = policy.PRIORITY_BOUNDS
) -> DataFrame:
    """Clamp integer priorities to `bounds` and flag the changed rows as `clamped`."""
    clamped_priority = clamp_priority(F.col("priority"), bounds)
    return staged.withColumns(
        {
            "priority": clamped_priority,
            "clamped": ~clamped_priority.eqNullSafe(F.col("priority")),
        }
    )


def profile(staged: DataFrame) -> DataFrame:
    """Return the row count, date span and number of reversed ranges per raw hotel code."""
    return staged.groupBy("hotel_code").agg(
        F.count("*").alias("rows_loaded"),
        F.min("start_date").alias("min_start_date"),
        F.max("end_date").alias("max_end_date"),
        F.count_if(is_date_range_reversed()).alias("bad_ranges"),
    )


def bad_ranges(staged: DataFrame) -> DataFrame:
    """Return staged rows whose start date is after their end date."""
    return staged.filter(is_date_range_reversed())


def find_misparsed_values(staged: DataFrame) -> DataFrame:
    """Count, per hotel code, the values that a merge accepts but silently misparses."""
    priority = F.col("priority")
    is_non_numeric = trim_to_null(priority).isNotNull() & ~priority.rlike("[0-9]")
    checks_by_column = {
        "priority": {
            "digits_joined": priority.rlike("[0-9][^0-9]+[0-9]"),
            "sign_lost": is_full_match(F.trim(priority), "-0*[1-9][0-9]*"),
            "read_as_lowest": is_non_numeric & ~has_top_tier_keyword(priority),
        }
    }
    for component in policy.PRICE_COMPONENTS:
        type_col = f"{component}_adjust_type"
        value = F.col(f"{component}_adjust_value")
        checks_by_column[type_col] = {
            "adjustment_ignored": adjust_type(type_col).isNull() & (value != 0)
        }
    check_results = [
        F.struct(F.lit(name), F.col(name), first_matching_label(conditions)).cast(
            "struct<column_name:string,typed_value:string,problem:string>"
        )
        for name, conditions in checks_by_column.items()
    ]
    return (
        staged.select(
            trim_to_null("hotel_code").alias("hotel_code"),
            F.inline(F.array(check_results)),
        )
        .filter(F.col("problem").isNotNull())
        .groupBy("hotel_code", "column_name", "typed_value", "problem")
        .agg(F.count("*").alias("staged_rows"))
    )


def build_file_manifest(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the row counts and date span of each event file, including empty files."""
    file_stats = records.groupBy("file_id").agg(
        F.count_if(F.col("error").isNull()).alias("staged_rows"),
        F.count("error").alias("rejected_rows"),
        F.min("start_date").alias("min_start_date"),
        F.max("end_date").alias("max_end_date"),
    )
    manifest = files.select("file_id", "file_path").join(file_stats, "file_id", "left")
    return manifest.fillna(0, ["staged_rows", "rejected_rows"])
