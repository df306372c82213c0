"""Validation of hotel menu sheet records before they are loaded into the menu tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.labels import any_of, first_matching_label
from venueloom.operators.hot_keys import join_aggregated
from venueloom.schemas import CATALOG, CONSTRUCTS, ITEMS, Table

LOADED = "loaded"


def _record_error(table: Table) -> Column:
    """Return a record's first row-level validation error, or null if there is none."""
    error_conditions = {
        "missing_value": any_of(F.col(name).isNull() for name in table.required)
    }
    if table is ITEMS:
        error_conditions["bad_diet"] = ~F.col("veg_or_nonveg").isin(*policy.DIETS)
    return F.coalesce("error", first_matching_label(error_conditions))


def validate_records(
    records: DataFrame, table: Table, dishes: DataFrame | None = None
) -> DataFrame:
    """Add an `outcome` to each sheet record: its first validation error, or `loaded`.

    Valid records are deduplicated by key, and the earliest upload is loaded. If `dishes` is given,
    each record must also reference one of them.
    """
    validated = records.withColumn("fault", _record_error(table))
    upload_order = F.struct("uploaded_at", "file_id", "record_no")
    valid_records = validated.filter(F.col("fault").isNull())
    validated = join_aggregated(
        validated,
        valid_records.groupBy(*table.key).agg(F.min(upload_order).alias("first")),
        table.key,
    )
    key_violations = {"repeated_key": upload_order != F.col("first")}
    if dishes is not None:
        known_dishes = dishes.select("dish_id", F.lit(True).alias("known"))
        validated = validated.join(known_dishes, "dish_id", "left")
        key_violations = {"unknown_dish": F.col("known").isNull(), **key_violations}
    outcome = F.coalesce("fault", first_matching_label(key_violations, LOADED))
    return validated.select(
        *records.columns, F.lit(table.name).alias("kind"), outcome.alias("outcome")
    )


def select_loaded_rows(validated: DataFrame, table: Table) -> DataFrame:
    return table.conform(validated.filter(F.col("outcome") == LOADED))


def select_rejected_records(validated: DataFrame) -> DataFrame:
    rejected = validated.filter(F.col("outcome") != LOADED)
    return rejected.select(
        "file_id", "file_path", "record_no", "kind", "outcome", "record"
    )


def build_load_log(validated: DataFrame, table: Table) -> DataFrame:
    """Return each record's outcome, with its key if it was loaded."""
    record_key = F.when(F.col("outcome") == LOADED, F.concat_ws("|", *table.key))
    return validated.select(
        "file_id", "record_no", "kind", "outcome", record_key.alias("record_key")
    )


def get_latest_uploads(files: DataFrame) -> DataFrame:
    """Return the latest upload per path, using a semi-join on id to avoid sorting file contents."""
    latest_id = F.max_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id")
    return files.join(files.groupBy("file_path").agg(latest_id), "file_id", "left_semi")


def filter_valid_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the records that pass row-level validation, without deduplicating keys."""
    return table.conform(records.filter(_record_error(table).isNull()))


def diff_catalog(stored: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return the categories that hotels' proposals add, remove or reorder.

    A change is `breaking` if it removes a category (a rename also shows up as a removal) or adds a
    meal period that the hotel does not serve yet.
    """
    proposing_hotels = proposed.select("hotel_code").distinct()
    complete_rows = stored.dropna(subset=list(CATALOG.required))
    current = join_aggregated(
        complete_rows, proposing_hotels, ["hotel_code"], "left_semi"
    )
    display_orders = current.select(
        *CATALOG.key, F.col("display_order").alias("old_order")
    ).unionByName(
        proposed.select(*CATALOG.key, F.col("display_order").alias("new_order")),
        allowMissingColumns=True,
    )
    old, new = F.col("old_order"), F.col("new_order")
    changed = (
        display_orders.groupBy(*CATALOG.key)
        .agg(F.min(old).alias("old_order"), F.min(new).alias("new_order"))
        .filter(~old.eqNullSafe(new))
    )
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, "reordered"
    )
    existing_periods = current.select(
        "hotel_code", "meal_period", F.lit(True).alias("served")
    ).distinct()
    return join_aggregated(
        changed, existing_periods, ["hotel_code", "meal_period"]
    ).select(
        *CATALOG.key,
        change_type.alias("change_type"),
        old,
        new,
        (new.isNull() | F.col("served").isNull()).alias("breaking"),
    )


def diff_packages(stored: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return the package lines that proposals add, remove or change, in the halls they cover.

    If hotels in the same city propose the same line, the maximum of each count is used. Raising a
    count is safe. Lowering one, removing a line or adding a package new to the hall is `breaking`.
    """
    hall_key = ["city", "outlet"]
    package_key = ["city", "outlet", "meal_period", "package"]
    count_columns = ("veg_count", "nonveg_count", "total_required")
    current = join_aggregated(
        stored, proposed.select(hall_key).distinct(), hall_key, "left_semi"
    )
    max_counts = F.struct(*[F.max(name).alias(name) for name in count_columns])
    old, new = F.col("old"), F.col("new")
    change_type = first_matching_label(
        {
            "added": old.isNull(),
            "removed": new.isNull(),
            "lowered": any_of(new[name] < old[name] for name in count_columns),
        },
        "raised",
    )
    changed = (
        current.select(*CONSTRUCTS.key, F.struct(*count_columns).alias("old"))
        .join(
            proposed.groupBy(*CONSTRUCTS.key).agg(max_counts.alias("new")),
            list(CONSTRUCTS.key),
            "full",
        )
        .filter(~old.eqNullSafe(new))
    )
    existing_packages = current.select(
        *package_key, F.lit(True).alias("sold")
    ).distinct()
    return join_aggregated(changed, existing_packages, package_key).select(
        *CONSTRUCTS.key,
        change_type.alias("change_type"),
        old["total_required"].alias("old_total"),
        new["total_required"].alias("new_total"),
        (change_type.isin("removed", "lowered") | F.col("sold").isNull()).alias(
            "breaking"
        ),
    )
