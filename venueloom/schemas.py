"""Table definitions: schemas, default values and constraints.

Parquet does not enforce constraints, so loaders and `operators.constraints` read them from here.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom import policy

AMOUNT = "decimal(18,4)"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: "Table"
    parent_column: str


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()
    key: Sequence[str] = ()
    other_keys: Sequence[Sequence[str]] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the table's schema exactly.

        Defaults apply only to missing columns; nulls in existing columns are preserved.
        """
        missing_columns = self.columns.keys() - set(df.columns)
        filled_df = df.withColumns(
            {name: self._default(name) for name in missing_columns}
        )
        return filled_df.select(
            [F.col(name).cast(self.columns[name]) for name in self.columns]
        )

    def _default(self, column: str) -> Column:
        default = self.defaults.get(column)
        return default() if callable(default) else F.lit(default)


ADJUSTMENT_COLUMNS = {
    "fnb_adjust_type": "string",
    "fnb_adjust_value": AMOUNT,
    "hall_adjust_type": "string",
    "hall_adjust_value": AMOUNT,
}

HOTELS = Table(
    "hotels",
    {"id": "bigint", "code": "string", "name": "string", "city": "string"},
    required=("id", "code"),
    key=("id",),
    other_keys=[("code",)],
)

_HOTEL_FOREIGN_KEY = ForeignKey("hotel_id", HOTELS, "id")

HALLS = Table(
    "halls",
    {
        "hall_id": "bigint",
        "hotel_id": "bigint",
        "outlet": "string",
        "capacity": "int",
        "seating_styles": "array<string>",
    },
    required=("hall_id",),
    key=("hall_id",),
    foreign_keys=[_HOTEL_FOREIGN_KEY],
)

EVENT_SHEET = Table(
    "event_sheet",
    {
        "hotel_name": "string",
        "hotel_code": "string",
        "event_name": "string",
        "event_code": "string",
        "event_type": "string",
        "start_date": "date",
        "end_date": "date",
        "timing": "string",
        "priority": "string",
        **ADJUSTMENT_COLUMNS,
        "allow_bot_discount": "boolean",
        "is_blackout": "boolean",
        "notes": "string",
    },
)

LOAD_METADATA_COLUMNS = {
    "row_id": "bigint",
    "load_id": "bigint",
    "loaded_at": "timestamp",
}

STAGING = Table(
    "demand_events_source",
    {**LOAD_METADATA_COLUMNS, **EVENT_SHEET.columns},
    required=tuple(LOAD_METADATA_COLUMNS),
    key=("row_id",),
)

# Event columns that are overwritten when a later load upserts the event.
EVENT_ATTRIBUTE_COLUMNS = {
    "event_name": "string",
    "start_date": "date",
    "end_date": "date",
    "timing": "string",
    "priority": "int",
    "priority_raw": "string",
    **ADJUSTMENT_COLUMNS,
    "allow_bot_discount": "boolean",
    "is_blackout": "boolean",
    "demand_tier": "string",
    "notes": "string",
}

EVENTS = Table(
    "demand_events",
    {
        "id": "bigint",
        "hotel_id": "bigint",
        "event_code": "string",
        **EVENT_ATTRIBUTE_COLUMNS,
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    required=(
        "id",
        "hotel_id",
        "event_code",
        "event_name",
        "start_date",
        "end_date",
        "demand_tier",
    ),
    key=("hotel_id", "event_code"),
    other_keys=[("id",)],
    defaults={
        "allow_bot_discount": False,
        "is_blackout": False,
        "demand_tier": "LOW",
        "created_at": F.current_timestamp,
        "updated_at": F.current_timestamp,
    },
    domains={
        "demand_tier": policy.TIERS,
        "fnb_adjust_type": tuple(policy.ADJUST_TYPE_ALIASES),
        "hall_adjust_type": tuple(policy.ADJUST_TYPE_ALIASES),
    },
    foreign_keys=[_HOTEL_FOREIGN_KEY],
)

# Calendar attributes for each hotel and date.
DAY_ATTRIBUTE_COLUMNS = {
    "demand_tier": "string",
    "is_blackout": "boolean",
    **ADJUSTMENT_COLUMNS,
    "allow_bot_discount": "boolean",
    "source_codes": "array<string>",
}

CALENDAR = Table(
    "demand_calendar_by_hotel",
    {"hotel_id": "bigint", "event_date": "date", **DAY_ATTRIBUTE_COLUMNS},
    required=("hotel_id", "event_date", "demand_tier"),
    key=("hotel_id", "event_date"),
    defaults={"is_blackout": False, "allow_bot_discount": False},
    domains={"demand_tier": policy.TIERS},
    foreign_keys=[_HOTEL_FOREIGN_KEY],
)

DISHES = Table(
    "dishes_master",
    {
        "dish_id": "string",
        "dish_name": "string",
        "category": "string",
        "subcategory": "string",
        "cuisine": "string",
        "veg_flag": "boolean",
        "contains_egg": "boolean",
        "contains_allergens": "boolean",
        "allergens": "string",
        "grammage_g": "int",
        "calories_kcal": "int",
        "description": "string",
        "active": "boolean",
    },
    required=(
        "dish_id",
        "dish_name",
        "category",
        "veg_flag",
        "contains_egg",
        "contains_allergens",
        "active",
    ),
    key=("dish_id",),
    defaults={
        "veg_flag": True,
        "contains_egg": False,
        "contains_allergens": False,
        "active": True,
    },
)

CATALOG = Table(
    "menu_catalog",
    {
        "hotel_code": "string",
        "city": "string",
        "outlet": "string",
        "meal_period": "string",
        "category": "string",
        "display_order": "int",
        "notes": "string",
    },
    required=(
        "hotel_code",
        "city",
        "outlet",
        "meal_period",
        "category",
        "display_order",
    ),
    key=("hotel_code", "outlet", "meal_period", "category"),
    domains={"meal_period": policy.MEAL_PERIODS},
)

CONSTRUCTS = Table(
    "package_constructs",
    {
        "city": "string",
        "outlet": "string",
        "meal_period": "string",
        "package": "string",
        "category": "string",
        "veg_count": "int",
        "nonveg_count": "int",
        "total_required": "int",
        "notes": "string",
    },
    required=(
        "city",
        "outlet",
        "meal_period",
        "package",
        "category",
        "veg_count",
        "nonveg_count",
        "total_required",
    ),
    key=("city", "outlet", "meal_period", "package", "category"),
    defaults={"veg_count": 0, "nonveg_count": 0},
    domains={"meal_period": policy.MEAL_PERIODS, "package": policy.PACKAGES},
)

ITEMS = Table(
    "menu_items",
    {
        "hotel_code": "string",
        "outlet": "string",
        "meal_period": "string",
        "category": "string",
        "dish_id": "string",
        "veg_or_nonveg": "string",
        "is_available": "boolean",
    },
    required=(
        "hotel_code",
        "outlet",
        "meal_period",
        "category",
        "dish_id",
        "is_available",
    ),
    key=("hotel_code", "outlet", "meal_period", "category", "dish_id"),
    defaults={"is_available": True},
    domains={"veg_or_nonveg": policy.DIETS, "meal_period": policy.MEAL_PERIODS},
    foreign_keys=[ForeignKey("dish_id", DISHES, "dish_id")],
)

GUARDRAILS = Table(
    "menu_guardrails",
    {
        "guardrail_id": "bigint",
        "hotel_code": "string",
        "meal_period": "string",
        "banned_allergens": "array<string>",
        "max_dish_kcal": "int",
        "max_dishes": "int",
    },
    required=("guardrail_id",),
    key=("guardrail_id",),
)

SLA_POLICIES = Table(
    "sla_policies",
    {
        "hotel_code": "string",
        "demand_tier": "string",
        "window_code": "string",
        "hold_hours": "int",
        "extension_hours": "int",
        "approval_hours": "int",
    },
    required=("hotel_code", "demand_tier", "window_code"),
    key=("hotel_code", "demand_tier", "window_code"),
)

ENQUIRIES = Table(
    "enquiries",
    {
        "enquiry_id": "bigint",
        "caller_id": "bigint",
        "hotel_code": "string",
        "enquired_at": "timestamp",
        "event_date": "date",
        "pax": "int",
        "seating_style": "string",
        "meal_period": "string",
        "package": "string",
        "fnb_base": AMOUNT,
        "hall_base": AMOUNT,
        "discount_pct": AMOUNT,
        "follow_ups": "array<struct<action:string,acted_at:timestamp>>",
    },
    required=("enquiry_id", "enquired_at"),
)

UPLOADS = Table(
    "uploaded_files",
    {
        "file_id": "bigint",
        "kind": "string",
        "file_path": "string",
        "uploaded_at": "timestamp",
        "body": "string",
    },
    required=("file_id", "kind", "file_path", "uploaded_at", "body"),
    key=("file_id",),
)

# History tables used by the blackout alerts.
_HOTEL_DAY_COLUMNS = {"hotel_id": "bigint", "event_date": "date"}
REQUESTED_DAYS = Table(
    "asked_days",
    {**_HOTEL_DAY_COLUMNS, "enquired_at": "timestamp", "enquiry_id": "bigint"},
)
BLACKOUT_DAYS = Table(
    "blackout_days",
    {**_HOTEL_DAY_COLUMNS, "loaded_at": "timestamp", "row_id": "bigint"},
)

# Tables that are partitioned by the month of `event_date` on write.
MONTH_PARTITIONED_TABLES = {
    table.name: table for table in (CALENDAR, REQUESTED_DAYS, BLACKOUT_DAYS)
}

# In dependency order: parent tables come before the tables that reference them.
MENU_TABLES = (DISHES, CATALOG, CONSTRUCTS, ITEMS)
