"""Hand-computed test cases that catch bugs shared by a job and its reference SQL."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    INPUT_TABLES,
    day,
    timestamp_at_hour,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from venueloom.jobs import all_jobs, get_reference_sql
from venueloom.schemas import (
    CALENDAR,
    CATALOG,
    CONSTRUCTS,
    DISHES,
    ENQUIRIES,
    EVENTS,
    GUARDRAILS,
    HOTELS,
    ITEMS,
    SLA_POLICIES,
    STAGING,
    UPLOADS,
)

LAKE = {"id": 1, "code": "LAKE", "city": "Metro"}
COURSE = {"outlet": "Lotus", "meal_period": "Evening", "category": "Mains"}
MENU_LINE = COURSE | {"hotel_code": "LAKE"}
GOLD_CONSTRUCT = COURSE | {
    "city": "Metro",
    "package": "Gold",
    "veg_count": 0,
    "nonveg_count": 0,
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables. Hotels defaults to one row, and other inputs to empty."""

    def run_job(name, tables, *args, **kwargs):
        all_tables = dict.fromkeys(INPUT_TABLES, ()) | {HOTELS: [LAKE]} | tables
        source_dir = write_tables(tmp_path / "source", all_tables)
        return all_jobs()[name](spark, source_dir, *args, **kwargs)

    return run_job


def staged(*rows):
    return [
        {"row_id": n, "load_id": n, "loaded_at": timestamp_at_hour(0)} | row
        for n, row in enumerate(rows)
    ]


def enquiries(*rows):
    defaults = {"hotel_code": "LAKE", "enquired_at": timestamp_at_hour(23.5)}
    return [defaults | {"enquiry_id": n} | row for n, row in enumerate(rows)]


def make_calendar_row(offset, tier="LOW", **terms):
    return {"hotel_id": 1, "event_date": day(offset), "demand_tier": tier} | terms


def test_history_creates_version_on_each_change_and_revert(run):
    event = {
        "hotel_code": "LAKE",
        "event_name": "Fair",
        "start_date": day(1),
        "end_date": day(2),
    }
    rows = staged(
        event | {"loaded_at": timestamp_at_hour(3), "priority": "8"},
        event | {"loaded_at": timestamp_at_hour(1), "priority": "5"},
        event
        | {
            "loaded_at": timestamp_at_hour(2),
            "priority": "7",
            "notes": "still the same tier",
        },
        event | {"loaded_at": timestamp_at_hour(3), "priority": "5"},
        event | {"loaded_at": timestamp_at_hour(4), "end_date": None},
        event
        | {"loaded_at": timestamp_at_hour(5), "priority": "5", "end_date": day(3)},
    )
    history_df = run("event_change_history", {STAGING: rows})
    assert collect_sorted_tuples(history_df) == [
        (
            1,
            "fair",
            1,
            day(1),
            day(2),
            "NORMAL",
            False,
            2,
            timestamp_at_hour(1),
            timestamp_at_hour(3),
        ),
        (
            1,
            "fair",
            2,
            day(1),
            day(2),
            "HIGH",
            False,
            1,
            timestamp_at_hour(3),
            timestamp_at_hour(3),
        ),
        (
            1,
            "fair",
            3,
            day(1),
            day(2),
            "NORMAL",
            False,
            1,
            timestamp_at_hour(3),
            timestamp_at_hour(5),
        ),
        (1, "fair", 4, day(1), day(3), "NORMAL", False, 1, timestamp_at_hour(5), None),
    ]


def test_periods_are_clipped_to_horizon(run):
    calendar_rows = [
        make_calendar_row(offset, "HIGH") for offset in (-1, 0, 1, 730, 731)
    ]
    calendar_rows += [
        make_calendar_row(2, "HIGH", is_blackout=True),
        make_calendar_row(3, is_blackout=True),
    ]
    tables = {
        HOTELS: [LAKE, {"id": 2, "code": "HILL"}],
        CALENDAR: [*calendar_rows, make_calendar_row(5)],
    }
    assert collect_sorted_tuples(run("calendar_periods", tables)) == [
        (1, day(0), day(1), "HIGH", 2),
        (1, day(2), day(3), "BLACKOUT", 2),
        (1, day(4), day(4), "MISSING", 1),
        (1, day(5), day(5), "LOW", 1),
        (1, day(6), day(729), "MISSING", 724),
        (1, date(2027, 10, 1), date(2027, 10, 1), "HIGH", 1),
        (2, day(0), day(730), "MISSING", 731),
    ]


def test_sla_window_lower_bounds_are_inclusive(run):
    offsets = [-1, 0, 2, 3, 29, 30, 89, 90, 119, 120]
    enquiry_rows = enquiries(*({"event_date": day(offset)} for offset in offsets), {})
    base_policy = {"hotel_code": "LAKE", "demand_tier": "LOW", "extension_hours": 6}
    tables = {
        ENQUIRIES: enquiry_rows + enquiry_rows[:2],
        CALENDAR: [
            make_calendar_row(2, is_blackout=True),
            make_calendar_row(29, "HIGH"),
        ],
        SLA_POLICIES: [
            base_policy | {"window_code": "D_2_TRANSFER", "hold_hours": 1},
            base_policy | {"window_code": "D_3_29", "hold_hours": 24},
            base_policy | {"window_code": "D_120_PLUS"},
        ],
    }
    assert collect_sorted_tuples(run("attach_sla_policy", tables)) == [
        (0, -1, None, "LOW", None, None, None, None),
        (1, 0, "D_2_TRANSFER", "LOW", 1, 6, None, timestamp_at_hour(24.5)),
        (2, 2, "D_2_TRANSFER", "LOW", 1, 6, None, None),
        (3, 3, "D_3_29", "LOW", 24, 6, None, timestamp_at_hour(47.5)),
        (4, 29, "D_3_29", "HIGH", None, None, None, None),
        (5, 30, "D_30_89", "LOW", None, None, None, None),
        (6, 89, "D_30_89", "LOW", None, None, None, None),
        (7, 90, "D_90_119", "LOW", None, None, None, None),
        (8, 119, "D_90_119", "LOW", None, None, None, None),
        (9, 120, "D_120_PLUS", "LOW", None, 6, None, None),
        (10, None, None, None, None, None, None, None),
    ]
    custom_windows_df = run(
        "attach_sla_policy", tables, sla_windows={"soon": 0, "later": 90}
    )
    windows = [
        window
        for _, window in collect_sorted_tuples(
            custom_windows_df, "enquiry_id", "window_code"
        )
    ]
    assert windows == [None, *["soon"] * 6, *["later"] * 3, None]


def test_summary_rolls_up_hotels_to_city_and_chain(run):
    base_prices = {"fnb_base": Decimal(100), "hall_base": Decimal(50)}
    ten_percent_markup = {"fnb_adjust_type": "PCT", "fnb_adjust_value": Decimal(10)}
    tables = {
        HOTELS: [LAKE, {"id": 2, "code": "HILL"}],
        CALENDAR: [
            make_calendar_row(0, allow_bot_discount=True, **ten_percent_markup),
            make_calendar_row(30, is_blackout=True),
        ],
        ENQUIRIES: enquiries(
            base_prices | {"event_date": day(0), "discount_pct": Decimal(5)},
            base_prices | {"event_date": day(30)},
            base_prices | {"event_date": day(31), "hall_base": None},
            base_prices
            | {
                "event_date": day(30),
                "hotel_code": "HILL",
                "fnb_base": Decimal("0.005"),
            },
        ),
    }
    hill_totals = Decimal("50.01"), Decimal("0.005")
    assert collect_sorted_tuples(run("quote_summary", tables)) == [
        ("chain", None, None, day(0), 2, Decimal("202.01"), Decimal("2.005"), 1, 150),
        ("city", None, None, day(0), 1, *hill_totals, 0, 0),
        ("city", "Metro", None, day(0), 1, 152, 2, 1, 150),
        ("hotel", None, "HILL", day(0), 1, *hill_totals, 0, 0),
        ("hotel", "Metro", "LAKE", day(0), 1, 152, 2, 1, 150),
    ]


def test_price_overflow_is_flagged(run, tmp_path):
    thousandfold_markup = {
        f"{component}_adjust_{suffix}": value
        for component in ("fnb", "hall")
        for suffix, value in (("type", "PCT"), ("value", Decimal(99_900)))
    }
    large, one = Decimal(9 * 10**12), Decimal(1)
    tables = {
        CALENDAR: [
            make_calendar_row(0, **thousandfold_markup),
            make_calendar_row(1, is_blackout=True),
        ],
        ENQUIRIES: enquiries(
            {"event_date": day(0), "fnb_base": large * 2, "hall_base": one},
            {"event_date": day(0), "fnb_base": large, "hall_base": large},
            {"event_date": day(0), "fnb_base": large},
            {"event_date": day(1), "fnb_base": large * 2, "hall_base": one},
        ),
    }
    expected = [
        (0, False, None, 1000, 0, None, True),
        (1, False, large * 1000, large * 1000, 0, None, True),
        (2, False, large * 1000, None, 0, None, False),
        (3, True, None, None, None, None, False),
    ]
    assert collect_sorted_tuples(run("price_quotes", tables)) == expected
    sql_rows = run_sql(
        str(tmp_path / "source"), get_reference_sql("price_quotes")
    ).to_pylist()
    assert sorted(tuple(row.values()) for row in sql_rows) == expected
    summary = collect_sorted_tuples(
        run("quote_summary", tables), "quoted", "quoted_value", "pricing_effect"
    )
    assert summary == [(2, 0, -4 * large - 1)] * 3


def test_nutrition_range_uses_lowest_and_highest_calorie_dishes(run):
    nutrition_facts = [
        (100, "Nuts, soy"),
        (100, None),
        (None, " , "),
        (300, "NUTS"),
        (900, "fish"),
    ]
    tables = {
        DISHES: [
            {
                "dish_id": f"D{n}",
                "calories_kcal": kcal,
                "allergens": allergens,
                "active": n < 4,
            }
            for n, (kcal, allergens) in enumerate(nutrition_facts)
        ],
        ITEMS: [
            MENU_LINE
            | {"dish_id": f"D{n}", "veg_or_nonveg": "Veg", "is_available": True}
            for n in (0, 0, 1, 2, 3, 4)
        ],
        CATALOG: [MENU_LINE | {"city": "Metro"}],
        CONSTRUCTS: [
            GOLD_CONSTRUCT | {"veg_count": 2},
            GOLD_CONSTRUCT | {"package": "Platinum", "veg_count": 5},
            GOLD_CONSTRUCT | {"package": "Silver", "nonveg_count": 1},
        ],
    }
    assert [
        row[4:] for row in collect_sorted_tuples(run("package_nutrition_range", tables))
    ] == [
        ("Gold", 2, 100, 400, False, ["nuts", "soy"]),
        ("Platinum", 4, 500, 500, False, ["nuts", "soy"]),
        ("Silver", 0, 0, 0, True, []),
    ]


def test_packages_are_validated_against_first_rule_and_strictest_limits(run):
    rules = [
        GOLD_CONSTRUCT
        | {"required": 3, "min_live_stations": 1, "max_live_stations": 9},
        GOLD_CONSTRUCT
        | {"required": 4, "min_live_stations": 2, "max_live_stations": 3},
    ]
    upload = {
        "file_id": 1,
        "kind": "package_rules",
        "uploaded_at": timestamp_at_hour(0),
    }
    stations = GOLD_CONSTRUCT | {"category": "Live Stations"}
    tables = {
        UPLOADS: [upload | {"body": json.dumps({"version": "1", "rules": rules})}],
        CONSTRUCTS: [
            GOLD_CONSTRUCT | {"outlet": "A", "total_required": 4},
            GOLD_CONSTRUCT | {"outlet": "B", "total_required": 3},
            stations | {"outlet": "B", "total_required": 2},
            stations | {"outlet": "C", "total_required": 3},
            stations | {"outlet": "D", "total_required": 4},
            stations | {"outlet": "D", "total_required": 4, "package": "Silver"},
        ],
    }
    violations_df = run("package_rule_violations", tables)
    assert collect_sorted_tuples(
        violations_df, "outlet", "category", "violation", "actual", "rule_value"
    ) == [
        ("A", "Live Stations", "too_few_stations", 0, 2),
        ("A", "Mains", "required", 4, 3),
        ("D", "Live Stations", "too_many_stations", 4, 3),
    ]


def test_suggested_codes_are_within_edit_distance_one(run):
    raw_codes = [
        "LAKE",
        " LAKE ",
        "",
        "la-ke",
        "LAKES",
        "LAKES ",
        "LAK",
        "ALKE",
        "\tLAKE",
    ]
    tables = {
        HOTELS: [LAKE, {"id": 2, "code": "LAK1"}],
        STAGING: staged(*({"hotel_code": code} for code in raw_codes)),
    }
    assert collect_sorted_tuples(run("suggest_hotel_codes", tables)) == [
        ("\tLAKE", 1, "LAKE", 0, 1),
        ("ALKE", 1, None, None, 0),
        ("LAK", 1, "LAK1", 1, 2),
        ("LAKES", 2, "LAKE", 1, 1),
        ("la-ke", 1, "LAKE", 0, 1),
    ]


def test_chain_and_hotel_guardrails_both_apply(run):
    nutrition_facts = [
        (200, "Peanuts"),
        (201, None),
        (None, "SOY , nuts,soy"),
        (100, "fish"),
    ]
    tables = {
        DISHES: [
            {"dish_id": f"D{n}", "calories_kcal": kcal, "allergens": allergens}
            for n, (kcal, allergens) in enumerate(nutrition_facts)
        ],
        ITEMS: [
            MENU_LINE | {"dish_id": f"D{n}", "is_available": True}
            for n in (0, 1, 1, 2, 3)
        ],
        GUARDRAILS: [
            {"banned_allergens": [" Nuts", "", None], "max_dish_kcal": 500},
            {"hotel_code": "LAKE", "banned_allergens": ["soy"], "max_dish_kcal": 200},
            {
                "meal_period": "DayDelegate",
                "banned_allergens": ["fish"],
                "max_dish_kcal": 0,
            },
        ],
    }
    banned = collect_sorted_tuples(run("guardrail_banned_dishes", tables))
    assert [row[4:] for row in banned] == [
        ("D1", [], 200),
        ("D2", ["nuts", "soy"], None),
    ]


def test_load_staging_reports_reversed_date_ranges(run, output):
    ranges = [(1, 2), (2, 2), (3, 2)]
    rows = staged(
        *({"start_date": day(start), "end_date": day(end)} for start, end in ranges), {}
    )
    run("load_staging", {STAGING: rows}, output.root)
    bad_ranges = collect_sorted_tuples(
        output.read("staging_bad_ranges"), "row_id", "start_date", "timing"
    )
    assert bad_ranges == [(2, day(3), "")]


@pytest.mark.parametrize(
    ("name", "written", "finding"),
    [
        ("check_not_null", "missing_values", ("hotel_id", None, 1)),
        ("check_foreign_keys", "rows_without_parent", ("hotel_id", "9", 2)),
        ("check_domains", "values_outside_domains", ("demand_tier", "low", 3)),
    ],
)
def test_checks_write_invalid_rows_with_all_columns(
    run, output, name, written, finding
):
    dates = {"start_date": day(0), "end_date": day(0)}
    valid_row = dates | {
        "hotel_id": 1,
        "event_code": "a",
        "event_name": "A",
        "demand_tier": "LOW",
    }
    overrides = [{}, {"hotel_id": None}, {"hotel_id": 9}, {"demand_tier": "low"}]
    run(
        name,
        {
            EVENTS: [
                valid_row | {"id": n} | override for n, override in enumerate(overrides)
            ]
        },
        output.root,
    )
    ((table, column, value, row),) = collect_sorted_tuples(output.read(written))
    assert (table, column, value, json.loads(row)["id"]) == (EVENTS.name, *finding)
    assert json.loads(row).keys() == EVENTS.columns.keys()
