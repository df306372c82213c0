"""Generate small test tables with key collisions, ties, nulls and extreme values.

All data is synthetic, and much of it is intentionally malformed.
"""

import csv
import io
import json
from collections.abc import Sequence
from decimal import Decimal
from itertools import product
from random import Random

from tests.helpers import day, timestamp_at_hour
from venueloom import policy, schemas
from venueloom.schemas import Table

CITIES = ["Bengaluru", "Kumbakonam", "Guruvayur", "B_ng%", "", "Guru"]
CODES = ["AA1", "AA2", "AB1", "aa-1", " PAD ", "Guruvayur-7", "xBengaluru", "É"]
NAMES = ["Palm Court", "Palm Court", "Sea View", " Padded", None]
OUTLETS = ["Lotus", "Amber"]
PERIODS = ["Evening", "BreakfastMeeting", "evening"]
CATEGORIES = ["Appetizers", "Breads", "Eggs", "Live Stations"]
STYLES = ["Theatre", "Cluster", "theatre", None]
EVENT_NAMES = [
    "Spring Fair",
    "spring  fair!",
    "Spring Fairs",
    "Sprung Fear",
    " Wedding Week ",
    "Fête",
    "\tGala\n",
    "祭り",
    "A",
    "ab",
]
EVENT_CODES = ["spring-fair", "wedding-week", "-", "Z", "é", "\U0001f389", "～", "a|b"]
PRIORITIES = [
    None,
    "",
    " ",
    "0",
    "4",
    "5",
    "7",
    "8",
    " 09 ",
    "+11",
    "-0",
    "-9",
    "7.5",
    "11\n",
]
EDGE_CASE_PRIORITIES = [
    "off-PEAK",
    "normal",
    "٩",
    "2147483647",
    "2147483648",
    "9" * 400,
    "0" * 30 + "6",
]
TIMINGS = [None, "", " day ", "DAY", "Evening", "high tea"]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "-150", "0.005", "-0.005", "12.3456", "500", "99.995"]),
]
FLAGS = [True, False, None]
TIERS = [*policy.TIERS, "high"]

# Raw CSV values for each SQL type, as (valid values, invalid values).
FIELDS = {
    "date": (
        ["2025-10-02", " 2025-10-09 ", "2024-02-29"],
        ["2025-02-29", "2025-1-2", "2025", "\t"],
    ),
    "decimal": (
        ["10", "+5", "-0.00005", " 1.23455 "],
        ["1e3", ".5", "5.", "99999999999999.99995"],
    ),
    "boolean": (["true", "NO", " 1", "0", "Yes"], ["t", "y", "2", "true\n"]),
    "int": (["1", " +2 ", "003", "-2147483648"], ["1.0", "2147483648", "٣"]),
}
TEXTS = [
    "plain",
    " spaced ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "three\r\n\r\nlines",
    "₹",
    "",
]


def _generate_adjustments(random: Random, adjust_types: Sequence[str | None]) -> dict:
    return {
        "fnb_adjust_type": random.choice(adjust_types),
        "fnb_adjust_value": random.choice(AMOUNTS),
        "hall_adjust_type": random.choice(adjust_types),
        "hall_adjust_value": random.choice(AMOUNTS),
        "allow_bot_discount": random.choice(FLAGS),
        "is_blackout": random.choice([*FLAGS, False]),
    }


def _generate_date_range(random: Random) -> dict:
    start_offset = random.choice(
        [random.randint(-8, 20), random.randint(0, 200), random.randint(725, 733)]
    )
    duration_days = random.choice([-2, 0, 0, 0, 1, 1, 2, 3, 5, 40])
    return {
        "start_date": day(start_offset),
        "end_date": day(start_offset + duration_days),
    }


def _generate_hotels(random: Random) -> list[dict]:
    base_hotels = [
        {
            "id": n,
            "code": code,
            "name": NAMES[n % 5],
            "city": [*CITIES[:3], None][n % 4],
        }
        for n, code in enumerate(CODES)
    ]
    same_city_hotels = [
        {"id": n, "code": f"M{random.random():.4f}", "city": CITIES[0]}
        for n in range(8, 40)
    ]
    return base_hotels + same_city_hotels


def _generate_halls(random: Random) -> list[dict]:
    return [
        {
            "hall_id": 500 - n,
            "hotel_id": random.choice([0, 1, 3, None, 99, *[random.randrange(40)] * 9]),
            "outlet": random.choice([*OUTLETS, None]),
            "capacity": random.choice([None, -5, 0, 10, 10, 50, 50, 200, 2**31 - 1]),
            "seating_styles": random.choice(
                [None, [], *[random.choices(STYLES, k=3)] * 6]
            ),
        }
        for n in range(200)
    ]


def _generate_staging_rows(random: Random) -> list[dict]:
    rows = []
    for row_id in random.sample(range(-50, 5000), 900):
        load_id = random.choice([random.randrange(4), *[random.randrange(200)] * 3])
        row = {
            "row_id": row_id,
            "load_id": load_id,
            "loaded_at": timestamp_at_hour(
                -(load_id * 7 % 10) * 12 - random.choice([0, 0, 0, 30])
            ),
            "hotel_code": random.choice(
                [*CODES, *["AA1"] * 8, " AA2 ", "A1", "A A 3", "-", "", None]
            ),
            "hotel_name": random.choice([*NAMES, " Sea View ", "Nowhere"]),
            "event_name": random.choice([*EVENT_NAMES * 3, " ", None]),
            "event_code": random.choice([*EVENT_CODES, *[None] * 8, " Z ", ""]),
            "timing": random.choice(TIMINGS),
            "priority": random.choice(PRIORITIES * 2 + EDGE_CASE_PRIORITIES),
            "notes": random.choice([None, " ", " note ", "\u00a0"]),
            **_generate_date_range(random),
            **_generate_adjustments(
                random, [None, "", " pct", "%", "Flat", "amount", "per head"]
            ),
        }
        if random.random() < 0.5:
            row |= {"start_date": day(-2), "end_date": day(2), "priority": "9"}
        if random.random() < 0.04:
            row[random.choice(["start_date", "end_date"])] = None
        rows.append(row)
    return rows


def _generate_events(random: Random) -> list[dict]:
    keys = list(product([0, 1, 2, 99, None], [*EVENT_CODES, *map(str, range(60))]))
    return [
        {
            "id": 3 * n - 20,
            "hotel_id": hotel_id,
            "event_code": code,
            "event_name": random.choice(EVENT_NAMES),
            "timing": random.choice(TIMINGS),
            "priority": random.choice([None, -(2**31), -1, 0, 5, 8, 10, 11]),
            "priority_raw": random.choice([None, "5", "Peak"]),
            "demand_tier": random.choice(TIERS),
            "created_at": random.choice(
                [None, timestamp_at_hour(-9000), timestamp_at_hour(-100)]
            ),
            "updated_at": random.choice([None, timestamp_at_hour(900)]),
            **(
                _generate_date_range(random)
                if n % 4
                else {"start_date": day(3), "end_date": day(4)}
            ),
            **_generate_adjustments(random, [None, "ABS", "PCT", "pct"]),
        }
        for n, (hotel_id, code) in enumerate(random.sample(keys, 260))
    ]


def _generate_calendar(random: Random) -> list[dict]:
    offsets = [*range(-3, 8), 729, 730, 731]
    return [
        {
            "hotel_id": hotel_id,
            "event_date": day(offset),
            "demand_tier": random.choice(TIERS),
            "source_codes": random.choice(
                [None, [], random.choices([*EVENT_CODES, None], k=3)]
            ),
            **_generate_adjustments(random, [None, "ABS", "PCT", "pct"]),
            # Make one date a blackout for nearly all hotels.
            **({"is_blackout": True} if offset == 2 else {}),
        }
        for hotel_id, offset in product([*range(39), 99], offsets)
        if random.random() < (0.93 if offset == 2 else 0.7)
    ]


def _generate_dishes(random: Random) -> list[dict]:
    return [
        {
            "dish_id": f"D{n}",
            "dish_name": f"Dish {n}",
            "category": CATEGORIES[n % 4],
            "veg_flag": random.random() < 0.6,
            "contains_egg": random.random() < 0.3,
            "contains_allergens": False,
            "allergens": random.choice(
                [None, "", " , ", "Nuts, dairy", "nuts,,SOY ", "É,\tegg"]
            ),
            "calories_kcal": random.choice([None, -5, 0, 100, 100, 250, 2**31 - 1]),
            "active": random.random() < 0.9,
        }
        for n in range(60)
    ]


def _generate_menu_line(random: Random) -> dict:
    return {
        "hotel_code": random.choice([*CODES[:2] * 4, *CODES[5:7], None]),
        "outlet": random.choice([*OUTLETS * 5, None]),
        "meal_period": random.choice([*PERIODS[:2] * 4, PERIODS[2], None]),
        "category": random.choice([*CATEGORIES * 3, None]),
    }


def _generate_catalog(random: Random) -> list[dict]:
    return [
        _generate_menu_line(random)
        | {
            "city": random.choice([*CITIES[:3], None]),
            "display_order": random.choice([None, 1, 2, 3]),
        }
        for _ in range(200)
    ]


def _generate_constructs(random: Random) -> list[dict]:
    keys = product(CITIES, OUTLETS, PERIODS, ["Silver", "Gold", "Tin"], CATEGORIES)
    return [
        dict(zip(schemas.CONSTRUCTS.key, key))
        | {
            "veg_count": random.choice([-1, 0, 0, 1, 2]),
            "nonveg_count": random.choice([0, 0, 1, 3]),
            "total_required": random.choice([-1, 0, 1, 2, 4]),
        }
        for key in keys
        if random.random() < 0.8
    ]


def _generate_items(random: Random) -> list[dict]:
    rows = [
        _generate_menu_line(random)
        | {
            "dish_id": random.choice([None, "d1", *[f"D{random.randrange(62)}"] * 20]),
            "veg_or_nonveg": random.choice([*policy.DIETS * 3, "Any", "veg", None]),
            "is_available": random.choice([*FLAGS, *[True] * 6]),
        }
        for _ in range(2000)
    ]
    return rows + rows[:100]


def _generate_guardrails(random: Random) -> list[dict]:
    scopes = [
        (None, None),
        (None, "Evening"),
        *product(CODES[:2], [None, *PERIODS]),
        ("aa1", None),
    ]
    allergen_lists = [
        None,
        [],
        ["", None],
        [" NUTS", "nuts"],
        ["soy", "é"],
        ["egg", "nut"],
    ]
    return [
        {
            "guardrail_id": guardrail_id,
            "hotel_code": code,
            "meal_period": period,
            "banned_allergens": random.choice(allergen_lists),
            "max_dish_kcal": random.choice(
                [None, 0, 100, 250] if code else [None, 250]
            ),
            "max_dishes": random.choice(
                [None, None, 0, 3, 5] if code and period else [None, 6]
            ),
        }
        for guardrail_id, (code, period) in enumerate(scopes + scopes[1:4])
    ]


def _generate_sla_policies(random: Random) -> list[dict]:
    return [
        dict(zip(schemas.SLA_POLICIES.key, key))
        | {
            "hold_hours": random.choice([None, 0, 12, 24, 72]),
            "extension_hours": random.choice([None, 0, 12, 48]),
            "approval_hours": random.choice([None, 0, 12, 36]),
        }
        for key in product(CODES, TIERS, policy.SLA_WINDOWS)
        if random.random() < 0.9
    ]


def _generate_enquiries(random: Random) -> list[dict]:
    rows = []
    for enquiry_id in random.sample(range(5000), 700):
        enquiry_hour = -12 * random.choice([*range(-1, 10), 58, 178, 238])
        follow_ups = [
            {
                "action": random.choice(
                    ["approve", "extend", "confirm", "cancel", "Confirm", None]
                ),
                "acted_at": random.choice(
                    [
                        None,
                        *[timestamp_at_hour(enquiry_hour + 12 * random.randint(-1, 5))]
                        * 9,
                    ]
                ),
            }
            for _ in range(random.randrange(5))
        ]
        rows.append(
            {
                "enquiry_id": enquiry_id,
                "caller_id": random.choice([None, -1, random.randrange(200)]),
                "hotel_code": random.choice([*CODES, *["AA1"] * 8, "aa1", None]),
                "enquired_at": timestamp_at_hour(enquiry_hour),
                "event_date": random.choice(
                    [None, day(2), *[day(random.randint(-5, 8))] * 8]
                ),
                "pax": random.choice([None, -1, 0, 1, 10, 11, 50, 51, 300, 2**31 - 1]),
                "seating_style": random.choice(STYLES[:2] * 3 + STYLES),
                "meal_period": random.choice([*PERIODS, "Evening", None]),
                "package": random.choice(["Silver", "Gold", None]),
                "fnb_base": random.choice([*AMOUNTS, Decimal("123456789012.3456")]),
                "hall_base": random.choice(AMOUNTS),
                "discount_pct": random.choice(AMOUNTS),
                "follow_ups": random.choice(
                    [None, [None, *follow_ups], *[follow_ups] * 5]
                ),
            }
        )
    return rows + rows[:40] + rows[:1] * 30


def _generate_sheet(
    random: Random, table: Table, header: list[str], choices: dict[str, list]
) -> str:
    def generate_field(name: str) -> str | None:
        sql_type = table.columns.get(name, "string").partition("(")[0]
        if sql_type == "string":
            return random.choice(choices.get(name, TEXTS))
        valid_values, invalid_values = FIELDS[sql_type]
        return random.choice(
            valid_values if random.random() < 0.93 else [*invalid_values, "", " "]
        )

    buffer = io.StringIO()
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=random.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([[]] * random.randrange(2) + [header])
    for _ in range(random.choice([0, 25, 25, 40])):
        record = [generate_field(name) for name in header]
        writer.writerow(
            random.choice([[], [""], record[:-1], [*record, ""], *[record] * 30])
        )
    body = random.choice(["", "\ufeff"]) + buffer.getvalue()
    return random.choice([body, body.rstrip("\r\n")])


def _generate_sheets(random: Random) -> list[tuple[str, str]]:
    choices = {
        "hotel_code": [*CODES[:3] * 3, "ZZ", ""],
        "event_name": EVENT_NAMES,
        "event_code": ["", *map(str, range(50, 90))],
        "priority": PRIORITIES + EDGE_CASE_PRIORITIES,
        "dish_id": [*[f"D{n}" for n in range(150)], ""],
        "city": CITIES,
        "outlet": OUTLETS,
        "meal_period": [*PERIODS, "HighTea"],
        "category": CATEGORIES,
        "veg_or_nonveg": [*policy.DIETS * 3, "veg", ""],
    }
    sheets = [(schemas.EVENTS.name, body) for body in ("", "\ufeff", "\r\n\n")]
    for dropped_column in (
        None,
        None,
        "event_code",
        "hotel_name",
        "event_type",
        "notes",
        None,
        None,
    ):
        header = [
            name
            for name in [*schemas.EVENT_SHEET.columns, "extra", ""]
            if name != dropped_column
        ]
        random.shuffle(header)
        sheets.append(
            (
                schemas.EVENTS.name,
                _generate_sheet(random, schemas.EVENT_SHEET, header, choices),
            )
        )
    for table in schemas.MENU_TABLES * 5:
        sheets.append(
            (table.name, _generate_sheet(random, table, list(table.columns), choices))
        )
    for num_columns in (1, 5, 9):
        header = random.sample(list(schemas.DISHES.columns), num_columns)
        sheets.append(
            (
                schemas.DISHES.name,
                _generate_sheet(random, schemas.DISHES, header, choices),
            )
        )
    return sheets


def _generate_policy_documents(random: Random) -> list[tuple[str, str]]:
    limit_keys = ["min_live_stations", "max_live_stations", "other"]

    def generate_document() -> str:
        rules = [
            {
                "meal_period": random.choice(PERIODS),
                "package": random.choice(["Silver", "Gold", None]),
                "category": random.choice(CATEGORIES),
                "required": random.choice([None, 0, 1, 2, 3]),
                "priority": random.choice([None, 1, 2]),
                random.choice(limit_keys): random.randrange(3),
            }
            for _ in range(30)
        ]
        return json.dumps(
            {"version": "1", "rules": rules}, indent=random.choice([None, 1])
        )

    bodies = [
        generate_document(),
        generate_document(),
        generate_document()[:-5],
        '{"version": 2, "rules": []}',
        "[]",
    ]
    return [("package_rules", body) for body in bodies]


def _generate_uploads(random: Random) -> list[dict]:
    files = [
        *_generate_sheets(random),
        *_generate_policy_documents(random),
        ("brochure", "a,b\n1,2"),
    ]
    return [
        {
            "file_id": random.randrange(-(2**62), 2**62),
            "kind": kind,
            "file_path": f"{kind}/{random.randrange(3)}",
            "uploaded_at": timestamp_at_hour(-random.randrange(3)),
            "body": body,
        }
        for kind, body in files
    ]


def generate_messy_tables(seed: int) -> dict[Table, list[dict]]:
    generators = {
        schemas.HOTELS: _generate_hotels,
        schemas.HALLS: _generate_halls,
        schemas.STAGING: _generate_staging_rows,
        schemas.EVENTS: _generate_events,
        schemas.CALENDAR: _generate_calendar,
        schemas.DISHES: _generate_dishes,
        schemas.CATALOG: _generate_catalog,
        schemas.CONSTRUCTS: _generate_constructs,
        schemas.ITEMS: _generate_items,
        schemas.GUARDRAILS: _generate_guardrails,
        schemas.SLA_POLICIES: _generate_sla_policies,
        schemas.ENQUIRIES: _generate_enquiries,
        schemas.UPLOADS: _generate_uploads,
    }
    return {
        table: generate(Random(f"{table.name}{seed}"))
        for table, generate in generators.items()
    }
