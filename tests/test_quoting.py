from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    INPUT_TABLES,
    assert_same_rows,
    day,
    group_rows,
    timestamp_at_hour,
    collect_rows,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)
from venueloom.functions.money import adjust_price
from venueloom.jobs import get_reference_sql
from venueloom.operators import alternates
from venueloom.operators.enquiries import enrich_enquiries
from venueloom.operators.halls import with_tightest_hall
from venueloom.operators.menu_composition import OPTION_KEY
from venueloom.operators.quotes import MENU_CHOICE_KEY
from venueloom.plans.menus import composition
from venueloom.plans.menus.composition import compose_menus
from venueloom.plans.quotes.flow import HOLDS, quote_enquiries
from venueloom.plans.quotes.offers import OUTBOX, WITHOUT_MENU, prepare_hold_offers
from venueloom.plans.quotes.steps import allocate_halls, suggest_alternates
from venueloom.schemas import AMOUNT, CALENDAR, DISHES, ENQUIRIES, HALLS, HOTELS
from venueloom.sources.tables import Source

SITTING_KEY = ("hotel_id", "event_date", "meal_period")


def reference_allocate_halls(folder):
    query = f"""
        SELECT enquiry_id, hotel_id, event_date, meal_period,
            list(hall_id ORDER BY fit_rank) AS fits
        FROM ({get_reference_sql("distinct_enquiries")})
        JOIN ({get_reference_sql("match_halls")}) USING (enquiry_id)
        LEFT JOIN demand_calendar_by_hotel USING (hotel_id, event_date)
        WHERE event_date IS NOT NULL AND meal_period IS NOT NULL AND is_blackout IS NOT TRUE
        GROUP BY enquiry_id, hotel_id, event_date, meal_period, enquired_at
        ORDER BY enquired_at, enquiry_id"""
    for queue in group_rows(run_sql(folder, query).to_pylist(), *SITTING_KEY).values():
        allocated = set()
        for position, enquiry in enumerate(queue, 1):
            hall_id = next(
                (hall for hall in enquiry.pop("fits") if hall not in allocated), None
            )
            allocated.add(hall_id)
            yield enquiry | {"queue_position": position, "hall_id": hall_id}


def test_hall_allocation_matches_sequential_reference(spark, tables):
    assert_same_rows(
        allocate_halls(spark, tables), list(reference_allocate_halls(tables))
    )


def test_last_enquiry_in_long_queue_gets_hall_too_small_for_others(
    spark, tmp_path, as_on_a_cluster
):
    base_enquiry = {
        "hotel_code": "A",
        "event_date": day(9),
        "meal_period": "Evening",
        "seating_style": "U",
    }
    tables = {
        HOTELS: [{"id": 1, "code": "A"}],
        HALLS: [
            {"hall_id": n, "hotel_id": 1, "capacity": n, "seating_styles": ["U"]}
            for n in (5, 50, 60)
        ],
        CALENDAR: [],
        ENQUIRIES: [
            base_enquiry
            | {
                "enquiry_id": n,
                "enquired_at": timestamp_at_hour(0),
                "pax": 40 if n < 5000 else 2,
            }
            for n in range(1, 5001)
        ],
    }
    rows = collect_rows(allocate_halls(spark, write_tables(tmp_path, tables)))
    assert all(row["queue_position"] == row["enquiry_id"] for row in rows)
    assert {r["enquiry_id"]: r["hall_id"] for r in rows if r["hall_id"]} == {
        1: 50,
        2: 60,
        5000: 5,
    }


@pytest.mark.parametrize("open_hotels", [(), (3, 199), (100, 150, 198, 199)])
def test_alternates_skip_any_number_of_closed_hotels(spark, tmp_path, open_hotels):
    base_enquiry = {
        "hotel_code": "H000",
        "pax": 5,
        "seating_style": "U",
        "enquired_at": timestamp_at_hour(0),
    }
    tables = {
        HOTELS: [{"id": n, "code": f"H{n:03}", "city": "Metro"} for n in range(200)],
        HALLS: [
            {
                "hall_id": n,
                "hotel_id": n,
                "capacity": 5 + n % 7,
                "seating_styles": ["U"],
            }
            for n in range(200)
        ],
        CALENDAR: [
            {
                "hotel_id": n,
                "event_date": day(offset),
                "demand_tier": "HIGH",
                "is_blackout": True,
            }
            for n in range(200)
            for offset in (0, 1)
            if n not in open_hotels
        ],
        ENQUIRIES: [
            base_enquiry | {"enquiry_id": n, "event_date": day(n)} for n in (0, 1)
        ],
    }
    folder = write_tables(tmp_path, tables)
    expected = run_sql(folder, get_reference_sql("suggest_alternates")).to_pylist()
    assert len(expected) == 6
    assert_same_rows(suggest_alternates(spark, folder), expected)

    source = Source(spark, folder)
    venue_dfs = (source.hotels, source.halls, source.calendar)
    enquiries_df = enrich_enquiries(source.enquiries, source.hotels, source.calendar)
    enquiries_df = with_tightest_hall(enquiries_df, source.halls)
    candidates = group_rows(
        collect_rows(alternates.candidates(enquiries_df, *venue_dfs, days=3, count=3)),
        "enquiry_id",
    )
    assert max(map(len, candidates.values())) <= 7 * 3


def test_citywide_search_runs_only_on_dates_with_many_closures(
    spark, tmp_path, monkeypatch
):
    base_enquiry = {
        "hotel_code": "H00",
        "pax": 8,
        "seating_style": "U",
        "enquired_at": timestamp_at_hour(0),
    }
    closed_hotels_by_day = {5: range(3, 6), 12: range(3, 7), 20: range(28)}
    tables = {
        HOTELS: [{"id": n, "code": f"H{n:02}", "city": "Metro"} for n in range(30)],
        HALLS: [
            {
                "hall_id": n,
                "hotel_id": n,
                "capacity": 5 + n % 10,
                "seating_styles": ["U"],
            }
            for n in range(30)
        ],
        CALENDAR: [
            {
                "hotel_id": n,
                "event_date": day(offset),
                "demand_tier": "HIGH",
                "is_blackout": True,
            }
            for offset, hotel_ids in closed_hotels_by_day.items()
            for n in hotel_ids
        ],
        ENQUIRIES: [
            base_enquiry | {"enquiry_id": n, "event_date": day(n)} for n in range(30)
        ],
    }
    folder = write_tables(tmp_path, tables)
    first_open = alternates._first_open
    searched_dates = []

    def spy_first_open(requests_df, *args):
        searched_dates.extend(collect_sorted_tuples(requests_df, "event_date"))
        return first_open(requests_df, *args)

    monkeypatch.setattr(alternates, "_first_open", spy_first_open)
    expected = run_sql(folder, get_reference_sql("suggest_alternates")).to_pylist()
    assert_same_rows(suggest_alternates(spark, folder), expected)
    assert searched_dates == [(day(12),), (day(20),)]


@pytest.mark.parametrize(("days", "count"), [(0, 1), (5, 8)])
def test_alternates_respect_days_and_count_arguments(spark, messy, days, count):
    query = (
        get_reference_sql("suggest_alternates")
        .replace("range(-3, 4)", f"range({-days}, {days + 1})")
        .replace("alt_rank <= 3", f"alt_rank <= {count}")
    )
    alternates_df = suggest_alternates(spark, messy, days=days, count=count)
    assert_same_rows(alternates_df, run_sql(messy, query).to_pylist())


@pytest.mark.parametrize(
    ("base", "adjust_type", "value", "price"),
    [
        ("0.005", None, "9", "0.01"),
        ("1", "ABS", "-1.005", "-0.01"),
        ("0.0050", "PCT", "-0.0001", "0.00"),
        ("99999999999999.9999", "PCT", "0.0001", "100000100000000.00"),
        ("99999999999999", "PCT", "99999999999999", None),
    ],
)
def test_adjust_price_keeps_full_precision_and_rounds_once(
    spark, base, adjust_type, value, price
):
    price_col = adjust_price(
        F.lit(base).cast(AMOUNT), F.lit(adjust_type), F.lit(value).cast(AMOUNT)
    )
    assert spark.range(1).select(price_col).first()[0] == (price and Decimal(price))


def test_quoting_writes_holds_menus_alternates_and_rejects(spark, tables, output):
    by_status = group_rows(
        collect_rows(quote_enquiries(spark, tables, output.root)), "status"
    )
    holds = collect_rows(output.read(HOLDS))
    hold_cols = ("enquiry_id", "hall_id", "total_price", "hold_expires_at")
    assert (
        group_rows(holds, *hold_cols).keys()
        == group_rows(by_status["quoted",], *hold_cols).keys()
    )

    holds_by_choice = group_rows(holds, *MENU_CHOICE_KEY)
    menus = group_rows(collect_rows(compose_menus(spark, tables)), *MENU_CHOICE_KEY)
    expected_menus = [
        row for choice in holds_by_choice for row in menus.get(choice, [])
    ]
    assert_same_rows(output.read("quoted_menus"), expected_menus)
    expected_alternates = run_sql(
        tables, get_reference_sql("suggest_alternates")
    ).to_pylist()
    assert_same_rows(output.read("alternates"), expected_alternates)
    invalid_enquiries = by_status["unknown_hotel",] + by_status["bad_date",]
    assert output.read("unusable_enquiries").count() == len(invalid_enquiries)


def test_rerun_adds_holds_for_new_enquiries_only(spark, messy, output, tmp_path):
    tables = {table: read_stored_rows(messy, table) for table in INPUT_TABLES}
    partial_folder = write_tables(
        tmp_path / "earlier", tables | {ENQUIRIES: tables[ENQUIRIES][::2]}
    )
    quote_enquiries(spark, partial_folder, output.root)
    quoted_df = quote_enquiries(spark, messy, output.root).filter(
        F.col("status") == "quoted"
    )
    assert_same_rows(
        output.read(HOLDS).select("enquiry_id"), quoted_df.select("enquiry_id")
    )


def test_quoting_applies_menu_guardrails_and_reports_price_overflow(
    spark, sample, output, tmp_path
):
    tables = {table: read_stored_rows(sample, table) for table in INPUT_TABLES}
    overflow_adjustment = {
        "fnb_adjust_type": "PCT",
        "fnb_adjust_value": Decimal(10**14 - 1),
    }
    tables[CALENDAR] = [row | overflow_adjustment for row in tables[CALENDAR]]
    folder = write_tables(tmp_path / "absurd", tables)
    quote_enquiries(spark, folder, output.root, guarded_menus=True)
    holds_df = output.read(HOLDS)
    guarded_df = composition.apply_menu_guardrails(spark, folder).dropna(
        subset="dish_id"
    )
    assert_same_rows(
        output.read("quoted_menus"),
        guarded_df.join(holds_df, MENU_CHOICE_KEY, "left_semi"),
    )
    unpriced_ids = collect_sorted_tuples(output.read("unpriced_quotes"), "enquiry_id")
    assert unpriced_ids and unpriced_ids == collect_sorted_tuples(
        holds_df.filter("price_overflow"), "enquiry_id"
    )


def reference_offers(spark, folder):
    """Yield each reference SQL quote joined to the chain-wide guarded menu options and presets."""
    options_df = composition.apply_menu_guardrails(spark, folder)
    presets_df = composition.compose_chef_presets(spark, folder)
    presets_df = presets_df.withColumn("menu_option", F.lit("CHEF"))
    slots_df = options_df.union(
        composition.enforce_menu_policy(Source(spark, folder), presets_df)
    )
    menus = group_rows(collect_rows(slots_df.dropna(subset="dish_id")), *OPTION_KEY)
    kcal_by_dish = {
        dish["dish_id"]: dish["calories_kcal"] or 0
        for dish in read_stored_rows(folder, DISHES)
    }
    query = f"""
        SELECT *, unnest(['A', 'B', 'C', 'CHEF']) AS menu_option
        FROM ({get_reference_sql("quote_enquiries")}) JOIN halls USING (hall_id)
        JOIN ({get_reference_sql("distinct_enquiries")}) USING (enquiry_id, hotel_id)"""
    for offer in run_sql(folder, query).to_pylist():
        menu = menus.get(tuple(offer[name] for name in OPTION_KEY), [])
        status = "too_few_stations" if menu and menu[0]["too_few_stations"] else "ready"
        quote_cols = (
            "enquiry_id",
            "menu_option",
            "outlet",
            "hold_expires_at",
            "total_price",
        )
        yield {name: offer[name] for name in quote_cols} | {
            "menu_status": status if menu else "no_menu",
            "dish_count": len(menu),
            "dish_ids": sorted(slot["dish_id"] for slot in menu),
            "total_kcal": sum(kcal_by_dish[slot["dish_id"]] for slot in menu),
        }


def test_each_hold_gets_one_message_with_its_ready_menus(spark, sample, output):
    expected = list(reference_offers(spark, sample))
    assert {offer["menu_status"] for offer in expected} == {
        "ready",
        "no_menu",
        "too_few_stations",
    }
    for _ in ("first run", "rerun"):
        assert_same_rows(prepare_hold_offers(spark, sample, output.root), expected)

    ready_menus = {
        enquiry_id: sorted(
            (o["menu_option"], o["dish_ids"])
            for o in offers
            if o["menu_status"] == "ready"
        )
        for (enquiry_id,), offers in group_rows(expected, "enquiry_id").items()
    }
    messages = collect_rows(output.read(OUTBOX))
    assert len(messages) == len(ready_menus)
    for message in messages:
        actual_menus = [
            (m["menu_option"], [d["dish_id"] for d in m["dishes"]])
            for m in message["menus"]
        ]
        assert actual_menus == ready_menus[message["enquiry_id"]]
    ids_without_menu = sorted(
        (enquiry_id,) for enquiry_id, menus in ready_menus.items() if not menus
    )
    assert (
        collect_sorted_tuples(output.read(WITHOUT_MENU), "enquiry_id")
        == ids_without_menu
    )
