from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    group_rows,
    get_plan_text,
    collect_rows,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)
from venueloom import policy
from venueloom.jobs import get_reference_sql
from venueloom.operators.menu_pools import (
    MENU_KEY,
    REQUIREMENT_KEY,
    POOL_KEY,
    build_requirements,
    top_n_per_pool,
)
from venueloom.plans.menus import composition
from venueloom.schemas import (
    CATALOG,
    CONSTRUCTS,
    DISHES,
    GUARDRAILS,
    ITEMS,
    MENU_TABLES,
)
from venueloom.sources.tables import Source

MENU_LINE_KEY = ("hotel_code", "city", "outlet", "meal_period", "category")


def load_requirements(input_dir):
    """Return requirements by key, each with its `display_order` and dish `pool` sorted by ID."""
    dishes = {dish["dish_id"]: dish for dish in read_stored_rows(input_dir, DISHES)}
    menu_lines = group_rows(read_stored_rows(input_dir, CATALOG), *MENU_LINE_KEY)
    requirements = {}
    for key, rows in group_rows(
        run_sql(input_dir, get_reference_sql("needs_with_pool_dishes")).to_pylist(),
        *REQUIREMENT_KEY,
    ).items():
        orders = {
            line["display_order"]
            for line in menu_lines[tuple(rows[0][name] for name in MENU_LINE_KEY)]
        }
        pool = [
            dishes[dish_id]
            for dish_id in sorted(row["dish_id"] for row in rows)
            if dish_id
        ]
        requirements[key] = rows[0] | {
            "pool": pool,
            "display_order": min(orders - {None}, default=None),
        }
    return requirements


def assert_valid_options(input_dir, menus):
    requirements = load_requirements(input_dir)
    composed = group_rows(menus, *REQUIREMENT_KEY)
    assert composed.keys() == {
        key for key, requirement in requirements.items() if requirement["pool"]
    }
    for key, rows in composed.items():
        requirement = requirements[key]
        pool_ids = {dish["dish_id"] for dish in requirement["pool"]}
        slot_count = min(requirement["needed"], len(pool_ids))
        for option in "ABC":
            slots = [row for row in rows if row["menu_option"] == option]
            assert sorted(row["slot"] for row in slots) == list(
                range(1, slot_count + 1)
            )
            assert len({row["dish_id"] for row in slots}) == slot_count
        used_ids = {row["dish_id"] for row in rows}
        assert used_ids <= pool_ids and len(used_ids) == min(
            3 * requirement["needed"], len(pool_ids)
        )
        assert {row["display_order"] for row in rows} == {requirement["display_order"]}


def test_options_fill_requirements_and_maximize_distinct_dishes(spark, tables, output):
    menus = collect_rows(
        composition.compose_menus(spark, tables, output.root, shelves=5)
    )
    assert_valid_options(tables, menus)

    shortfalls = run_sql(tables, get_reference_sql("menu_pool_shortfalls")).to_pylist()
    assert_same_rows(
        output.read("short_pools"), [row for row in shortfalls if row["shortfall"]]
    )
    hotel_code = menus[0]["hotel_code"]
    hotel_menus = [row for row in menus if row["hotel_code"] == hotel_code]
    assert_same_rows(composition.read_hotel_menus(output, hotel_code), hotel_menus)


def test_options_do_not_depend_on_row_order(spark, messy, tmp_path):
    reversed_dir = write_tables(
        tmp_path, {t: read_stored_rows(messy, t)[::-1] for t in MENU_TABLES}
    )
    assert_same_rows(
        composition.compose_menus(spark, reversed_dir),
        composition.compose_menus(spark, messy),
    )


def test_max_int_dish_count_selects_entire_pool(
    spark, messy, tmp_path, as_on_a_cluster
):
    tables = {table: read_stored_rows(messy, table) for table in MENU_TABLES}
    for construct in tables[CONSTRUCTS][::3]:
        construct["veg_count"] = 2**31 - 1
    input_dir = write_tables(tmp_path, tables)
    assert_valid_options(
        input_dir, collect_rows(composition.compose_menus(spark, input_dir))
    )


def test_top_n_limits_each_pool_to_its_max_requested_depth(spark):
    key_columns = dict.fromkeys(POOL_KEY, F.lit("x")) | {"hotel_code": F.col("id") % 3}
    pools_df = (
        spark.range(3000).withColumns(key_columns).withColumnRenamed("id", "dish_id")
    )
    depths_df = spark.createDataFrame([(0, 1), (0, 2), (1, 700)], "id long, depth int")
    top_n_df = top_n_per_pool(pools_df, depths_df.withColumns(key_columns), ["dish_id"])
    assert collect_sorted_tuples(top_n_df, "dish_id") == sorted(
        (n,) for n in [0, 3, *range(1, 2100, 3)]
    )


def test_menu_composition_does_not_broadcast_tables_that_scale_with_hotel_count(
    spark, messy
):
    source = Source(spark, messy)
    options_df = composition.build_menu_options(
        source, build_requirements(source.catalog, source.constructs)
    )
    assert "Broadcast" not in get_plan_text(options_df)


def get_diet_violation(requirement, dish):
    veg_only = requirement["city"] in policy.VEG_ONLY_CITIES
    if not dish["veg_flag"] and (veg_only or requirement["diet"] == "Veg"):
        return "not_vegetarian"
    has_egg = dish["contains_egg"] or requirement["category"] == "Eggs"
    if veg_only and has_egg and requirement["meal_period"] == "BreakfastMeeting":
        return "breakfast_eggs"
    return None


def get_eligible_dishes(requirement):
    return [
        dish
        for dish in requirement["pool"]
        if dish["category"] == requirement["category"]
        and requirement["diet"] in ("Any", "Veg" if dish["veg_flag"] else "Non-Veg")
        and not get_diet_violation(requirement, dish)
    ]


def test_presets_select_eligible_dishes_offered_by_most_hotels(spark, tables, output):
    dish_hotel_pairs = {
        (i["dish_id"], i["hotel_code"])
        for i in read_stored_rows(tables, ITEMS)
        if i["is_available"]
    }
    hotel_counts = Counter(
        dish_id for dish_id, hotel_code in dish_hotel_pairs if hotel_code is not None
    )
    expected, unfilled = [], []
    for requirement in load_requirements(tables).values():
        ranked_dishes = sorted(
            get_eligible_dishes(requirement),
            key=lambda dish: -hotel_counts[dish["dish_id"]],
        )
        if (missing := requirement["needed"] - len(ranked_dishes)) > 0:
            counts = {"filled": len(ranked_dishes), "missing": missing}
            unfilled.append(
                {name: requirement[name] for name in (*REQUIREMENT_KEY, "needed")}
                | counts
            )
        for slot, dish in enumerate(ranked_dishes[: requirement["needed"]], 1):
            expected.append(
                {
                    name: requirement[name]
                    for name in (*REQUIREMENT_KEY, "display_order")
                }
                | {name: dish[name] for name in ("dish_id", "dish_name")}
                | {"slot": slot, "hotels_offering": hotel_counts[dish["dish_id"]]}
            )
    assert len(group_rows(expected, *MENU_KEY, "dish_id")) == len(expected) > 0
    assert_same_rows(
        composition.compose_chef_presets(spark, tables, output.root), expected
    )
    assert unfilled
    assert_same_rows(output.read("unfilled_presets"), unfilled)


def get_limit_violation(limits, dish):
    banned_allergens = [
        allergen
        for row in limits
        for allergen in row["banned_allergens"] or []
        if allergen
    ]
    dish_allergens = {
        entry.strip(" ").lower() for entry in (dish["allergens"] or "").split(",")
    } - {""}
    if any(
        allergen.strip(" ").lower() in dish_allergens for allergen in banned_allergens
    ):
        return "banned_allergen"
    kcal_limits = {row["max_dish_kcal"] for row in limits} - {None}
    if (
        kcal_limits
        and dish["calories_kcal"] is not None
        and dish["calories_kcal"] > min(kcal_limits)
    ):
        return "over_kcal"
    return None


def reference_apply_guardrails(slots, requirements, dishes, rules, guardrails):
    """Apply the guardrails to the slots of one menu option, in place."""
    scope_columns = ("hotel_code", "meal_period")
    limits = [
        g
        for g in guardrails
        if all(g[name] in (None, slots[0][name]) for name in scope_columns)
    ]
    package_rules = [
        r
        for r in rules
        if all(r[name] == slots[0][name] for name in ("meal_period", "package"))
    ]
    max_stations = min(
        {rule["max_live_stations"] for rule in package_rules} - {None}, default=None
    )
    for (category,), category_slots in group_rows(slots, "category").items():
        rule = next(
            (rule for rule in package_rules if rule["category"] == category), {}
        )
        for rank, slot in enumerate(
            sorted(category_slots, key=lambda s: (s["slot"], s["diet"] != "Veg")), 1
        ):
            dish = dishes[slot["dish_id"]]
            violation = get_diet_violation(slot, dish) or get_limit_violation(
                limits, dish
            )
            if rule.get("required") is not None and rank > rule["required"]:
                violation = "over_required"
            if (
                category == "Live Stations"
                and max_stations is not None
                and rank > max_stations
            ):
                violation = "too_many_stations"
            slot |= {
                "priority": rule.get("priority"),
                "guardrail": violation,
                "action": "kept",
            }
            slot |= {"composed_dish_id": slot["dish_id"], "turn": rank}

    used_ids = set()
    for slot in sorted(
        slots,
        key=lambda s: (s["priority"] is None, s["priority"], s["category"], s["diet"]),
    ):
        if not slot["guardrail"]:
            slot["guardrail"] = "repeated_dish" if slot["dish_id"] in used_ids else None
            used_ids.add(slot["dish_id"])

    for slot in sorted(
        (slot for slot in slots if slot["guardrail"]), key=lambda s: s["slot"]
    ):
        is_surplus = slot["guardrail"] in ("over_required", "too_many_stations")
        pool = (
            []
            if is_surplus
            else get_eligible_dishes(
                requirements[tuple(slot[name] for name in REQUIREMENT_KEY)]
            )
        )
        pool = [dish for dish in pool if not get_limit_violation(limits, dish)]
        replacement_id = next(
            (dish["dish_id"] for dish in pool if dish["dish_id"] not in used_ids), None
        )
        slot |= {
            "dish_id": replacement_id,
            "action": "replaced" if replacement_id else "dropped",
        }
        used_ids.add(replacement_id)

    slots.sort(
        key=lambda s: (
            s["priority"] is None,
            s["priority"],
            s.pop("turn"),
            s["category"],
        )
    )
    max_dishes = min({row["max_dishes"] for row in limits} - {None}, default=len(slots))
    for slot in [slot for slot in slots if slot["dish_id"]][max_dishes:]:
        slot |= {"dish_id": None, "action": "dropped", "guardrail": "too_many_dishes"}
    station_count = sum(
        slot["category"] == "Live Stations" for slot in slots if slot["dish_id"]
    )
    min_stations = max(
        {rule["min_live_stations"] for rule in package_rules} - {None}, default=0
    )
    for slot in slots:
        slot["too_few_stations"] = station_count < min_stations


def test_guardrails_match_reference(spark, tables):
    requirements = load_requirements(tables)
    dishes = {dish["dish_id"]: dish for dish in read_stored_rows(tables, DISHES)}
    current_rules_sql = f"FROM ({get_reference_sql('load_package_rules')}) WHERE is_current ORDER BY rule_no"
    rules = run_sql(tables, current_rules_sql).to_pylist()
    menus = collect_rows(composition.compose_menus(spark, tables))
    guardrails = read_stored_rows(tables, GUARDRAILS)
    for slots in group_rows(menus, *MENU_KEY, "menu_option").values():
        reference_apply_guardrails(slots, requirements, dishes, rules, guardrails)

    assert {slot["action"] for slot in menus} == {"kept", "replaced", "dropped"}
    reasons = {slot["guardrail"] for slot in menus}
    assert reasons > {"banned_allergen", "over_kcal", "too_many_dishes"}
    assert {slot["too_few_stations"] for slot in menus} == {True, False}
    filled_slots = [slot for slot in menus if slot["dish_id"]]
    assert len(group_rows(filled_slots, *MENU_KEY, "menu_option", "dish_id")) == len(
        filled_slots
    )
    assert not any(
        get_diet_violation(slot, dishes[slot["dish_id"]]) for slot in filled_slots
    )
    assert_same_rows(composition.apply_menu_guardrails(spark, tables), menus)
