"""Check that query plans and data distribution would scale on a cluster."""

import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import lopsided
from tests.helpers import (
    INPUT_TABLES,
    assert_same_rows,
    day,
    make_dataframe,
    get_plan_text,
    collect_rows,
    settings,
    read_stored_rows,
    write_tables,
)
from venueloom.jobs import all_jobs
from venueloom.operators import hot_keys
from venueloom.operators.calendar_upkeep import explode_events_for_days
from venueloom.operators.events import merge_events
from venueloom.operators.similarity import near_duplicate_events
from venueloom.plans.demand.events import stage_versions
from venueloom.plans.demand.staging import next_row_id
from venueloom.schemas import CALENDAR, HOTELS, STAGING
from venueloom.sources import menu_policy, sheets
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse
from venueloom.streaming.keyed_table import KeyedTable

# These jobs cover every operator exposed to skew by hotel, day, event, load, pool or dish.
JOBS_WITH_HOT_KEYS = (
    "allocate_halls",
    "approx_distinct_callers",
    "build_demand_calendar",
    "compose_chef_presets",
    "event_change_history",
    "events_overlaps",
    "guardrail_banned_dishes",
    "match_halls",
    "menu_diet_conflicts",
    "near_duplicate_events",
    "overlap_clusters",
    "package_nutrition_range",
    "prepare_hold_offers",
    "publish_menu_tables",
    "quote_enquiries",
    "resolve_event_overlaps",
    "sla_policy_gaps",
    "stream_blackout_alerts",
    "stream_demand_calendar",
    "stream_quote_enquiries",
    "upsert_events_all_or_nothing",
)


@pytest.fixture(scope="module")
def shuffled_rows(request, sample, tmp_path_factory):
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    folder = tmp_path_factory.mktemp("lopsided")
    scratch_dir = tmp_path_factory.mktemp("scratch")
    lopsided.write_skewed_tables(sample, [table.name for table in INPUT_TABLES], folder)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            lopsided.shuffled_rows, job_names, folder, scratch_dir
        ).result()


@pytest.mark.parametrize("name", JOBS_WITH_HOT_KEYS)
def test_hot_keys_do_not_cause_task_skew(shuffled_rows, name):
    assert any(sum(rows_per_task) > 10_000 for rows_per_task in shuffled_rows[name])
    for rows_per_task in shuffled_rows[name]:
        assert max(rows_per_task) <= max(5_000, 0.15 * sum(rows_per_task))


def test_row_numbers_are_consecutive_across_slices_of_hot_key(spark, as_on_a_cluster):
    id_col = F.col("id")
    df = spark.range(9000).withColumn("key", F.when(id_col >= 6000, id_col % 3))
    slice_counts_df = (
        hot_keys.slice_groups(df, ["key"], ["id"]).groupBy(hot_keys.SLICE_COL).count()
    )
    assert max(row["count"] for row in collect_rows(slice_counts_df)) < 2000
    for row in collect_rows(hot_keys.with_row_number(df, ["key"], ["id"], "place")):
        assert row["place"] - 1 == (
            row["id"] if row["key"] is None else (row["id"] - 6000) // 3
        )


@pytest.mark.parametrize("copies", [(2000, 2000), (8000, 50), (50, 8000)])
def test_near_duplicate_pairs_of_frequent_names_are_spread_across_tasks(spark, copies):
    events_df = spark.range(sum(copies)).withColumns(
        {
            "hotel_id": F.lit(1),
            "event_name": F.when(F.col("id") < copies[0], "Spring Fair").otherwise(
                "Spring Fairs"
            ),
            "start_date": F.lit(day(0)),
            "end_date": F.lit(day(1)),
        }
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = near_duplicate_events(events_df).withColumn(
            "task", F.spark_partition_id()
        )
        pairs_per_task = [
            row["count"] for row in collect_rows(pairs_df.groupBy("task").count())
        ]
    assert sum(pairs_per_task) == copies[0] * copies[1]
    assert max(pairs_per_task) <= sum(pairs_per_task) / 4


def test_events_are_exploded_only_for_affected_dates(spark):
    ten_year_span = {"start_date": F.lit(day(0)), "end_date": F.lit(day(3650))}
    events_df = spark.range(1000).withColumns(
        ten_year_span | {"hotel_id": F.col("id") % 100}
    )
    days_df = spark.createDataFrame(
        [(7, day(40)), (7, day(41))], "hotel_id long, event_date date"
    )
    exploded_df = explode_events_for_days(events_df, days_df)
    assert sorted((row.id, row.event_date) for row in exploded_df.collect()) == [
        (event_id, day(offset))
        for event_id in range(7, 1000, 100)
        for offset in (40, 41)
    ]
    assert 20 <= count_generated_rows(exploded_df) <= 40


def count_generated_rows(collected_df):
    """Sum the output rows of all Generate nodes in an already collected DataFrame's plan."""

    def count_subtree(node):
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        num_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == "Generate"
            else 0
        )
        return num_rows + sum(
            count_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_subtree(
        collected_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def test_id_assignment_window_processes_only_new_keys(spark, messy, output):
    source = Source(spark, messy)
    merged_df = merge_events(
        source.events, stage_versions(source.staged, source.hotels, output)
    )
    plan_tree = get_plan_text(merged_df).partition("\n\n")[0]
    existing_branch, new_branch = plan_tree.split("Window")
    assert re.findall(r"Join (\w+)", existing_branch) == ["LeftOuter"]
    assert re.findall(r"Join (\w+)", new_branch) == ["LeftAnti"]


def test_audits_prune_past_month_partitions_of_calendar(spark, messy, tmp_path):
    folder = write_tables(tmp_path, {HOTELS: read_stored_rows(messy, HOTELS)})
    Warehouse(spark, folder).replace(CALENDAR.name, Source(spark, messy).calendar)
    past_month_file, *_ = tmp_path.glob("*/*/event_month=2025-09-01/*.parquet")
    # Corrupted on purpose: the audit would fail if it opened this file.
    past_month_file.write_text("not a table")
    monthly_job = all_jobs()["calendar_monthly"]
    plan = get_plan_text(monthly_job(spark, folder))
    assert re.search(r"PartitionFilters: .*event_month\S* >= 2025-10-01", plan)
    assert_same_rows(monthly_job(spark, folder), monthly_job(spark, messy))


def test_next_row_id_reads_only_latest_nonempty_write(spark, output):
    for row_ids in ([1, 2], [7], []):
        output.append(
            STAGING.name,
            make_dataframe(spark, STAGING, [{"row_id": row_id} for row_id in row_ids]),
        )
    for file in Path(output.current_folders(STAGING.name)[0]).glob("*.parquet"):
        # Corrupted on purpose: next_row_id would fail if it opened this file.
        file.write_text("not a table")
    assert next_row_id(output) == 8


def test_keyed_table_read_prunes_unused_columns(spark, output, as_on_a_cluster):
    def make_df(keys, value):
        return spark.createDataFrame(
            [(n, value, "") for n in keys], "n int, v int, notes string"
        )

    table = KeyedTable(output, "values", ["n"], make_df([0, 1], -1))
    for batch_id, keys in enumerate([[1, 2, None], [2, 3], [3, None]]):
        table.apply(batch_id, make_df(keys, batch_id))
    full_df = table.read().drop("notes")
    filtered_df = table.read(make_df([0, 2], 0)).drop("notes")
    assert sorted(full_df.collect(), key=str) == [
        (0, -1),
        (1, 0),
        (2, 1),
        (3, 2),
        (None, 2),
    ]
    assert sorted(filtered_df.collect()) == [(0, -1), (2, 1)]
    for df in (full_df, filtered_df):
        assert not re.search("ReadSchema: .*notes", get_plan_text(df))


def get_job_plan(spark, job_name, folder):
    return get_plan_text(all_jobs()[job_name](spark, folder))


@pytest.mark.parametrize(
    "name",
    [
        "constructs_missing_from_catalog",
        "events_overlaps",
        "match_halls",
        "near_duplicate_events",
        "resolve_event_overlaps",
        "resolve_staged_hotels",
        "sla_policy_gaps",
        "suggest_hotel_codes",
    ],
)
def test_range_and_similarity_joins_are_planned_as_equi_joins(
    spark, messy, as_on_a_cluster, name
):
    plan = get_job_plan(spark, name, messy)
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "calendar_monthly",
            "GreaterThanOrEqual(event_date,2025-10-01)",
            "source_codes",
        ),
        ("dish_pool", "EqualTo(outlet,Lotus)", "is_available"),
        ("menu_pool_shortfalls", "EqualTo(active,true)", "description"),
        ("package_rule_violations", "IsNotNull(total_required)", "notes"),
        ("price_quotes", "IsNotNull(code)", "follow_ups"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, messy, name, pushed, unread
):
    plan = get_job_plan(spark, name, messy)
    assert any(pushed in line for line in re.findall("PushedFilters: .*", plan))
    assert not any(unread in line for line in re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    ("read", "kind"),
    [
        (menu_policy.read_documents, "package_rules"),
        (sheets.read_event_sheets, "demand_events"),
    ],
)
def test_upload_kind_filter_is_pushed_down(spark, messy, read, kind):
    assert f"EqualTo(kind,{kind})" in get_plan_text(read(Source(spark, messy).uploads))
