"""Test event overlaps and near-duplicate detection against brute force and on skewed inputs."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    day,
    make_dataframe,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)
from venueloom.jobs import get_reference_sql
from venueloom.operators import hot_keys, overlaps, similarity
from venueloom.plans.audits.conflicts import (
    near_duplicate_events,
    resolve_event_overlaps,
)
from venueloom.plans.audits.health import events_overlaps
from venueloom.schemas import EVENTS, HOTELS


def event(event_id, start_offset, end_offset, name="Fair"):
    dates = {"start_date": day(start_offset), "end_date": day(end_offset)}
    return {
        "id": event_id,
        "hotel_id": 1,
        "event_name": name,
        "demand_tier": "LOW",
    } | dates


def reference_resolve_conflicts(events):
    def precedence_key(event):
        tier_rank = {"HIGH": 2, "NORMAL": 1}.get(event["demand_tier"], 0)
        priority = float("-inf") if event["priority"] is None else event["priority"]
        return not event["is_blackout"], -tier_rank, -priority, event["id"]

    accepted_events = []
    for candidate in sorted(events, key=precedence_key):
        overlapping_ids = (
            accepted["id"]
            for accepted in accepted_events
            if accepted["hotel_id"] == candidate["hotel_id"]
            and accepted["start_date"] <= candidate["end_date"]
            and candidate["start_date"] <= accepted["end_date"]
        )
        displaced_by = next(overlapping_ids, None)
        if displaced_by is None:
            accepted_events.append(candidate)
        outcome = {"kept": displaced_by is None, "displaced_by": displaced_by}
        yield {"id": candidate["id"], "hotel_id": candidate["hotel_id"]} | outcome


def test_overlap_resolution_matches_sequential_reference(spark, tables):
    hotel_ids = {hotel["id"] for hotel in read_stored_rows(tables, HOTELS)}
    events = [
        event
        for event in read_stored_rows(tables, EVENTS)
        if event["hotel_id"] in hotel_ids and event["start_date"] <= event["end_date"]
    ]
    assert_same_rows(
        resolve_event_overlaps(spark, tables), list(reference_resolve_conflicts(events))
    )


def test_long_overlap_chain_forms_one_cluster_and_is_fully_resolved(spark):
    chain_df = make_dataframe(spark, EVENTS, [event(n, n, n + 1) for n in range(3000)])
    assert {
        row["cluster_size"] for row in collect_rows(overlaps.assign_clusters(chain_df))
    } == {3000}
    displaced_by = {
        row["id"]: row["displaced_by"]
        for row in collect_rows(overlaps.resolve_overlaps(chain_df))
    }
    assert displaced_by == {n: n - 1 if n % 2 else None for n in range(3000)}


def test_hot_key_tiling_does_not_drop_or_duplicate_pairs(spark, messy, monkeypatch):
    monkeypatch.setattr(hot_keys, "TILE_ROWS", 2)
    expected = run_sql(messy, get_reference_sql("events_overlaps")).to_pylist()
    assert_same_rows(events_overlaps(spark, messy), expected)


def add_typos(random, name):
    for _ in range(random.randrange(5)):
        position = random.randrange(len(name) + 1)
        name = (
            name[:position]
            + random.choice(["", "a", "b"])
            + name[position + random.randrange(2) :]
        )
    return name


@pytest.mark.parametrize(
    "stems",
    [
        ["abba", "b"],
        ["annualdealermeeting", "abababababab"],
        [f"dealer{number:07b}meeting" for number in range(128)],
    ],
)
def test_splitting_oversized_buckets_finds_all_near_duplicates(
    spark, tmp_path, monkeypatch, stems
):
    monkeypatch.setattr(similarity, "BUCKET_LIMIT", 4)
    random = Random(3)
    events = [
        event(n, random.randrange(9), 9, add_typos(random, random.choice(stems)))
        for n in range(400)
    ]
    data_dir = write_tables(tmp_path, {EVENTS: events})
    expected = run_sql(data_dir, get_reference_sql("near_duplicate_events")).to_pylist()
    assert_same_rows(near_duplicate_events(spark, data_dir), expected)


@pytest.mark.parametrize(("days", "edits"), [(0, 1), (5, 0), (1, 3)])
def test_near_duplicates_respect_max_days_and_max_edits(
    spark, tmp_path, monkeypatch, days, edits
):
    monkeypatch.setattr(similarity, "BUCKET_LIMIT", 8)
    random = Random(6)
    events = [
        event(n, random.randrange(9), 9, add_typos(random, "tradefair"))
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, {EVENTS: events})
    reference_sql = get_reference_sql("near_duplicate_events").replace(
        "days_apart <= 3 AND name_distance <= 2",
        f"days_apart <= {days} AND name_distance <= {edits}",
    )
    pairs_df = near_duplicate_events(spark, data_dir, max_days=days, max_edits=edits)
    assert_same_rows(pairs_df, run_sql(data_dir, reference_sql).to_pylist())


def test_large_group_of_exact_duplicates_is_not_self_joined(spark):
    duplicates = [event(n, 0, 1) for n in range(100_000)]
    events_df = make_dataframe(spark, EVENTS, [*duplicates, event(-1, 2, 2, "Fairs")])
    assert similarity.near_duplicate_events(events_df).count() == 100_000


def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    random = Random(4)
    names = ["x" * 1000 + f"{random.getrandbits(48):012x}" for _ in range(2000)]
    names_df = spark.createDataFrame(enumerate(names), "entry int, rest string")
    single_bucket_df = names_df.withColumn("bucket", F.lit(0).cast("long"))
    assert similarity.generate_candidate_pairs(
        single_bucket_df, single_bucket_df, 2
    ).count() < 4 * len(names)


def test_long_names_are_compared_without_truncation(spark):
    names = ["x" * 5000 + suffix for suffix in ("aaa", "aab", "ccc")]
    events_df = make_dataframe(
        spark, EVENTS, [event(n, 0, 0, name) for n, name in enumerate(names)]
    )
    (pair,) = collect_rows(similarity.near_duplicate_events(events_df))
    assert (pair["event_id_a"], pair["event_id_b"], pair["name_distance"]) == (0, 1, 1)
