"""Test approximate aggregates against exact results, and models against held-out data."""

import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    make_dataframe,
    group_rows,
    timestamp_at_hour,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)
from venueloom.jobs import get_reference_sql
from venueloom.operators.estimates import estimate_distinct_callers
from venueloom.plans.insights import estimates, predictions
from venueloom.schemas import CALENDAR, ENQUIRIES, EVENTS, HOTELS


def column(rows, name):
    return np.array([row[name] for row in rows])


def test_caller_counts_are_exact_for_small_groups(spark, tables):
    query = f"""
        SELECT hotel_code, date_trunc('month', enquired_on)::DATE AS month,
            count(*) AS enquiry_count, count(DISTINCT caller_id) AS callers
        FROM ({get_reference_sql("distinct_enquiries")})
        WHERE hotel_id IS NOT NULL AND caller_id IS NOT NULL
        GROUP BY CUBE (hotel_code, month)"""
    actual = group_rows(
        collect_rows(estimates.approx_distinct_callers(spark, tables)),
        "hotel_code",
        "month",
    )
    assert actual == group_rows(
        run_sql(tables, query).to_pylist(), "hotel_code", "month"
    )


def test_caller_estimates_are_accurate_for_large_groups_regardless_of_partitioning(
    spark,
):
    hotels_df = make_dataframe(spark, HOTELS, [{"id": 1, "code": "A"}])

    def estimate_callers(num_partitions):
        calls_df = spark.range(600_000, numPartitions=num_partitions).select(
            (F.col("id") % 200_000).alias("caller_id"),
            F.lit("A").alias("hotel_code"),
            F.lit(timestamp_at_hour(0)).alias("enquired_at"),
        )
        return {
            row["callers"]
            for row in collect_rows(estimate_distinct_callers(calls_df, hotels_df))
        }

    (caller_count,) = estimate_callers(1) | estimate_callers(7)
    assert caller_count == pytest.approx(200_000, rel=0.03)


def test_lead_time_quantiles_are_within_rank_tolerance(spark, tables):
    query = f"""
        SELECT city, demand_tier, e.event_date - enquired_on AS days
        FROM ({get_reference_sql("distinct_enquiries")}) e
        JOIN ({get_reference_sql("lookup_demand_tier")}) USING (enquiry_id)
        WHERE demand_tier IS NOT NULL AND days >= 0"""
    exact = group_rows(run_sql(tables, query).to_pylist(), "city", "demand_tier")
    actual = group_rows(
        collect_rows(estimates.approx_lead_time_quantiles(spark, tables)),
        "city",
        "demand_tier",
    )
    assert actual.keys() == exact.keys()
    for key, (row,) in actual.items():
        days = sorted(column(exact[key], "days"))
        assert row["enquiry_count"] == len(days)
        for name, quantile in {
            "p50_days": 0.5,
            "p90_days": 0.9,
            "p99_days": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * len(days)), 1)
            assert (
                row[name]
                in days[min_rank - 1 : math.ceil((quantile + 0.005) * len(days))]
            )


def test_suggested_tiers_outperform_majority_class_baseline(spark, sample):
    rows = collect_rows(predictions.suggest_event_tier(spark, sample))
    accuracy = np.mean(column(rows, "stored_tier") == column(rows, "suggested_tier"))
    assert (
        accuracy >= max(Counter(column(rows, "stored_tier")).values()) / len(rows) + 0.2
    )
    assert column(rows, "confidence").mean() == pytest.approx(accuracy, abs=0.05)


def test_suggested_tiers_ignore_priorities_and_holdout_labels(spark, messy, tmp_path):
    events = read_stored_rows(messy, EVENTS)
    cutoff = datetime(2025, 3, 1, tzinfo=UTC)
    holdout_ids = {
        e["id"] for e in events if e["created_at"] is None or e["created_at"] >= cutoff
    }
    for event in events:
        event |= {"priority": 1, "priority_raw": "1"}
        if event["id"] in holdout_ids:
            event["demand_tier"] = "LOW"
    before, after = (
        collect_rows(
            predictions.suggest_event_tier(spark, input_dir)
            .drop("stored_tier")
            .orderBy("id")
        )
        for input_dir in (messy, write_tables(tmp_path, {EVENTS: events}))
    )
    assert before == after
    assert list(column(before, "id")) == sorted(holdout_ids)
    assert all(1 / 3 <= row["confidence"] <= 1 for row in before)


def test_confirmation_probabilities_meet_auc_and_calibration_targets_on_holdout(
    spark, sample
):
    rows = collect_rows(predictions.predict_hold_confirmation(spark, sample))
    probability = column(rows, "probability")
    confirmed = column(rows, "confirmed")
    assert np.mean(probability[confirmed][:, None] > probability[~confirmed]) >= 0.65
    assert probability.mean() == pytest.approx(confirmed.mean(), abs=0.07)


def test_confirmation_probabilities_ignore_holdout_follow_ups(spark, messy, tmp_path):
    enquiries = read_stored_rows(messy, ENQUIRIES)
    holdout = [
        enquiry
        for enquiry in enquiries
        if enquiry["enquired_at"] >= timestamp_at_hour(-48)
    ]
    labels = {
        enquiry["enquiry_id"]: any(
            f and f["action"] == "confirm" for f in enquiry["follow_ups"] or []
        )
        for enquiry in holdout
    }
    for enquiry in holdout:
        enquiry["follow_ups"] = None
    predict = predictions.predict_hold_confirmation
    before, after = (
        collect_rows(
            predict(spark, input_dir, train_before=timestamp_at_hour(-48)).orderBy(
                "enquiry_id"
            )
        )
        for input_dir in (messy, write_tables(tmp_path, {ENQUIRIES: enquiries}))
    )
    assert [(row["enquiry_id"], row["confirmed"]) for row in before] == sorted(
        labels.items()
    )
    assert all(0 <= row["probability"] <= 1 for row in before)
    assert column(after, "probability") == pytest.approx(
        column(before, "probability"), abs=1e-12
    )


def test_forecast_outperforms_historical_mean_baseline(spark, sample):
    rows = collect_rows(predictions.forecast_enquiry_volume(spark, sample))
    forecast_error, baseline_error = (
        np.sum((column(rows, name) - column(rows, "actual")) ** 2)
        for name in ("forecast", "baseline")
    )
    assert forecast_error <= 0.85 * baseline_error


def test_forecast_covers_every_hotel_and_ignores_holdout_enquiries(
    spark, tables, tmp_path
):
    first_week = date(2025, 7, 7)
    hotels = read_stored_rows(tables, HOTELS)
    enquiries = read_stored_rows(tables, ENQUIRIES)
    weekly_counts = Counter(
        (enquiry["hotel_code"], (enquiry["enquired_at"].date() - first_week).days // 7)
        for enquiry in {
            enquiry["enquiry_id"]: enquiry for enquiry in enquiries
        }.values()
    )
    history = [
        enquiry for enquiry in enquiries if enquiry["enquired_at"].date() < first_week
    ]
    rows, history_only_rows = (
        collect_rows(
            predictions.forecast_enquiry_volume(spark, input_dir).orderBy(
                "hotel_id", "week_start"
            )
        )
        for input_dir in (
            tables,
            write_tables(tmp_path, {HOTELS: hotels, ENQUIRIES: history}),
        )
    )
    assert [
        (row["hotel_id"], row["week_start"], row["actual"], row["baseline"])
        for row in rows
    ] == [
        (
            hotel["id"],
            first_week + timedelta(weeks=week),
            weekly_counts[hotel["code"], week],
            sum(weekly_counts[hotel["code"], past_week] for past_week in range(-79, 0))
            / 79,
        )
        for hotel in sorted(hotels, key=lambda hotel: hotel["id"])
        for week in range(12)
    ]
    assert column(rows, "forecast").min() >= 0
    assert column(history_only_rows, "forecast") == pytest.approx(
        column(rows, "forecast"), abs=1e-9
    )


def test_season_clusters_have_lower_inertia_than_single_cluster(spark, sample):
    high_days = [
        row
        for row in read_stored_rows(sample, CALENDAR)
        if row["demand_tier"] == "HIGH"
    ]
    hotel_ids = {hotel["id"] for hotel in read_stored_rows(sample, HOTELS)}
    counts_by_hotel = {
        hotel_id: np.bincount(
            [row["event_date"].month - 1 for row in days], minlength=12
        )
        for (hotel_id,), days in group_rows(high_days, "hotel_id").items()
        if hotel_id in hotel_ids
    }
    rows = collect_rows(predictions.cluster_hotels_by_season(spark, sample))
    assert sorted(column(rows, "hotel_id")) == sorted(counts_by_hotel)
    monthly_counts = np.array([counts_by_hotel[row["hotel_id"]] for row in rows])
    assert list(column(rows, "high_days")) == list(monthly_counts.sum(axis=1))
    assert list(column(rows, "peak_month")) == list(monthly_counts.argmax(axis=1) + 1)

    shares = monthly_counts / monthly_counts.sum(axis=1, keepdims=True)
    segments = column(rows, "segment")
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in segments]
    )
    assert set(segments) <= {0, 1, 2, 3}
    assert column(rows, "distance") == pytest.approx(
        ((shares - centroids) ** 2).sum(axis=1)
    )
    assert (
        column(rows, "distance").sum()
        <= 0.8 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )
