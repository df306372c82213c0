"""Derive the outcome and timers of each hold from its follow-ups, using row-level expressions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.dates import add_hours
from venueloom.functions.labels import first_matching_label, is_true

HOLD_EXPIRED = "hold_expired"
APPROVAL_OVERDUE = "approval_overdue"

HOLD_COLUMNS = (
    "enquiry_id",
    "hotel_code",
    "enquired_at",
    "hold_expires_at",
    "extension_hours",
    "approval_hours",
    "follow_ups",
)


def select_holds(timed_enquiries: DataFrame) -> DataFrame:
    """Return the enquiries that were granted a hold."""
    return timed_enquiries.filter(F.col("hold_expires_at").isNotNull()).select(
        *HOLD_COLUMNS
    )


def _first_action_time(action: str, deadline: Column, as_of: datetime) -> Column:
    """Return when `action` first occurred from the enquiry through `deadline`, up to `as_of`."""
    matching_follow_ups = F.filter(
        "follow_ups",
        lambda follow_up: (follow_up["action"] == action)
        & follow_up["acted_at"].between(
            F.col("enquired_at"), F.least(deadline, F.lit(as_of))
        ),
    )
    return F.array_min(matching_follow_ups["acted_at"])


def with_outcome(holds: DataFrame, as_of: datetime) -> DataFrame:
    """Add the `extended`, `deadline`, `outcome` and `closed_at` columns to each hold.

    A hold is extended at most once. The first decision by the deadline closes it; cancels win ties.
    """
    expires_at = F.col("hold_expires_at")
    deadline = F.col("deadline")
    extension_requested = _first_action_time("extend", expires_at, as_of).isNotNull()
    extended_to = F.when(extension_requested, add_hours(expires_at, "extension_hours"))
    decided_at = F.least("confirmed_at", "cancelled_at")
    outcome_conditions = {
        "cancelled": F.col("cancelled_at") == decided_at,
        "confirmed": decided_at.isNotNull(),
        "expired": deadline <= as_of,
    }
    return (
        holds.withColumn("extended_to", extended_to)
        .withColumn("extended", F.col("extended_to").isNotNull())
        .withColumn("deadline", F.coalesce("extended_to", expires_at))
        .withColumn("confirmed_at", _first_action_time("confirm", deadline, as_of))
        .withColumn("cancelled_at", _first_action_time("cancel", deadline, as_of))
        .withColumn("outcome", first_matching_label(outcome_conditions, "open"))
        .withColumn(
            "closed_at", F.coalesce(decided_at, F.when(deadline <= as_of, deadline))
        )
        .drop("extended_to", "confirmed_at", "cancelled_at")
    )


def explode_timers(holds: DataFrame) -> DataFrame:
    """Return one row per hold and applicable `timer`."""
    timers = holds.withColumn(
        "timer", F.explode(F.lit([HOLD_EXPIRED, APPROVAL_OVERDUE]))
    )
    return timers.filter(
        (F.col("timer") == HOLD_EXPIRED) | F.col("approval_hours").isNotNull()
    )


def with_due_time(timers: DataFrame, as_of: datetime) -> DataFrame:
    """Add each timer's `due_at` and whether it `fires` or was stopped by a follow-up."""
    is_expiry = F.col("timer") == HOLD_EXPIRED
    approval_due_at = add_hours("enquired_at", "approval_hours")
    is_approved = _first_action_time("approve", approval_due_at, as_of).isNotNull()
    is_resolved = is_approved | is_true(F.col("closed_at") <= approval_due_at)
    return with_outcome(timers, as_of).select(
        *timers.columns,
        F.when(is_expiry, F.col("deadline")).otherwise(approval_due_at).alias("due_at"),
        F.when(is_expiry, F.col("outcome") == "expired")
        .otherwise(~is_resolved)
        .alias("fires"),
    )
