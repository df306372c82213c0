"""Build the version history (SCD Type 2) of events across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.functions.labels import is_true
from venueloom.operators import hot_keys
from venueloom.operators.events import ARRIVAL_ORDER, EVENT_KEY
from venueloom.operators.hot_keys import GROUP_COL, SLICE_COL
from venueloom.operators.screening import clean_events
from venueloom.session import checkpoint_to_scratch

# A change in any of these columns starts a new version.
TRACKED_COLUMNS = ("start_date", "end_date", "demand_tier", "is_blackout")


def _build_state_runs(accepted: DataFrame) -> DataFrame:
    """Collapse consecutive rows with the same state into runs, numbered per event and slice."""
    state = F.struct(*TRACKED_COLUMNS).alias("state")
    # Checkpoint because range partitioning reads its input twice, once to sample the boundaries.
    event_states = checkpoint_to_scratch(
        clean_events(accepted).select(*EVENT_KEY, *ARRIVAL_ORDER, state)
    )
    arrival_window = hot_keys.slice_window(*ARRIVAL_ORDER)
    starts_run = ~F.col("state").eqNullSafe(F.lag("state").over(arrival_window))
    return (
        hot_keys.repartition_by_slice(
            hot_keys.slice_groups(event_states, EVENT_KEY, ARRIVAL_ORDER)
        )
        .withColumn("starts_run", starts_run)
        .withColumn("run_no", F.count_if("starts_run").over(arrival_window))
        .groupBy(GROUP_COL, SLICE_COL, "run_no", "state")
        .agg(F.count("*").alias("row_count"), F.min("loaded_at").alias("valid_from"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(hot_keys.slice_window("run_no"))
        )
    )


def _summarize_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return, per slice, the number of versions that end before it and the next slice's start."""
    boundaries = runs.groupBy(GROUP_COL, SLICE_COL).agg(
        F.min_by("state", "run_no").alias("first_state"),
        F.max_by("state", "run_no").alias("last_state"),
        F.min("valid_from").alias("begins_at"),
        F.count("*").alias("runs"),
    )
    preceding_window = hot_keys.preceding_slices_window()
    following_window = hot_keys.following_slices_window()
    continues_run = is_true(
        F.col("first_state") == F.last("last_state").over(preceding_window)
    ).cast("int")
    prior_version_count = F.coalesce(
        F.sum(F.col("runs") - F.col("continues")).over(preceding_window), F.lit(0)
    )
    return boundaries.withColumn("continues", continues_run).select(
        GROUP_COL,
        SLICE_COL,
        (prior_version_count - F.col("continues")).alias("versions_before"),
        F.last("begins_at").over(following_window).alias("next_slice_at"),
    )


def build_event_history(accepted: DataFrame) -> DataFrame:
    """Return one row per event version: consecutive loads with the same dates, tier and blackout.

    Events that appear in many loads are split into slices to limit skew. A run that spans a slice
    boundary gets the same version number on both sides and is merged by the final aggregation.
    """
    runs = checkpoint_to_scratch(_build_state_runs(accepted))
    version_no = (F.coalesce("versions_before", F.lit(0)) + F.col("run_no")).cast("int")
    return (
        hot_keys.join_slice_summaries(runs, _summarize_slice_boundaries(runs))
        .groupBy(GROUP_COL, version_no.alias("version_no"), "state")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_slice_at"), SLICE_COL).alias(
                "valid_to"
            ),
        )
        .select(
            f"{GROUP_COL}.*",
            "version_no",
            "state.*",
            "row_count",
            "valid_from",
            "valid_to",
        )
    )
