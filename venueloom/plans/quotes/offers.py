"""Prepare the offer message for each hold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.operators import menu_composition, offers, quotes
from venueloom.operators.enquiries import deduplicate_enquiries
from venueloom.operators.menu_guardrails import GUARDRAIL_COLUMNS
from venueloom.operators.menu_pools import POOL_KEY, shared
from venueloom.plans.menus.composition import enforce_menu_policy
from venueloom.plans.quotes.flow import get_quoted_requirements
from venueloom.policy import CHEF_OPTION, SLA_WINDOWS
from venueloom.session import (
    checkpoint_to_scratch,
    materialize_with_stats,
    run_concurrently,
)
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

OUTBOX = "hold_outbox"
WITHOUT_MENU = "holds_without_menu"


def _build_compliant_menus(source: Source, requirements: DataFrame) -> DataFrame:
    detail_columns = sorted({*GUARDRAIL_COLUMNS, *offers.DISH_DETAIL_COLUMNS})
    items, dishes = source.items, source.dishes
    pools = shared(
        menu_composition.build_pools_with_hotel_count(items, dishes, detail_columns),
        items,
    )
    candidates, presets = run_concurrently(
        source.spark,
        lambda: menu_composition.with_candidate_dishes(
            requirements, pools.select(*POOL_KEY, "dish_id", *detail_columns)
        ),
        lambda: menu_composition.chef_presets(
            requirements, items, dishes, details=detail_columns, pools=pools
        ),
    )
    options = menu_composition.compose_options(candidates)
    presets = presets.withColumn("menu_option", F.lit(CHEF_OPTION)).select(
        options.columns
    )
    return enforce_menu_policy(
        source, options.union(presets), offers.DISH_DETAIL_COLUMNS, pools
    )


def prepare_hold_offers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    sla_windows: Mapping[str, int] = SLA_WINDOWS,
) -> DataFrame:
    """Append a message with each hold's quote and policy-compliant menus to the outbox.

    Returns every hold's three options and chef's preset, whether or not they are ready. Messages
    are queued but not sent, at most once per hold. Holds with no ready menu are written to
    `holds_without_menu` for staff to review.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    tables = (source.hotels, source.halls, source.calendar, source.sla_policies)
    responses = quotes.answer(
        deduplicate_enquiries(source.enquiries), *tables, sla_windows
    )
    holds = checkpoint_to_scratch(
        responses.filter(quotes.is_quoted()).select(*offers.QUOTE, "city")
    )
    slots = _build_compliant_menus(source, get_quoted_requirements(holds, source))
    hold_offers = materialize_with_stats(offers.build_menu_offers(holds, slots))
    without_menu = hold_offers.filter(~offers.has_ready_menu()).select(holds.columns)
    run_concurrently(
        spark,
        lambda: output.append_new(OUTBOX, offers.messages(hold_offers), ["enquiry_id"]),
        lambda: output.replace(WITHOUT_MENU, without_menu),
    )
    return hold_offers.select(*offers.QUOTE, F.inline("offers")).select(
        "enquiry_id",
        "menu_option",
        "outlet",
        "hold_expires_at",
        "total_price",
        "menu_status",
        F.size("dishes").cast("long").alias("dish_count"),
        F.col("dishes.dish_id").alias("dish_ids"),
        "total_kcal",
    )
