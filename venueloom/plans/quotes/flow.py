"""End-to-end quoting pipeline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.operators import alternates, quotes
from venueloom.operators.enquiries import deduplicate_enquiries
from venueloom.operators.hot_keys import join_aggregated
from venueloom.operators.menu_pools import build_requirements
from venueloom.plans.menus.composition import enforce_menu_policy, build_menu_options
from venueloom.policy import SLA_WINDOWS
from venueloom.session import checkpoint_to_scratch, run_concurrently
from venueloom.sources.tables import Source
from venueloom.sources.warehouse import Warehouse

HOLDS = "quoted_holds"

_HOLD_COLUMNS = (
    "enquiry_id",
    "caller_id",
    *quotes.MENU_CHOICE_KEY,
    "hall_id",
    "event_date",
    "demand_tier",
    "window_code",
    "fnb_price",
    "hall_price",
    "discount_applied",
    "total_price",
    "price_overflow",
    "hold_expires_at",
    "extension_hours",
    "approval_hours",
)


def get_quoted_requirements(quoted: DataFrame, source: Source) -> DataFrame:
    """Return the requirements of the menus referenced by at least one quote."""
    menu_keys = quoted.select(quotes.MENU_CHOICE_KEY).distinct()
    requirements = build_requirements(source.catalog, source.constructs)
    return checkpoint_to_scratch(
        join_aggregated(requirements, menu_keys, quotes.MENU_CHOICE_KEY, "left_semi")
    )


def _build_offered_menus(
    quoted: DataFrame, source: Source, guarded_menus: bool
) -> DataFrame:
    menus = build_menu_options(source, get_quoted_requirements(quoted, source))
    return (
        enforce_menu_policy(source, menus).dropna(subset="dish_id")
        if guarded_menus
        else menus
    )


def quote_enquiries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    guarded_menus: bool = False,
    sla_windows: Mapping[str, int] = SLA_WINDOWS,
) -> DataFrame:
    """Return a quote or a rejection reason for every enquiry.

    Writes an expiring hold for each quote, the menu options referenced by the holds, alternates for
    declined enquiries, invalid enquiries, and quotes whose price overflows. Existing holds keep
    their original terms. Contention for halls is not resolved here; see `allocate_halls`.

    With `guarded_menus`, guardrails are applied as in `apply_menu_guardrails`. `sla_windows` maps
    each window to its minimum number of days to the event.
    """
    source = Source(spark, source_dir)
    output = Warehouse(spark, output_dir)
    venue_tables = (source.hotels, source.halls, source.calendar)
    enquiries = deduplicate_enquiries(source.enquiries.drop("follow_ups"))
    responses = checkpoint_to_scratch(
        quotes.answer(enquiries, *venue_tables, source.sla_policies, sla_windows)
    )
    quoted = responses.filter(quotes.is_quoted())
    invalid = responses.filter(F.col("status").isin(*quotes.INVALID_STATUSES))
    menu_keys = quoted.select(quotes.MENU_CHOICE_KEY)
    if output.has(HOLDS):
        menu_keys = menu_keys.union(output.read(HOLDS).select(quotes.MENU_CHOICE_KEY))
    menus, *_ = run_concurrently(
        spark,
        lambda: output.replace(
            "quoted_menus", _build_offered_menus(menu_keys, source, guarded_menus)
        ),
        lambda: output.append_new(HOLDS, quoted.select(*_HOLD_COLUMNS), ["enquiry_id"]),
        lambda: output.replace(
            "unpriced_quotes", quoted.filter("price_overflow")[enquiries.columns]
        ),
        lambda: output.replace(
            "alternates", alternates.suggest_alternates(responses, *venue_tables)
        ),
        lambda: output.replace(
            "unusable_enquiries", invalid.select(*enquiries.columns, "status")
        ),
    )
    quote_columns = (
        "hall_id",
        "demand_tier",
        "window_code",
        "hold_expires_at",
        "total_price",
    )
    return quotes.with_menu_size(responses, menus).select(
        quotes.response_columns(*quote_columns, "menu_dishes")
    )
