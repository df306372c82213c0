"""Column expressions for event priorities, demand tiers and adjustment types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from venueloom import policy
from venueloom.functions.labels import first_matching_label, is_true
from venueloom.functions.parsing import INTEGER_PATTERN
from venueloom.functions.text import is_full_match


def parse_priority(priority: Column | str) -> Column:
    """Strip non-digits from a priority and cast it to an integer, so `P1` is 1 and `7.5` is 75.

    Returns null if there are no digits or the value overflows a 32-bit integer.
    """
    return F.regexp_replace(priority, "[^0-9]+", "").try_cast("int")


def priority_overflows(priority: Column) -> Column:
    """Check whether a priority overflows the events table's integer column."""
    may_overflow = F.octet_length(priority) >= len(str(2**31))
    return is_true(
        may_overflow & priority.rlike("[0-9]") & parse_priority(priority).isNull()
    )


def clamp_priority(
    priority: Column, bounds: tuple[int, int] = policy.PRIORITY_BOUNDS
) -> Column:
    """Clamp integer priorities to `bounds`, leaving non-integer text unchanged."""
    lower, upper = bounds
    # Cast to double to preserve the sign and magnitude of arbitrarily long integers.
    number = F.when(
        is_full_match(F.trim(priority), INTEGER_PATTERN), priority.try_cast("double")
    )
    clamped = F.when(number < lower, str(lower)).when(number > upper, str(upper))
    return clamped.otherwise(priority)


def adjust_type(raw_type: Column | str) -> Column:
    """Map an adjustment type alias to `PCT` or `ABS`, or to null if it is unrecognized."""
    normalized = F.upper(F.trim(raw_type))
    return first_matching_label(
        {
            name: normalized.isin(*aliases)
            for name, aliases in policy.ADJUST_TYPE_ALIASES.items()
        }
    )


def has_top_tier_keyword(text: Column | str) -> Column:
    """Check whether the text contains a top-tier keyword, even as a substring as in `off-peak`."""
    return is_true(F.lower(text).rlike("|".join(policy.TOP_TIER_KEYWORDS)))


def demand_tier(priority: Column, force_high: Column) -> Column:
    """Map a numeric priority to a demand tier, or to the highest tier if `force_high` is true."""
    low, normal, high = policy.TIERS
    is_high = force_high | (priority >= policy.HIGH_MIN_PRIORITY)
    return first_matching_label(
        {high: is_high, normal: priority >= policy.NORMAL_MIN_PRIORITY}, low
    )


def tier_to_rank(tier_col: str) -> Column:
    """Map a tier to 0, 1 or 2, since tier names do not sort by demand. Unknown tiers map to 0."""
    _, normal, high = policy.TIERS
    return (
        F.when(F.col(tier_col) == high, 2)
        .when(F.col(tier_col) == normal, 1)
        .otherwise(0)
    )


def rank_to_tier(rank: Column) -> Column:
    """Map a rank back to its tier name. This is the inverse of `tier_to_rank`."""
    return F.get(F.lit(list(policy.TIERS)), rank)
