"""The hotel chain's business constants and thresholds, shared by every job."""

from datetime import UTC, date, datetime, time

# Default business date, used when the caller does not pass one. It is pinned so that results are
# reproducible; the CLI passes the actual date.
TODAY = date(2025, 10, 1)
NOW = datetime.combine(TODAY, time.min, UTC)

# Number of days after today that the calendar audits cover.
HORIZON_DAYS = 730

# Demand tiers from lowest to highest, and the minimum priority for the upper two.
TIERS = ("LOW", "NORMAL", "HIGH")
NORMAL_MIN_PRIORITY = 5
HIGH_MIN_PRIORITY = 8
PRIORITY_BOUNDS = (0, 10)

# Keywords that put an event in the top tier regardless of its numeric priority.
TOP_TIER_KEYWORDS = ("high", "peak", "wedding")

# Time-of-day tags for events.
TIMINGS = ("BREAKFAST", "DAY", "EVENING")

# Price components of a meeting: food and beverages (F&B), and hall hire.
PRICE_COMPONENTS = ("fnb", "hall")

# Accepted spellings of the two price adjustment types in hotel sheets.
ADJUST_TYPE_ALIASES = {
    "PCT": ("PCT", "PERCENT", "PERCENTAGE", "%"),
    "ABS": ("ABS", "FLAT", "FIXED", "AMOUNT"),
}

# Menu domain values.
MEAL_PERIODS = ("DayDelegate", "Evening", "BreakfastMeeting")
PACKAGES = ("Silver", "Gold", "Platinum")
VEG = "Veg"
NON_VEG = "Non-Veg"
ANY_DIET = "Any"
DIETS = (VEG, NON_VEG)
MENU_OPTIONS = ("A", "B", "C")
CHEF_OPTION = "CHEF"
BREAKFAST = "BreakfastMeeting"
EGGS = "Eggs"
BREADS = "Breads"
LIVE_STATIONS = "Live Stations"

# Vegetarian-only cities, and cities whose breakfast packages may include eggs.
VEG_ONLY_CITIES = ("Kumbakonam", "Guruvayur")
BREAKFAST_EGG_CITIES = ("Bengaluru",)

# SLA windows, each mapped to its inclusive lower bound in days to the event.
SLA_WINDOWS = {
    "D_2_TRANSFER": 0,
    "D_3_29": 3,
    "D_30_89": 30,
    "D_90_119": 90,
    "D_120_PLUS": 120,
}
