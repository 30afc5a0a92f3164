"""Default parameters of the pageview jobs.

Every job takes these as keyword arguments; the values here are the defaults.
"""

# Project codes whose traffic counts as English Wikipedia (desktop and mobile).
ENGLISH_DOMAINS = ("en", "en.m")

# Title prefixes of non-article pages, dropped case-sensitively from article totals.
EXCLUDED_PREFIXES = (
    "Special:", "File:", "Category:", "User:", "Talk:", "Wikipedia:",
    "Help:", "-", "Portal:", "Draft:", "Main_Page",
)

# Minimum previous-day views for a percent growth to be computed.
GROWTH_THRESHOLD = 500
# Rows kept per day by either gold rank.
GOLD_TOP_K = 500
# Default size of the dashboard's top lists.
REPORT_TOP_N = 20
# Month processed when none is given.
DEFAULT_YEAR = 2026
DEFAULT_MONTH = 3
# Where monthly listing pages live; a month's page is BASE + "YYYY/YYYY-MM/".
LISTING_BASE = "https://dumps.example.org/other/pageviews/"
# Key prefix of landed dump files.
BRONZE_PREFIX = "bronze/"
