"""Column layouts of the stored tables and the landings.

Names are lower case; types are Spark SQL type strings so that the same
lists serve DDL, casts and schema checks.
"""

from __future__ import annotations

DECIMAL = "decimal(28,10)"

# Stored weekly cases/deaths table, one row per (country, year_week) by intent.
CASE_WEEKS = [
    ("country", "string"),
    ("country_code", "string"),
    ("continent", "string"),
    ("population", "int"),
    ("indicator", "string"),
    ("year_week", "string"),
    ("source", "string"),
    ("note", "string"),
    ("weekly_count", "int"),
    ("rate_14_day", DECIMAL),
    ("cumulative_count", "int"),
]

# The 16 decimal attributes of a country, in sheet order.
COUNTRY_DECIMALS = [
    "pop_density_per_sq_mi",
    "coastline_ratio",
    "net_migration",
    "infant_mortality",
    "gdp_per_capita",
    "literacy",
    "phones_per_1000",
    "arable",
    "crops",
    "other",
    "climate",
    "birthrate",
    "deathrate",
    "agriculture",
    "industry",
    "service",
]

# Sheet columns written with a decimal comma: every decimal attribute but GDP.
COMMA_COLUMNS = [c for c in COUNTRY_DECIMALS if c != "gdp_per_capita"]

# Stored country dimension, one row per country in principle (not enforced).
COUNTRY_PROFILES = [
    ("country", "string"),
    ("region", "string"),
    ("population", "bigint"),
    ("area_sq_mi", "bigint"),
] + [(c, DECIMAL) for c in COUNTRY_DECIMALS]

# Stored hospital figures, primary key (country, indicator, year_week).
ICU_WEEKS = [
    ("country", "string"),
    ("indicator", "string"),
    ("date", "date"),
    ("year_week", "string"),
    ("value", DECIMAL),
    ("source", "string"),
    ("url", "string"),
]

ICU_KEY = ["country", "indicator", "year_week"]
WEEKLY_KEY = ["country", "year_week"]

# A landed feed record: the file it came from, its position there, when the
# file landed, and the raw JSON object text.
LANDING = [
    ("src_file", "string"),
    ("line_no", "int"),
    ("landed_at", "timestamp"),
    ("body", "string"),
]
RECORD_ID = ["src_file", "line_no"]
FEED_ORDER = ["landed_at", "src_file", "line_no"]

# Weekly feed JSON keys: required ones must be present (their value may be null).
WEEKLY_REQUIRED = ["country", "continent", "population", "indicator", "year_week", "source", "note"]
WEEKLY_OPTIONAL = ["country_code", "weekly_count", "rate_14_day", "cumulative_count"]

# Hospital feed JSON keys; url alone may be absent.
HOSPITAL_REQUIRED = ["country", "indicator", "date", "year_week", "value", "source"]
HOSPITAL_OPTIONAL = ["url"]

STORED_TABLES = {
    "case_weeks": CASE_WEEKS,
    "country_profiles": COUNTRY_PROFILES,
    "icu_weeks": ICU_WEEKS,
}


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in columns]


def ddl(columns: list[tuple[str, str]]) -> str:
    """`name type, ...` for CREATE TABLE and schema strings."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
